"""Model stage: build and write the three staging tables and the seven mart tables."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum
from ordermill.incremental.fact import backfill_year
from ordermill.models import dimensions
from ordermill.models.fact import build_order_fact, detect_order_skew
from ordermill.models.marts import AGGREGATES
from ordermill.models.staging import (
    stage_and_count_orders,
    stage_customers,
    stage_products,
)
from ordermill.plans.warehouse import ProgressCallback, Refusal, Warehouse, no_progress
from ordermill.session import run_concurrently, union_all
from ordermill.sources.raw import ShopTables
from ordermill.sources.tables import Layer

log = logging.getLogger(__name__)

STAGING_TABLES = ("stg_orders", "stg_customers", "stg_products")

# The monetary column summed as a control total to reconcile two copies of a table.
CONTROL_COLUMNS = {
    "stg_orders": "amount",
    "stg_products": "price",
    "dim_products": "price",
    "fact_orders": "net_revenue",
    "mart_monthly_revenue": "total_revenue",
    "mart_customer_segments": "total_spent",
    "mart_product_performance": "total_revenue",
}


@dataclass(frozen=True)
class ModelOptions:
    """Options for the customer history (SCD Type 2) and the range of the date dimension.

    ``history_as_of`` merges the staged customers into the published history as of that date. If omitted, a new history
    is started, which is rejected if the published one has closed versions, unless ``reset_history`` is set.
    """

    history_as_of: date | None = None
    reset_history: bool = False
    calendar_start: date = dimensions.CALENDAR_START
    calendar_end: date = dimensions.CALENDAR_END


class HistoryLossError(Refusal):
    """The model stage would have dropped closed versions from the published customer history."""

    outcome = "history_loss"

    def __init__(self):
        super().__init__(
            "the published customer history has closed versions; give a day to merge on, or reset it"
        )


class ModelReport(NamedTuple):
    """The row count of each written table and the number of duplicate orders removed."""

    row_counts: dict[str, int]
    duplicate_orders: int


def _write_tables_concurrently(
    layer: Layer,
    builders: Mapping[str, Callable[[], DataFrame]],
    on_stored: ProgressCallback,
) -> dict[str, int]:
    """Write independent tables concurrently and return their row counts, read from the file footers."""
    row_counts = run_concurrently(
        layer.spark, lambda name: layer.store(name, builders[name]()).count(), builders
    )
    for name, count in row_counts.items():
        log.info("model: stored %d rows of %s", count, name)
        on_stored(name)
    return row_counts


def build_staging(
    raw_tables: ShopTables, staging: Layer, on_stored: ProgressCallback = no_progress
) -> ModelReport:
    """Rebuild the staging layer from the raw tables."""
    orders_df, count_duplicates = stage_and_count_orders(raw_tables.orders)
    builders = {
        "stg_orders": lambda: orders_df,
        "stg_customers": lambda: stage_customers(raw_tables.customers, few_copies=True),
        "stg_products": lambda: stage_products(raw_tables.products, few_copies=True),
    }
    with staging.rewriting():
        row_counts = _write_tables_concurrently(staging, builders, on_stored)
    duplicate_count = count_duplicates()
    log.info("model: removed %d duplicate orders", duplicate_count)
    return ModelReport(row_counts, duplicate_count)


def build_aggregates(
    mart: Layer, on_stored: ProgressCallback = no_progress
) -> dict[str, int]:
    """Rebuild the three aggregate marts, reading the stored fact table to avoid recomputing its joins."""
    fact_df = mart.read("fact_orders")
    return _write_tables_concurrently(
        mart,
        {name: partial(spec.build, fact_df) for name, spec in AGGREGATES.items()},
        on_stored,
    )


def _get_customer_dimension_builder(
    warehouse: Warehouse, options: ModelOptions
) -> Callable[[DataFrame], DataFrame]:
    published_table = warehouse.published.table("dim_customers")
    if not options.reset_history and published_table.latest_version() is not None:
        if options.history_as_of is not None:
            return partial(
                dimensions.merge_customers,
                published_table.read(),
                as_of=options.history_as_of,
            )
        if not published_table.read().filter("NOT is_current").isEmpty():
            raise HistoryLossError
    return dimensions.customer_dimension


def build_models(
    raw_tables: ShopTables,
    warehouse: Warehouse,
    options: ModelOptions = ModelOptions(),
    on_stored: ProgressCallback = no_progress,
) -> ModelReport:
    """Rebuild the staging layer, then the mart layer from it. Nothing is written if the input is rejected."""
    build_customers = _get_customer_dimension_builder(warehouse, options)
    report = build_staging(raw_tables, warehouse.staging, on_stored)
    staged_tables = ShopTables(*map(warehouse.staging.read, STAGING_TABLES))
    builders = {
        "fact_orders": lambda: build_order_fact(
            *staged_tables, detect_order_skew(staged_tables.orders)
        ),
        "dim_customers": lambda: build_customers(staged_tables.customers),
        "dim_products": lambda: dimensions.build_product_dimension(
            staged_tables.products
        ),
        "dim_date": lambda: dimensions.build_date_dimension(
            warehouse.spark, options.calendar_start, options.calendar_end
        ),
    }
    with warehouse.mart.rewriting():
        row_counts = _write_tables_concurrently(
            warehouse.mart, builders, on_stored
        ) | build_aggregates(warehouse.mart, on_stored)
    return report._replace(row_counts=report.row_counts | row_counts)


def rebuild_year(raw_tables: ShopTables, mart: Layer, year: int) -> None:
    """Backfill one year of the fact table, then rebuild the aggregate marts. Publishing is blocked in between."""
    with mart.rewriting(f"the year {year}"):
        backfill_year(mart, year, raw_tables)
        build_aggregates(mart)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and ``control_total``, which is null if it has no control column."""

    def compute_totals(name: str) -> DataFrame:
        total = (
            money_sum(CONTROL_COLUMNS[name])
            if name in CONTROL_COLUMNS
            else F.expr("double(NULL)")
        )
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS row_count"),
            total.alias("control_total"),
        )

    return union_all(map(compute_totals, tables))
