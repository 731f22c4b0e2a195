"""Batch jobs that run on a folder of source tables and return a DataFrame describing their output.

Each job writes to ``work_dir``, or to a new scratch folder if none is given.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.money import money_sum
from ordermill.models import marts
from ordermill.models import queries as model
from ordermill.models.dimensions import TRACKED_COLUMNS
from ordermill.operators.dedup import deduplicate_keep_last
from ordermill.operators.joins import lookup, upsert
from ordermill.plans.bootstrap import ShopSize, bootstrap
from ordermill.plans.ingest import (
    LANDED_TABLES,
    InvalidSourceError,
    SourceReport,
    ingest,
)
from ordermill.plans.model import (
    STAGING_TABLES,
    ModelOptions,
    build_models,
    compute_control_totals,
)
from ordermill.plans.refresh import FAILED, RefreshError, refresh
from ordermill.plans.warehouse import Warehouse
from ordermill.reports import dashboard, restatements
from ordermill.schemas import MART_SCHEMAS
from ordermill.session import run_concurrently, create_local_df, union_all
from ordermill.sources.export import export_table
from ordermill.sources.raw import DELIVERY_TABLES, RAW_TABLES, ShopTables, Sources
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.tables import BlueGreenLayer, Layer

_MART_ROWS_SCHEMA = (
    "mart_name string, key_value string, order_year int, order_month int, segment string, category string,"
    " total_orders bigint, revenue double, total_profit double, total_customers bigint, last_order timestamp_ntz,"
    " clv_bucket string, revenue_rank bigint"
)


def _create_warehouse(spark: SparkSession, work_dir: str | None) -> Warehouse:
    return Warehouse(spark, work_dir or create_scratch_folder(spark, "warehouse"))


def _build_modelled_warehouse(
    spark: SparkSession, source_dir: str, work_dir: str | None
) -> Warehouse:
    warehouse = _create_warehouse(spark, work_dir)
    build_models(Sources(spark, source_dir).raw_tables(), warehouse)
    return warehouse


def _read_before_and_after_feed(sources: Sources) -> tuple[ShopTables, ShopTables]:
    raw_tables = sources.raw_tables()
    return raw_tables, raw_tables._replace(orders=sources.orders_with_feed())


def _try_ingest(
    sources: Sources, landed: BlueGreenLayer, table_names: Sequence[str]
) -> tuple[Sequence[SourceReport], bool]:
    try:
        return ingest(sources, landed, table_names), True
    except InvalidSourceError as error:
        return error.reports, False


def try_refresh(sources: Sources, warehouse: Warehouse, **kwargs) -> str:
    """Run a refresh and return ``published``, or the error's outcome if input is rejected. Other errors propagate."""
    try:
        refresh(sources, warehouse, **kwargs)
    except RefreshError as error:
        if error.outcome == FAILED:
            raise
        return error.outcome
    return "published"


def _count_landed_rows(landed: BlueGreenLayer) -> dict[str, int]:
    layer = landed.current()
    return run_concurrently(
        layer.spark,
        lambda name: layer.read(name).count(),
        filter(layer.exists, LANDED_TABLES),
    )


def bootstrap_raw_tables(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Generate synthetic data for raw tables missing from the work folder, using the source's row counts and cities.

    The output supports load testing and development without real customer data.
    """
    real_sources = Sources(spark, source_dir)
    synthetic_sources = Sources(
        spark, work_dir or create_scratch_folder(spark, "invented-shop")
    )
    source_counts = run_concurrently(
        spark, lambda name: real_sources.read(name).count(), RAW_TABLES
    )
    order_count, customer_count, product_count = source_counts.values()
    cities_df = real_sources.read("city_regions")
    size = ShopSize(order_count, max(customer_count, 1), max(product_count, 1))
    created_tables = bootstrap(
        synthetic_sources, size, city_regions=None if cities_df.isEmpty() else cities_df
    )
    synthetic_counts = run_concurrently(
        spark, lambda name: synthetic_sources.read(name).count(), RAW_TABLES
    )
    rows = [
        (name, name in created_tables, source_counts[name], synthetic_counts[name])
        for name in RAW_TABLES
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, created boolean, source_rows bigint, row_count bigint",
    )


def ingest_job(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the three raw sources and land them atomically."""
    landed = _create_warehouse(spark, work_dir).landed
    reports, accepted = _try_ingest(Sources(spark, source_dir), landed, RAW_TABLES)
    landed_counts = _count_landed_rows(landed) if accepted else {}
    rows = [
        (
            report.table_name,
            report.row_count,
            len(report.errors),
            accepted,
            landed_counts.get(name),
        )
        for name, report in zip(LANDED_TABLES, reports)
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, row_count bigint, error_count bigint, landed boolean, landed_rows bigint",
    )


def ingest_rejected_delivery(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the raw tables, then the later deliveries. Invalid deliveries leave the landed tables unchanged."""
    sources = Sources(spark, source_dir)
    landed = _create_warehouse(spark, work_dir).landed
    _try_ingest(sources, landed, RAW_TABLES)
    reports, replaced = _try_ingest(sources, landed, DELIVERY_TABLES)
    landed_counts = _count_landed_rows(landed)
    rows = [
        (name, report.row_count, len(report.errors), replaced, landed_counts.get(name))
        for name, report in zip(LANDED_TABLES, reports)
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, offered_rows bigint, error_count bigint, replaced boolean, rows_after bigint",
    )


def model_job(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the staging and mart layers, and return row counts and control totals for the ten stored tables."""
    warehouse = _build_modelled_warehouse(spark, source_dir, work_dir)
    layers = {
        "staging": (warehouse.staging, STAGING_TABLES),
        "mart": (warehouse.mart, MART_SCHEMAS),
    }
    return union_all(
        compute_control_totals(run_concurrently(spark, layer.read, table_names)).select(
            F.lit(name).alias("layer"), "*"
        )
        for name, (layer, table_names) in layers.items()
    )


def full_refresh(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all stages from the raw sources, and return stats for the seven published tables or the rejection reason."""
    warehouse = _create_warehouse(spark, work_dir)
    outcome = try_refresh(Sources(spark, source_dir), warehouse)
    if outcome == "published":
        published_stats = warehouse.published.stats(MART_SCHEMAS).items()
        rows = [
            (name, outcome, stats.row_count, stats.column_count, stats.version)
            for name, stats in published_stats
        ]
    else:
        rows = [(name, outcome, None, None, None) for name in MART_SCHEMAS]
    return create_local_df(
        spark,
        rows,
        "table_name string, outcome string, row_count bigint, column_count int, version bigint",
    )


def dashboard_page(
    spark: SparkSession,
    source_dir: str,
    selection: dashboard.Slice = dashboard.NO_FILTER,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the mart layer and return the data for every dashboard widget."""
    return dashboard.page(
        dashboard.load_tables(
            _build_modelled_warehouse(spark, source_dir, work_dir).mart
        ),
        selection,
    )


def dashboard_texts(
    spark: SparkSession,
    source_dir: str,
    selection: dashboard.Slice = dashboard.Slice(2023, "Coast"),
    work_dir: str | None = None,
) -> DataFrame:
    """Build the mart layer and return the dashboard's filter options, cards and top-ten table."""
    return dashboard.texts(
        dashboard.load_tables(
            _build_modelled_warehouse(spark, source_dir, work_dir).mart
        ),
        selection,
    )


def scan_optional(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write only the star schema and the monthly mart, and report which tables the dashboard can load."""
    mart = _create_warehouse(spark, work_dir).mart
    builders = {
        "fact_orders": model.fact_orders,
        "dim_customers": model.dim_customers,
        "dim_products": model.dim_products,
    }
    run_concurrently(
        spark,
        lambda name: mart.write(name, builders[name](spark, source_dir)),
        builders,
    )
    mart.write("mart_monthly_revenue", marts.monthly_revenue(mart.read("fact_orders")))

    tables = dashboard.load_tables(mart)
    row_counts = run_concurrently(spark, lambda name: tables[name].count(), tables)
    rows = [
        (name, mart.exists(name), row_counts[name], len(df.columns))
        for name, df in tables.items()
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, found boolean, row_count bigint, column_count int",
    )


def scan_snapshot(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Publish and summarize three fact table versions: no feed, deliveries before ``cutoff``, and the full feed."""
    sources = Sources(spark, source_dir)
    table = _create_warehouse(spark, None).published.table("fact_orders")
    for orders_df in (
        sources.read("raw_orders"),
        sources.orders_with_feed(before=cutoff),
        sources.orders_with_feed(),
    ):
        table.publish(model.fact_orders(spark, source_dir, orders_df))

    def summarize_by_status(label: str, version: int | None) -> DataFrame:
        grouped = table.read(version).groupBy(F.lit(label).alias("request"), "status")
        return grouped.agg(
            F.lit(table.resolve(version)).cast("long").alias("version"),
            F.expr("count(*) AS order_count"),
            money_sum("net_revenue").alias("revenue"),
        )

    return union_all(
        [
            summarize_by_status("v0", 0),
            summarize_by_status("v1", 1),
            summarize_by_status("latest", None),
        ]
    )


def snapshot_diff(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the product mart before and after the order feed arrives, and list the products that changed."""
    table = _create_warehouse(spark, work_dir).published.table(
        "mart_product_performance"
    )

    def build_product_mart(raw_tables: ShopTables) -> DataFrame:
        return marts.product_performance(
            model.enriched_orders(
                spark, source_dir, products=True, raw_orders=raw_tables.orders
            )
        )

    snapshots = run_concurrently(
        spark,
        build_product_mart,
        _read_before_and_after_feed(Sources(spark, source_dir)),
    )
    versions = [table.publish(snapshot_df) for snapshot_df in snapshots.values()]
    return restatements.product_changes(*map(table.read, versions))


def export_casts(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the customer mart with timestamps as strings, and return the stored export."""
    export_layer = Layer(spark, work_dir or create_scratch_folder(spark, "exports"))
    return export_table(
        model.mart_customer_segments(spark, source_dir),
        export_layer,
        "mart_customer_segments",
    )


def table_stats(
    spark: SparkSession,
    source_dir: str,
    tables_to_republish: Sequence[str] = ("raw_products",),
    work_dir: str | None = None,
) -> DataFrame:
    """Publish the raw sources as versioned tables, republish a subset, and return stats for each latest version."""
    sources = Sources(spark, source_dir)
    published_area = _create_warehouse(spark, work_dir).published
    for table_names in (RAW_TABLES, tables_to_republish):
        run_concurrently(
            spark,
            lambda name: published_area.table(name).publish(
                sources.read_as_stored(name)
            ),
            table_names,
        )
    rows = [(name, *stats) for name, stats in published_area.stats(RAW_TABLES).items()]
    return create_local_df(
        spark,
        rows,
        "table_name string, row_count bigint, column_count int, version bigint, file_count bigint",
    )
