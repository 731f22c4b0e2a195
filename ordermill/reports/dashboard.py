"""Metrics for the sales dashboard.

Functions that take a :class:`Slice` operate on a slice: the completed orders matching its filters.
The others are always unfiltered. Except for distinct counts, every metric computed from the fact table
can also be computed from the much smaller output of :func:`preaggregate_fact`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.labels import (
    format_count,
    format_millions,
    format_money,
    format_percent,
    format_period,
)
from ordermill.functions.money import (
    combine_money,
    money_mean,
    money_sum,
    percent,
    split_money,
)
from ordermill.models.fact import IS_CANCELLED, IS_COMPLETED, completed, if_completed
from ordermill.operators.ordering import get_top_n, with_row_number
from ordermill.operators.totals import add_up, with_share
from ordermill.schemas import MART_SCHEMAS
from ordermill.session import create_local_df, union_all
from ordermill.sources.scratch import checkpoint
from ordermill.sources.tables import Layer

FILTER_COLUMNS = ("order_year", "region", "category")

_FILTER_NAMES = ("year", "region", "category")
_PRODUCT_FIELDS = (
    "product_id",
    "category",
    "brand",
    "total_orders",
    "revenue_label",
    "margin_label",
)

DASHBOARD_TABLES = (
    "fact_orders",
    "dim_customers",
    "dim_products",
    "mart_monthly_revenue",
    "mart_customer_segments",
    "mart_product_performance",
)


@dataclass(frozen=True)
class Slice:
    """Year, region and category filters. A filter set to ``None`` matches all values, including nulls."""

    year: int | None = None
    region: str | None = None
    category: str | None = None

    def condition(self) -> Column:
        """Build the predicate for completed orders that match all active filters."""
        condition = F.expr(IS_COMPLETED)
        for name, value in zip(FILTER_COLUMNS, (self.year, self.region, self.category)):
            if value is not None:
                condition &= F.col(name) == value
        return condition

    def of(self, fact: DataFrame) -> DataFrame:
        """Return the completed orders that match all active filters."""
        return fact.filter(self.condition())


NO_FILTER = Slice()


def preaggregate_fact(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table by every column that the dashboard filters or groups on."""
    return fact.groupBy(*FILTER_COLUMNS, "order_month", "status", "payment_method").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(order_id) AS order_count"),
        money_sum("net_revenue").alias("net_revenue"),
    )


def _with_counts(fact: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``order_count`` unless the input is already pre-aggregated."""
    if "order_count" in fact.columns:
        return fact
    return fact.selectExpr(
        "*", "1L AS row_count", "bigint(order_id IS NOT NULL) AS order_count"
    )


def _revenue_by(fact: DataFrame, column: str, selection: Slice) -> DataFrame:
    return (
        selection.of(fact)
        .dropna(subset=column)
        .groupBy(column)
        .agg(money_sum("net_revenue").alias("revenue"))
    )


def _unpivot_to_cards(metrics: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    return metrics.withColumns(labels).unpivot([], list(labels), "card", "label")


def order_metrics(fact: DataFrame) -> DataFrame:
    """Return one row of business totals. Revenue covers completed orders; distinct counts cover all statuses."""
    return fact.agg(
        F.expr("count(*) AS total_orders"),
        F.expr(f"count_if({IS_COMPLETED}) AS completed_orders"),
        money_sum(if_completed("net_revenue")).alias("total_revenue"),
        money_mean(if_completed("net_revenue")).alias("avg_order_value"),
        F.expr("count(DISTINCT customer_id) AS unique_customers"),
        F.expr("count(DISTINCT product_id) AS unique_products"),
    )


def kpis(fact: DataFrame, selection: Slice = NO_FILTER) -> DataFrame:
    """Return order count, revenue, average order value and distinct customers as one row, even for an empty slice."""
    return selection.of(fact).agg(
        F.expr("count(*) AS total_orders"),
        money_sum("net_revenue").alias("total_revenue"),
        money_mean("net_revenue").alias("avg_order_value"),
        # The FILTER clause makes Spark aggregate revenue separately from the distinct count, not per customer.
        F.expr(
            "count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL) AS unique_customers"
        ),
    )


def _first_in_slice_flags() -> dict[tuple[str, ...], Column]:
    """Map each grouping set to a flag marking a customer's first subtotal in each slice, for distinct counting."""
    flags = {FILTER_COLUMNS: F.lit(True)}
    for sort_columns in pairwise([*FILTER_COLUMNS, FILTER_COLUMNS[0]]):
        window = Window.partitionBy("customer_id").orderBy(*sort_columns)
        is_first = F.row_number().over(window) == 1
        flags.setdefault((), is_first)
        for prefix_len, name in enumerate(sort_columns, start=1):
            is_first = flags[sort_columns[:prefix_len]] = is_first | ~F.lag(name).over(
                window
            ).eqNullSafe(F.col(name))
    return flags


def kpis_by_slice(fact: DataFrame) -> DataFrame:
    """Compute the KPIs for every non-empty slice. A null filter column means that filter is inactive.

    A ``cube`` with a distinct count would shuffle every customer eight times. Instead, subtotals per customer,
    year, region and category are partitioned by customer and exploded into their slices within the task.
    Sorted windows flag one subtotal per customer and slice, so no task needs a hash table of customers by slice.
    """
    subtotal_keys = [*FILTER_COLUMNS, "customer_id"]
    orders = completed(fact).select(
        *subtotal_keys,
        F.expr("1L AS total_orders"),
        F.expr("bigint(net_revenue IS NOT NULL) AS priced"),
        *split_money("net_revenue", "revenue"),
    )
    slices = [
        F.struct(
            *(
                (F.col(name) if name in grouping_set else F.lit(None)).alias(name)
                for name in FILTER_COLUMNS
            ),
            F.expr(
                " AND ".join(
                    ["true", *(f"{name} IS NOT NULL" for name in grouping_set)]
                )
            ).alias("is_slice"),
            (is_first & F.isnotnull("customer_id"))
            .cast("bigint")
            .alias("unique_customers"),
        )
        for grouping_set, is_first in _first_in_slice_flags().items()
    ]
    measures = orders.drop(*subtotal_keys).columns
    subtotals = add_up(subtotal_keys, orders).select(
        *measures, F.array(*slices).alias("slices")
    )
    exploded_subtotals = (
        subtotals.select(*measures, F.inline("slices"))
        .filter("is_slice")
        .drop("is_slice")
    )
    return add_up(FILTER_COLUMNS, exploded_subtotals).select(
        *FILTER_COLUMNS,
        "total_orders",
        combine_money("revenue").alias("total_revenue"),
        F.try_divide(combine_money("revenue"), "priced").alias("avg_order_value"),
        "unique_customers",
    )


def cancellation_rate(fact: DataFrame) -> DataFrame:
    """Return total orders, cancelled orders and the percentage cancelled as one row. Refunds are not cancellations."""
    counts = _with_counts(fact).selectExpr(
        "coalesce(sum(row_count), 0) AS total_orders",
        f"coalesce(sum(row_count) FILTER (WHERE {IS_CANCELLED}), 0) AS cancelled_orders",
    )
    return counts.withColumn(
        "cancellation_pct", percent("cancelled_orders", "total_orders")
    )


def kpi_cards(fact: DataFrame, selection: Slice = NO_FILTER) -> DataFrame:
    """Return labels for the slice's four KPIs and the overall cancellation rate, using one fact table scan."""
    slice_revenue = "if(in_slice, net_revenue, NULL)"
    metrics = fact.withColumn("in_slice", selection.condition()).agg(
        F.expr("count_if(in_slice) AS orders"),
        money_sum(slice_revenue).alias("revenue"),
        money_mean(slice_revenue).alias("mean"),
        # FILTER avoids aggregating revenue per customer; nulling IDs outside the slice keeps them out of the shuffle.
        F.expr(
            "count(DISTINCT if(in_slice, customer_id, NULL)) FILTER (WHERE in_slice) AS customers"
        ),
        percent(F.expr(f"count_if({IS_CANCELLED})"), F.expr("count(*)")).alias(
            "cancelled"
        ),
    )
    labels = {
        "total_orders": format_count("orders"),
        "total_revenue": format_millions("revenue"),
        "avg_order_value": format_money("mean"),
        "unique_customers": format_count("customers"),
        "cancellation_rate": format_percent("cancelled"),
    }
    return _unpivot_to_cards(metrics, labels)


def monthly_trend(fact: DataFrame, selection: Slice = NO_FILTER) -> DataFrame:
    """Return revenue and order count for each month with orders, numbered chronologically.

    The unpartitioned window processes only one row per month.
    """
    monthly_totals = (
        selection.of(_with_counts(fact))
        .groupBy("order_year", "order_month")
        .agg(
            money_sum("net_revenue").alias("revenue"),
            F.expr("sum(order_count) AS order_count"),
        )
        .filter("order_year IS NOT NULL")
    )
    position = F.row_number().over(Window.orderBy("order_year", "order_month"))
    return monthly_totals.select(
        format_period("order_year", "order_month").alias("period"),
        "*",
        position.alias("position"),
    )


def revenue_by_region(fact: DataFrame, selection: Slice = NO_FILTER) -> DataFrame:
    """Return each region's revenue and its share of the total across regions."""
    return with_share(_revenue_by(fact, "region", selection), "revenue")


def revenue_by_payment(fact: DataFrame, selection: Slice = NO_FILTER) -> DataFrame:
    """Return each payment method's revenue and its share of the total across methods."""
    return with_share(_revenue_by(fact, "payment_method", selection), "revenue")


def top_categories(
    fact: DataFrame, selection: Slice = NO_FILTER, count: int = 8
) -> DataFrame:
    """Return the top categories by revenue, breaking ties by ascending name."""
    return get_top_n(
        _revenue_by(fact, "category", selection), [F.desc("revenue"), "category"], count
    )


def status_distribution(fact: DataFrame) -> DataFrame:
    """Count orders for each status present in the data."""
    return (
        _with_counts(fact)
        .groupBy("status")
        .agg(F.expr("sum(order_count) AS order_count"))
    )


def top_products(product_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue with display labels, breaking ties by ascending product ID."""
    return get_top_n(
        product_mart, [F.desc("total_revenue"), "product_id"], count
    ).select(
        "product_id",
        "position",
        "category",
        "brand",
        "total_orders",
        "total_revenue",
        "profit_margin_pct",
        format_money("total_revenue").alias("revenue_label"),
        format_percent("profit_margin_pct").alias("margin_label"),
    )


def segment_summary(customer_mart: DataFrame) -> DataFrame:
    """Return buyer count, total spend and average spend by segment."""
    return customer_mart.groupBy("segment").agg(
        F.expr("count(*) AS customers"),
        money_sum("total_spent").alias("total_revenue"),
        money_mean("total_spent").alias("avg_spent"),
    )


def segment_cards(customer_mart: DataFrame) -> DataFrame:
    """Format each segment's customer count and average spend as display labels."""
    return segment_summary(customer_mart).select(
        "segment",
        format_count("customers").alias("customers_label"),
        format_money("avg_spent").alias("avg_spent_label"),
    )


def filter_options(fact: DataFrame) -> DataFrame:
    """Return each filter's options, numbered in display order: years descending, regions and categories by name."""
    options = (
        fact.selectExpr("string(order_year) AS year", "region", "category")
        .unpivot([], None, "dimension", "value")
        .dropna()
        .distinct()
    )
    year_desc = F.expr("if(dimension = 'year', try_cast(value AS INT), NULL)").desc()
    ranked_options = with_row_number(options, ["dimension", year_desc, "value"])
    start_positions = F.broadcast(
        ranked_options.groupBy("dimension").agg(F.min("position").alias("first"))
    )
    return ranked_options.join(start_positions, "dimension").selectExpr(
        "dimension", "value", "int(position - first + 1) AS position"
    )


def load_tables(mart: Layer) -> dict[str, DataFrame]:
    """Load the dashboard tables, using an empty DataFrame for any that has not been built yet."""
    mart.require_complete()
    return {
        name: mart.read_or_empty(name, MART_SCHEMAS[name]) for name in DASHBOARD_TABLES
    }


def page(tables: Mapping[str, DataFrame], selection: Slice = NO_FILTER) -> DataFrame:
    """Return all widget data as rows of ``widget``, ``label`` and ``value``, or no rows if the fact table is empty.

    ``tables`` maps names to stored mart tables. The fact table is scanned twice: once for the KPIs, and once
    to pre-aggregate it for all other widgets.
    """
    aggregated_fact = checkpoint(preaggregate_fact(tables["fact_orders"]))
    if aggregated_fact.isEmpty():
        return create_local_df(
            aggregated_fact.sparkSession,
            [],
            "widget string, label string, value double",
        )

    def to_series(df: DataFrame, label_column: str, value_column: str) -> DataFrame:
        return df.selectExpr(
            f"{label_column} AS label", f"double({value_column}) AS value"
        )

    trend = monthly_trend(aggregated_fact, selection)
    segments = segment_summary(tables["mart_customer_segments"])
    widgets = {
        "kpis": kpis(tables["fact_orders"], selection).unpivot(
            [], None, "label", "value"
        ),
        "cancellation_rate": cancellation_rate(aggregated_fact).unpivot(
            [], "cancellation_pct", "label", "value"
        ),
        "monthly_trend": to_series(trend, "period", "revenue"),
        "monthly_orders": to_series(trend, "period", "order_count"),
        "revenue_by_region": to_series(
            revenue_by_region(aggregated_fact, selection), "region", "revenue"
        ),
        "top_categories": to_series(
            top_categories(aggregated_fact, selection), "category", "revenue"
        ),
        "status_distribution": to_series(
            status_distribution(aggregated_fact), "status", "order_count"
        ),
        "revenue_by_payment": to_series(
            revenue_by_payment(aggregated_fact, selection), "payment_method", "revenue"
        ),
        "top_products": to_series(
            top_products(tables["mart_product_performance"]),
            "product_id",
            "total_revenue",
        ),
        "segment_summary": to_series(segments, "segment", "avg_spent"),
        "segment_customers": to_series(segments, "segment", "customers"),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS widget", "*") for name, df in widgets.items()
    )


def texts(tables: Mapping[str, DataFrame], selection: Slice = NO_FILTER) -> DataFrame:
    """Return the dashboard's display text as rows of ``widget``, ``position``, ``field`` and ``label``.

    Covers the filter options, the KPI cards, the top ten products and the segment cards.
    ``tables`` maps names to stored mart tables. Returns no rows if the fact table is empty.
    """
    fact = tables["fact_orders"]
    if fact.isEmpty():
        return create_local_df(
            fact.sparkSession,
            [],
            "widget string, position int, field string, label string",
        )

    def to_widget_rows(name: Column, df: DataFrame, **labels: Column) -> DataFrame:
        fields = (label.cast("string").alias(field) for field, label in labels.items())
        wide_df = df.select(
            name.alias("widget"), F.col("position").cast("int"), *fields
        )
        return wide_df.unpivot(["widget", "position"], None, "field", "label")

    options = filter_options(fact).withColumn("position", F.col("position") + 1)
    default_options = create_local_df(
        fact.sparkSession, [(name, "All", 1) for name in _FILTER_NAMES], options.schema
    )
    cards = kpi_cards(fact, selection).selectExpr(
        "'kpi_cards' AS widget", "1 AS position", "card AS field", "label"
    )
    products = top_products(tables["mart_product_performance"])
    segments = with_row_number(
        segment_summary(tables["mart_customer_segments"]), ["segment"]
    )
    return union_all(
        [
            to_widget_rows(
                F.col("dimension"),
                default_options.unionByName(options),
                choice=F.col("value"),
            ),
            cards,
            to_widget_rows(
                F.lit("top_products"),
                products,
                **{name: F.col(name) for name in _PRODUCT_FIELDS},
            ),
            to_widget_rows(
                F.lit("segments"),
                segments,
                title=F.concat("segment", F.lit(" Customers")),
                customers=format_count("customers"),
                avg_spent=F.concat(F.lit("Avg "), format_money("avg_spent")),
            ),
        ]
    )
