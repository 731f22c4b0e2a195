"""Reports computed directly from a directory of source tables.

Reports that support dashboard filters default to the slice in their signature; pass ``selection`` to
override it. With a stored mart layer, call the functions of the sibling modules instead.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum, round_money
from ordermill.models import marts
from ordermill.models import queries as model
from ordermill.models.dimensions import build_date_dimension
from ordermill.models.fact import CUSTOMER_ATTRIBUTES, completed, with_customers
from ordermill.operators.dedup import SOURCE_RANK
from ordermill.operators.joins import semi_join
from ordermill.operators.skew import can_broadcast
from ordermill.reports import customers, dashboard, estimates
from ordermill.reports.dashboard import NO_FILTER, Slice
from ordermill.sources.raw import Sources, read_source
from ordermill.sources.scratch import materialize, create_scratch_folder
from ordermill.sources.tables import Layer


def _build_fact_for_selection(
    spark: SparkSession,
    source_dir: str,
    selection: Slice,
    grouped_by: str | None = None,
) -> DataFrame:
    """Build fact rows, joining only the dimensions needed for filtering and grouping."""
    return model.enriched_orders(
        spark,
        source_dir,
        customers=selection.region is not None or grouped_by == "region",
        products=selection.category is not None or grouped_by == "category",
    )


def _regional_revenue(
    spark: SparkSession, source_dir: str, selection: Slice, *kept: str
) -> DataFrame:
    """Build the input for summing a slice's ``net_revenue`` by region and the ``kept`` columns.

    If the customer table is too large to broadcast, orders are pre-aggregated by customer to reduce the join shuffle.
    """
    staged_customers = model.stg_customers(spark, source_dir)
    if can_broadcast(staged_customers.select("customer_id", *CUSTOMER_ATTRIBUTES)):
        return _build_fact_for_selection(spark, source_dir, selection, "region")
    all_regions_filter = replace(selection, region=None)
    orders = all_regions_filter.of(
        _build_fact_for_selection(spark, source_dir, all_regions_filter)
    )
    group_keys = [
        name
        for name in ("customer_id", "status", "order_year", "category", *kept)
        if name in orders.columns
    ]
    return with_customers(
        orders.groupBy(*group_keys).agg(money_sum("net_revenue").alias("net_revenue")),
        staged_customers,
    )


def order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order, revenue, customer and product totals that accompany the quality report."""
    return dashboard.order_metrics(model.enriched_orders(spark, source_dir))


def cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cancellation rate across all orders."""
    return dashboard.cancellation_rate(model.enriched_orders(spark, source_dir))


def kpi_cards(
    spark: SparkSession, source_dir: str, selection: Slice = NO_FILTER
) -> DataFrame:
    """Return the five headline KPIs, formatted for the dashboard."""
    return dashboard.kpi_cards(
        _build_fact_for_selection(spark, source_dir, selection), selection
    )


def slice_orders(
    spark: SparkSession,
    source_dir: str,
    selection: Slice = Slice(2023, "Coast", "Audio"),
) -> DataFrame:
    """Return the completed orders that match the filters."""
    return selection.of(_build_fact_for_selection(spark, source_dir, selection)).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "payment_method",
        "net_revenue",
    )


def kpis(
    spark: SparkSession, source_dir: str, selection: Slice = Slice(2023, "Coast")
) -> DataFrame:
    """Return a slice's order count, revenue, average order value and distinct customer count."""
    return dashboard.kpis(
        _build_fact_for_selection(spark, source_dir, selection), selection
    )


def monthly_trend(
    spark: SparkSession, source_dir: str, selection: Slice = Slice(category="Audio")
) -> DataFrame:
    """Return a slice's revenue and order count by month."""
    return dashboard.monthly_trend(
        _build_fact_for_selection(spark, source_dir, selection), selection
    )


def revenue_by_region(
    spark: SparkSession, source_dir: str, selection: Slice = Slice(2023)
) -> DataFrame:
    """Return a slice's revenue and revenue share by region."""
    return dashboard.revenue_by_region(
        _regional_revenue(spark, source_dir, selection), selection
    )


def revenue_by_payment(
    spark: SparkSession, source_dir: str, selection: Slice = Slice(region="Highlands")
) -> DataFrame:
    """Return a slice's revenue and revenue share by payment method."""
    return dashboard.revenue_by_payment(
        _build_fact_for_selection(spark, source_dir, selection), selection
    )


def top_categories(
    spark: SparkSession,
    source_dir: str,
    selection: Slice = Slice(2022, "Coast"),
    count: int = 8,
) -> DataFrame:
    """Return a slice's top categories by revenue."""
    return dashboard.top_categories(
        _build_fact_for_selection(spark, source_dir, selection, "category"),
        selection,
        count,
    )


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by status."""
    return dashboard.status_distribution(model.enriched_orders(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by revenue, with display labels."""
    return dashboard.top_products(
        marts.aggregate_product_totals(
            model.enriched_orders(spark, source_dir, products=True)
        ),
        count,
    )


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return buyer count, total spend and average spend by segment."""
    return dashboard.segment_summary(model.mart_customer_segments(spark, source_dir))


def segment_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each segment's customer count and average spend, formatted for the dashboard."""
    return dashboard.segment_cards(model.mart_customer_segments(spark, source_dir))


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the year, region and category filter options, numbered in display order.

    The dimensions are joined to the orders' distinct customer and product keys rather than to every order.
    """
    orders = model.enriched_orders(spark, source_dir).selectExpr(
        "string(order_year)", "customer_id", "product_id"
    )
    distinct_values = materialize(
        orders.unpivot([], None, "name", "value").dropna().distinct()
    )

    def get_distinct_values(name: str) -> DataFrame:
        return distinct_values.filter(F.col("name") == name).select(
            F.col("value").alias(name)
        )

    regions = semi_join(
        model.stg_customers(spark, source_dir),
        get_distinct_values("customer_id"),
        "customer_id",
    )
    categories = semi_join(
        model.stg_products(spark, source_dir),
        get_distinct_values("product_id"),
        "product_id",
    )
    years_and_regions = get_distinct_values("order_year").unionByName(
        regions.select("region"), allowMissingColumns=True
    )
    return dashboard.filter_options(
        years_and_regions.unionByName(
            categories.select("category"), allowMissingColumns=True
        )
    )


def kpis_every_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of filters, so that a dashboard can look them up."""
    return dashboard.kpis_by_slice(model.fact_orders(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first purchase."""
    return customers.cohort_retention(model.enriched_orders(spark, source_dir))


def customer_rfm(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 1, 1)
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.rfm_scores(model.mart_customer_segments(spark, source_dir), as_of)


def clv_bucket_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the lifetime-value bucket transitions caused by applying the order feed.

    The feed never overwrites a raw order, so both mart snapshots are derived from one deduplicated table.
    """
    orders = model.enriched_orders(
        spark, source_dir, raw_orders=Sources(spark, source_dir).orders_with_feed()
    )
    staged_customers = model.stg_customers(spark, source_dir)
    before = marts.customer_segments(
        orders.filter(F.col(SOURCE_RANK) == 0), staged_customers
    )
    return customers.clv_bucket_transitions(
        before, marts.customer_segments(orders, staged_customers)
    )


def segment_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer segment transitions by quarter, previous segment and new segment."""
    return customers.segment_transitions(model.customer_history(spark, source_dir))


def repeat_purchase_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count category transitions between each customer's consecutive purchases, with the average gap in days."""
    return customers.purchase_flows(
        model.enriched_orders(spark, source_dir, products=True)
    )


def approx_unique_customers(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of buyers per month and region, then estimate distinct buyers from the sketches."""
    layer = Layer(spark, work_dir or create_scratch_folder(spark, "buyer-sketches"))
    sketches = estimates.buyer_sketches(
        model.enriched_orders(spark, source_dir, customers=True)
    )
    return estimates.estimate_distinct_buyers(layer.store("buyer_sketches", sketches))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by category."""
    return estimates.order_value_quantiles(
        model.enriched_orders(spark, source_dir, products=True)
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers and products with at least 1% of the raw orders, such as guest accounts and best sellers."""
    return estimates.find_heavy_hitters(
        read_source(spark, source_dir, "raw_orders"), ["customer_id", "product_id"]
    )
