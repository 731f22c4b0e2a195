"""Aggregate marts over completed orders. Each mart excludes orders with a null in any of its grouping keys."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import bucket_label
from ordermill.functions.money import money_mean, money_sum, percent, round_money
from ordermill.models.fact import completed, with_customers
from ordermill.operators.ordering import with_average_rank
from ordermill.schemas import MART_SCHEMAS

MONTH_KEYS = ("order_year", "order_month", "region")
CUSTOMER_KEYS = ("customer_id", "segment", "region")
PRODUCT_KEYS = ("product_id", "category", "brand")

# Customer lifetime value (CLV) buckets, each with its exclusive lower bound on spend.
CLV_BUCKETS = {"Low": 0, "Medium": 10_000, "High": 50_000, "Platinum": 200_000}


def aggregate_revenue(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``total_orders`` and rounded ``total_revenue`` by ``keys``, using the same definitions as the marts."""
    return (
        completed(fact, *keys)
        .groupBy(*keys)
        .agg(
            F.count("order_id").alias("total_orders"),
            round_money(money_sum("net_revenue")).alias("total_revenue"),
        )
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, profit and distinct customers by month and region. Unknown products add no profit."""
    return (
        completed(fact, *MONTH_KEYS)
        .groupBy(*MONTH_KEYS)
        .agg(
            F.count("order_id").alias("total_orders"),
            round_money(money_sum("net_revenue")).alias("total_revenue"),
            round_money(money_sum("gross_profit")).alias("total_profit"),
            round_money(money_mean("net_revenue")).alias("avg_order_value"),
            # FILTER makes Spark aggregate the monetary measures separately from the distinct count, not per customer.
            F.expr(
                "count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL) AS total_customers"
            ),
        )
    )


def customer_segments(
    fact: DataFrame,
    customers: DataFrame | None = None,
    buckets: Mapping[str, float] = CLV_BUCKETS,
) -> DataFrame:
    """Compute each customer's order count, spend, first and last order dates and lifetime-value bucket.

    Pass the staged ``customers`` if the orders do not have segment and region yet. The orders are then
    aggregated before the join, so it shuffles one row per customer instead of one per order.
    """
    keys = CUSTOMER_KEYS if customers is None else ("customer_id",)
    totals = (
        completed(fact, *keys)
        .groupBy(*keys)
        .agg(
            F.count("order_id").alias("total_orders"),
            round_money(money_sum("net_revenue")).alias("total_spent"),
            round_money(money_mean("net_revenue")).alias("avg_order_value"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    if customers is not None:
        totals = with_customers(totals, customers).dropna(subset=CUSTOMER_KEYS)
    bucketed = totals.withColumn(
        "clv_bucket", bucket_label(F.col("total_spent"), buckets)
    )
    return bucketed.selectExpr(*MART_SCHEMAS["mart_customer_segments"].names)


def aggregate_product_totals(fact: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue, profit, unweighted mean price and discount, and margin by product.

    The total quantity is null on overflow, so a single extreme value cannot fail a refresh.
    """
    return (
        completed(fact, *PRODUCT_KEYS)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.count("order_id").alias("total_orders"),
            F.expr("try_sum(coalesce(quantity, 0))").alias("total_qty"),
            round_money(money_sum("net_revenue")).alias("total_revenue"),
            round_money(money_sum("gross_profit")).alias("total_profit"),
            round_money(money_mean("unit_price")).alias("avg_price"),
            round_money(money_mean("discount")).alias("avg_discount"),
        )
        .withColumn(
            "profit_margin_pct", round_money(percent("total_profit", "total_revenue"))
        )
    )


def with_revenue_rank(totals: DataFrame) -> DataFrame:
    """Rank product totals by revenue. Ties get their average rank, rounded down."""
    ranked = with_average_rank(totals, "total_revenue", "product_id", "revenue_rank")
    return ranked.withColumn("revenue_rank", F.floor("revenue_rank"))


def product_performance(fact: DataFrame) -> DataFrame:
    """Aggregate product totals and rank them by revenue."""
    return with_revenue_rank(aggregate_product_totals(fact))


class AggregateSpec(NamedTuple):
    """The function that builds a mart from the fact table, and the mart's unique key columns."""

    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


AGGREGATES = {
    "mart_monthly_revenue": AggregateSpec(monthly_revenue, MONTH_KEYS),
    "mart_customer_segments": AggregateSpec(customer_segments, ("customer_id",)),
    "mart_product_performance": AggregateSpec(product_performance, ("product_id",)),
}
