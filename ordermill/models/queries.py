"""Queries that build the data model's tables directly from a directory of source tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import dimensions, fact, marts, staging
from ordermill.operators.skew import SkewConfig
from ordermill.session import use_small_partitions
from ordermill.sources.raw import read_source
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)


def enriched_orders(
    spark: SparkSession,
    source_dir: str,
    *,
    customers: bool = False,
    products: bool = False,
    raw_orders: DataFrame | None = None,
) -> DataFrame:
    """Return order fact rows with only the requested lookups, so reports avoid unnecessary joins.

    If given, ``raw_orders`` overrides the orders in ``source_dir``.
    """
    if raw_orders is None:
        raw_orders = read_source(spark, source_dir, "raw_orders")
    orders = fact.with_revenue(staging.stage_orders(raw_orders))
    skew = fact.detect_order_skew(raw_orders)
    if customers:
        orders = fact.with_customers(orders, stg_customers(spark, source_dir), skew)
    if products:
        orders = fact.with_products(orders, stg_products(spark, source_dir), skew)
    return orders


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the full SCD Type 2 customer history from registrations and all dated updates."""
    updates = read_source(spark, source_dir, "customer_updates")
    return dimensions.customer_history(stg_customers(spark, source_dir), updates)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the first record per order, then validate and clean it. Logs the number of duplicates removed."""
    staged, count_duplicates = staging.stage_and_count_orders(
        read_source(spark, source_dir, "raw_orders")
    )
    with use_small_partitions(spark):
        materialized = materialize(staged)
    log.info("stg_orders: %d duplicate rows removed", count_duplicates())
    return materialized


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first record per customer, with a normalised name and email."""
    return staging.stage_customers(read_source(spark, source_dir, "raw_customers"))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first record per product, with a cleaned price and cost and a derived margin."""
    return staging.stage_products(read_source(spark, source_dir, "raw_products"))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the initial load of the customer dimension, with validity dates and a record hash."""
    return dimensions.customer_dimension(stg_customers(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension."""
    return dimensions.build_product_dimension(stg_products(spark, source_dir))


def order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension, extending the default range to cover every order date."""
    orders = enriched_orders(spark, source_dir)
    min_date, max_date = orders.selectExpr(
        "date(min(order_date))", "date(max(order_date))"
    ).first()
    start = dimensions.CALENDAR_START
    end = dimensions.CALENDAR_END
    return dimensions.build_date_dimension(
        spark, min(min_date or start, start), max(max_date or end, end)
    )


def fact_orders(
    spark: SparkSession, source_dir: str, raw_orders: DataFrame | None = None
) -> DataFrame:
    """Return cleaned orders of every status, with customer and product attributes and five monetary measures.

    If given, ``raw_orders`` overrides the orders in ``source_dir``.
    """
    if raw_orders is None:
        raw_orders = read_source(spark, source_dir, "raw_orders")
    staged = (
        staging.stage_orders(raw_orders),
        stg_customers(spark, source_dir),
        stg_products(spark, source_dir),
    )
    return fact.build_order_fact(*staged, fact.detect_order_skew(raw_orders))


def fact_orders_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its customer's city, region and segment as of the order date."""
    orders = enriched_orders(spark, source_dir).select(
        "order_id", "customer_id", "order_date", "status", "net_revenue"
    )
    skew = SkewConfig(read_source(spark, source_dir, "raw_orders"), "order_id")
    return fact.with_customers_as_of(orders, customer_history(spark, source_dir), skew)


def mart_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate completed orders into revenue, profit, and order and customer counts by month and region."""
    return marts.monthly_revenue(fact_orders(spark, source_dir))


def mart_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's completed order count, spend and lifetime-value bucket."""
    return marts.customer_segments(
        enriched_orders(spark, source_dir), stg_customers(spark, source_dir)
    )


def mart_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's completed order count, units, revenue, profit, margin and revenue rank."""
    return marts.product_performance(enriched_orders(spark, source_dir, products=True))
