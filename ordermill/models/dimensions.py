"""The customer, product and date dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    date_key,
    date_literal,
    day_name,
    is_weekend,
    month_name,
)
from ordermill.functions.text import row_hash
from ordermill.models.staging import clean_customers
from ordermill.operators.dedup import INGEST_SEQ, deduplicate_keep_last
from ordermill.operators.history import (
    history_from_timeline,
    merge_snapshot,
    init_history,
)
from ordermill.schemas import CUSTOMER_RECORD_SCHEMA, MART_SCHEMAS

# Default range of the date dimension, and the effective date of the initial customer load.
CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2024, 12, 31)
HISTORY_START = date(2022, 1, 1)

# A change in a tracked column creates a new SCD Type 2 version; the hashed columns make up record_hash.
TRACKED_COLUMNS = ("city", "segment")
HASHED_COLUMNS = ("customer_name", "city", "segment")


def _build_customer_records(customers: DataFrame, *extra_columns: str) -> DataFrame:
    return customers.selectExpr(
        *CUSTOMER_RECORD_SCHEMA.names, *extra_columns
    ).withColumn("record_hash", row_hash(*HASHED_COLUMNS))


def _as_customer_dimension(history: DataFrame) -> DataFrame:
    return history.selectExpr(*MART_SCHEMAS["dim_customers"].names)


def customer_dimension(
    customers: DataFrame, valid_from: date = HISTORY_START
) -> DataFrame:
    """Build the initial load of the SCD Type 2 customer dimension, with one current version per staged customer."""
    return _as_customer_dimension(
        init_history(_build_customer_records(customers), valid_from)
    )


def merge_customers(
    history: DataFrame,
    customers: DataFrame,
    as_of: date,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Merge a snapshot of cleaned customers (one row per id) taken on ``as_of`` into the customer history."""
    return merge_snapshot(
        history, _build_customer_records(customers), "customer_id", tracked, as_of
    )


def build_initial_entries(
    customers: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Convert cleaned customers (one row per id) to initial timeline entries dated ``start``."""
    return _build_customer_records(customers).withColumns(
        {INGEST_SEQ: F.lit(0).cast("long"), "batch_date": F.lit(start)}
    )


def history_to_entries(history: DataFrame) -> DataFrame:
    """Convert each version to a timeline entry dated ``valid_from``, ordered before any update on the same day."""
    entries = history.withColumns(
        {INGEST_SEQ: F.lit(None).cast("long"), "batch_date": F.col("valid_from")}
    )
    return _build_customer_records(entries, INGEST_SEQ, "batch_date")


def updates_to_entries(updates: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Convert raw updates after ``start`` to cleaned timeline entries, keeping the latest per customer and day."""
    valid_updates = updates.filter(
        F.col("customer_id").isNotNull() & (F.col("batch_date") > start)
    )
    return _build_customer_records(
        clean_customers(
            deduplicate_keep_last(valid_updates, "customer_id", "batch_date")
        ),
        INGEST_SEQ,
        "batch_date",
    )


def build_customer_versions(
    entries: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build the SCD Type 2 customer history from timeline entries (one per customer and day)."""
    return _as_customer_dimension(
        history_from_timeline(entries, "customer_id", "batch_date", tracked)
    )


def customer_history(
    customers: DataFrame,
    updates: DataFrame,
    start: date = HISTORY_START,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build the full customer history in one pass. Equivalent to merging each day's updates in date order."""
    return build_customer_versions(
        build_initial_entries(customers, start).unionByName(
            updates_to_entries(updates, start)
        ),
        tracked,
    )


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension from cleaned products."""
    return products.selectExpr(*MART_SCHEMAS["dim_products"].names)


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` through ``end``. ``week`` is the ISO week; ``year`` is the calendar year."""
    day = F.col("full_date")
    is_month_end = day == F.last_day(day)
    num_days = max((end - start).days + 1, 0)
    day_offsets = spark.range(num_days, numPartitions=num_days // 10_000 + 1)
    return day_offsets.select(
        F.date_add(date_literal(start), F.col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_id"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        month_name(day).alias("month_name"),
        F.weekofyear(day).alias("week"),
        F.dayofmonth(day).alias("day"),
        day_name(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
        is_month_end.alias("is_month_end"),
        (is_month_end & F.month(day).isin(3, 6, 9, 12)).alias("is_quarter_end"),
    )
