"""Data quality checks and audits that run directly on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.models import marts
from ordermill.models import queries as model
from ordermill.models.dimensions import build_date_dimension
from ordermill.models.fact import completed, detect_order_skew
from ordermill.models.staging import stage_orders
from ordermill.quality.cleaning import count_staging_changes
from ordermill.quality.rules import (
    check_tables,
    nan_as_null,
    required_column_report,
    summarize_findings,
)
from ordermill.quality.suites import MART_RULES, ORDER_RULES, SOURCE_RULES
from ordermill.session import run_concurrently, union_all
from ordermill.sources.raw import BUSINESS_KEYS, RAW_TABLES, Sources, read_source
from ordermill.sources.scratch import materialize, create_scratch_folder
from ordermill.sources.tables import Layer


def validate_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the raw tables and later deliveries are non-empty, with required columns present and non-null."""
    return check_tables(
        run_concurrently(
            spark, Sources(spark, source_dir).read_as_stored, SOURCE_RULES
        ),
        SOURCE_RULES,
    )


def required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each required column of the raw tables exists in the stored files, and its null count."""
    tables = run_concurrently(
        spark, Sources(spark, source_dir).read_as_stored, RAW_TABLES
    )
    return required_column_report(check_tables(tables, SOURCE_RULES))


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all checks on the fact table, the three dimensions and the monthly mart.

    The fact table is materialized once, with only the columns that its checks and the monthly mart need.
    """
    needed_columns = {
        *(rule.column for rule in ORDER_RULES),
        *marts.MONTH_KEYS,
        "net_revenue",
        "gross_profit",
    }
    fact_df = model.fact_orders(spark, source_dir)
    fact_df = materialize(
        fact_df.select(*(name for name in fact_df.columns if name in needed_columns))
    )
    tables = {
        "fact_orders": fact_df,
        "dim_customers": model.dim_customers(spark, source_dir),
        "dim_products": model.dim_products(spark, source_dir),
        "dim_date": build_date_dimension(spark),
        "mart_monthly_revenue": marts.monthly_revenue(fact_df),
    }
    return check_tables(tables, MART_RULES)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a pass/fail verdict for each checked table, plus an overall verdict."""
    return summarize_findings(quality_suite(spark, source_dir))


def raw_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the fact table's rules to the raw orders to measure source data quality."""
    tables = run_concurrently(
        spark, Sources(spark, source_dir).read_as_stored, ("raw_orders", "order_feed")
    )
    return check_tables(tables, dict.fromkeys(tables, ORDER_RULES))


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values that staging filled, corrected or could not parse, per column."""
    return count_staging_changes(Sources(spark, source_dir).raw_tables())
