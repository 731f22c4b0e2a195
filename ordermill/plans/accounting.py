"""Staging with row-level reconciliation: every source row is either staged or quarantined with a reject reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.plans.model import STAGING_TABLES, build_staging
from ordermill.quality.audits import later_copies, rejected_orders
from ordermill.session import run_concurrently, union_all
from ordermill.sources.raw import BUSINESS_KEYS, RAW_TABLES, Sources
from ordermill.sources.tables import Layer

REJECT_TABLES = ("order_rejects", "customer_rejects", "product_rejects")


def stage_with_rejects(sources: Sources, staging: Layer, quarantine: Layer) -> None:
    """Write the three staging tables, and quarantine each rejected row with its source columns and ``reason``."""
    raw = sources.raw_tables()
    build_staging(raw, staging)
    rejected_dfs = (
        rejected_orders(raw.orders),
        later_copies(raw.customers, "customer_id"),
        later_copies(raw.products, "product_id"),
    )
    rejects = dict(zip(REJECT_TABLES, rejected_dfs))
    run_concurrently(
        sources.spark, lambda name: quarantine.write(name, rejects[name]), rejects
    )


def build_row_outcomes(staging: Layer, quarantine: Layer) -> DataFrame:
    """Return each source row's ``position``, its key's ``first_position`` and its ``outcome``, from the stored tables.

    A position is ``ingest_seq`` plus one. For a source without that column, this is the row number in file order.
    """
    outcome_dfs = []
    for raw_table, staging_table, reject_table in zip(
        RAW_TABLES, STAGING_TABLES, REJECT_TABLES
    ):
        staged_df = staging.read(staging_table).withColumns(
            {"first_seq": F.col("ingest_seq"), "reason": F.lit("kept")}
        )
        select_exprs = [
            f"'{raw_table}' AS table_name",
            "ingest_seq + 1 AS position",
            f"{BUSINESS_KEYS[raw_table]} AS key_value",
            "first_seq + 1 AS first_position",
            "reason AS outcome",
        ]
        outcome_dfs += [
            df.selectExpr(*select_exprs)
            for df in (staged_df, quarantine.read(reject_table))
        ]
    return union_all(outcome_dfs)
