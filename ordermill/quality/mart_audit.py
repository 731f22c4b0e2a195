"""Cross-table checks on a stored mart layer, plus checks on the two marts not covered by the publishing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.models.marts import AGGREGATES
from ordermill.operators.joins import anti_join
from ordermill.quality.rules import (
    FAILED,
    FINDINGS_SCHEMA,
    PASSED,
    WARNING,
    check_tables,
)
from ordermill.quality.suites import AUDIT_RULES
from ordermill.schemas import MART_SCHEMAS
from ordermill.session import run_concurrently, create_local_df
from ordermill.sources.tables import Layer


def find_mismatched_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose column values or row counts differ between the DataFrames. The comparison is null-safe."""
    signed_df = left_df.withColumn("_sign", F.lit(1)).unionByName(
        right_df.withColumn("_sign", F.lit(-1))
    )
    count_diff_df = signed_df.groupBy(*left_df.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    return count_diff_df.filter("_balance <> 0").select(*keys).distinct()


def audit_mart_layer(mart: Layer) -> DataFrame:
    """Audit the currently stored mart layer and return the findings. Missing tables are treated as empty.

    ``matches_fact`` fails for each aggregate mart key that a rebuild from the stored fact table would change.
    ``in_calendar`` warns for each order date missing from the date dimension.
    """
    tables = run_concurrently(
        mart.spark,
        lambda name: mart.read_or_empty(name, MART_SCHEMAS[name]),
        MART_SCHEMAS,
    )
    fact_df = tables["fact_orders"]

    def run_cross_table_check(name: str) -> tuple:
        if name == "fact_orders":
            rule = "in_calendar"
            column = "date_id"
            severity = WARNING
            violations_df = anti_join(
                fact_df.select(column).dropna().distinct(), tables["dim_date"], column
            )
        else:
            rule = "matches_fact"
            column = "*"
            severity = FAILED
            expected_df = AGGREGATES[name].build(fact_df)
            violations_df = find_mismatched_keys(
                expected_df,
                tables[name].select(*expected_df.columns),
                AGGREGATES[name].keys,
            )
        violation_count = violations_df.count()
        return (
            name,
            rule,
            column,
            violation_count,
            tables[name].count(),
            severity if violation_count else PASSED,
        )

    findings = run_concurrently(
        mart.spark, run_cross_table_check, ["fact_orders", *AGGREGATES]
    ).values()
    return create_local_df(
        mart.spark,
        [*check_tables(tables, AUDIT_RULES).collect(), *findings],
        FINDINGS_SCHEMA,
    )
