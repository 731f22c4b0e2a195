"""Data quality rules, and functions that evaluate multiple rules on a table in one shared aggregation.

Findings have one row per rule: ``table_name``, ``rule``, ``column_name``, ``violations``, ``row_count``
and ``status``. The status is ``passed``, ``failed`` or ``warning``, or ``skipped`` if the rule's column
is missing from the table. NaN is treated as null.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ordermill.operators.dedup import count_duplicates
from ordermill.session import union_all

PASSED = "passed"
FAILED = "failed"
WARNING = "warning"
SKIPPED = "skipped"
WHOLE_TABLE = "*"
ALL_TABLES = "ALL"
FINDINGS_SCHEMA = "table_name string, rule string, column_name string, violations bigint, row_count bigint, status string"


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a rule on one column. Subclasses must define ``name`` and :meth:`violations`.

    Rules with ``shuffles`` set run separately, to avoid shuffling the other rules' counters with every column value.
    """

    column: str

    name: ClassVar[str]
    severity: ClassVar[str] = FAILED
    violations_if_absent: ClassVar[int | None] = None
    shuffles: ClassVar[bool] = False

    @abstractmethod
    def violations(self) -> Column:
        """Return an aggregate expression that counts violations, assuming the column exists."""


@dataclass(frozen=True)
class NonEmpty(Rule):
    """Check that the table has at least one row."""

    column: str = WHOLE_TABLE
    name = "non_empty"

    def violations(self) -> Column:
        return F.expr("if(count(*) = 0, 1L, 0L)")


class HasColumn(Rule):
    """Check that the column exists."""

    name = "has_column"
    violations_if_absent = 1

    def violations(self) -> Column:
        return F.lit(0)


class NotNull(Rule):
    """Check that the column contains no nulls. Empty strings pass."""

    name = "not_null"

    def violations(self) -> Column:
        return F.expr(f"count_if(`{self.column}` IS NULL)")


@dataclass(frozen=True)
class Unique(Rule):
    """Check that values are unique among the rows matching ``where``. Repeated nulls count as duplicates."""

    where: str = "true"
    name = "unique"
    shuffles = True

    def violations(self) -> Column:
        return count_duplicates(self.column, self.where)


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Check that every value is in ``values``. Nulls count as violations."""

    values: Sequence
    name = "accepted_values"

    def violations(self) -> Column:
        return F.count_if(~F.col(self.column).isin(*self.values).eqNullSafe(True))


@dataclass(frozen=True)
class InRange(Rule):
    """Check that values are within the inclusive bounds. Nulls pass, and violations are only warnings."""

    low: float
    high: float
    name = "range"
    severity = WARNING

    def is_broken(self) -> Column:
        return ~F.col(self.column).between(self.low, self.high)

    def violations(self) -> Column:
        return F.count_if(self.is_broken())


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: F.expr(f"if(isnan(`{name}`), NULL, `{name}`)") for name in float_columns}
    )


def check_table(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` on one table and return the findings. Every rule is evaluated, even if others fail."""
    rule_groups = [
        [rule for rule in rules if not rule.shuffles],
        *([rule] for rule in rules if rule.shuffles),
    ]
    return union_all(
        _check_rules_in_one_pass(df, table_name, group)
        for group in rule_groups
        if group
    )


def _check_rules_in_one_pass(
    df: DataFrame, table_name: str, rules: Sequence[Rule]
) -> DataFrame:
    available_columns = {WHOLE_TABLE, *df.columns}
    count_exprs = [
        (
            rule.violations()
            if rule.column in available_columns
            else F.lit(rule.violations_if_absent)
        )
        for rule in rules
    ]
    metrics_df = nan_as_null(df).agg(
        F.array(*count_exprs).cast("array<bigint>").alias("counts"),
        F.expr("count(*) AS row_count"),
    )

    def get_rule_attribute(attribute: str) -> Column:
        return F.get(F.lit([getattr(rule, attribute) for rule in rules]), "number")

    violations = F.col("violations")
    status = (
        F.when(violations == 0, PASSED)
        .when(violations > 0, get_rule_attribute("severity"))
        .otherwise(SKIPPED)
    )
    return metrics_df.selectExpr(
        "posexplode(counts) AS (number, violations)", "row_count"
    ).select(
        F.lit(table_name).alias("table_name"),
        get_rule_attribute("name").alias("rule"),
        get_rule_attribute("column").alias("column_name"),
        violations,
        "row_count",
        status.alias("status"),
    )


def check_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return the combined findings for all ``tables`` that have an entry in ``rules``."""
    return union_all(
        check_table(df, name, rules[name])
        for name, df in tables.items()
        if name in rules
    )


def summarize_findings(findings_df: DataFrame) -> DataFrame:
    """Count findings by status, per table and overall (``ALL``). Only failed checks produce a failed verdict."""
    status_counts_df = findings_df.rollup("table_name").agg(
        F.expr(f"count_if(status = '{PASSED}') AS passed"),
        F.expr(f"count_if(status = '{FAILED}') AS failed"),
        F.expr(f"count_if(status = '{WARNING}') AS warnings"),
        F.expr(f"count_if(status = '{SKIPPED}') AS skipped"),
    )
    verdict = F.when(F.col("failed") > 0, FAILED).otherwise(PASSED)
    return status_counts_df.fillna({"table_name": ALL_TABLES}).withColumn(
        "verdict", verdict
    )


def required_column_report(findings_df: DataFrame) -> DataFrame:
    """Report each required column's presence and null count, and whether its source table is valid overall."""
    source_valid = F.bool_and(F.col("status") != FAILED).over(
        Window.partitionBy("table_name")
    )
    return (
        findings_df.withColumn("source_valid", source_valid)
        .filter(F.col("column_name") != WHOLE_TABLE)
        .groupBy("table_name", "column_name")
        .agg(
            F.expr(f"bool_or(rule = '{HasColumn.name}' AND violations = 0) AS present"),
            F.expr(
                f"max(violations) FILTER (WHERE rule = '{NotNull.name}') AS null_count"
            ),
            F.expr("max(row_count) AS row_count"),
            F.expr("bool_and(source_valid) AS source_valid"),
        )
    )
