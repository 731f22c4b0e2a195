"""Tests for the data quality rule engine and quarantine."""

import re
from dataclasses import dataclass

from pyspark.sql import functions as F

from ordermill.models.staging import stage_orders
from ordermill.quality import queries
from ordermill.quality.rules import (
    AcceptedValues,
    HasColumn,
    InRange,
    NonEmpty,
    NotNull,
    Rule,
    Unique,
    check_table,
)
from ordermill.session import create_local_df
from ordermill.sources.raw import Sources, read_source
from tests.compare import assert_rows, get_final_plan
from tests.shops import NAN, source


def test_each_rule_reports_violation_count_and_status(spark):
    rows = [("a", 0.0), ("a", 1.0), (None, 1.5), (None, NAN), ("b", None)]
    expected = {
        NonEmpty(): (0, "passed"),
        HasColumn("id"): (0, "passed"),
        HasColumn("gone"): (1, "failed"),
        NotNull("rate"): (2, "failed"),
        NotNull("gone"): (None, "skipped"),
        Unique("id"): (2, "failed"),
        Unique("rate"): (1, "failed"),
        AcceptedValues("id", ("a",)): (3, "failed"),
        InRange("rate", 0, 1): (1, "warning"),
    }
    findings = check_table(
        create_local_df(spark, rows, "id string, rate double"), "rates", list(expected)
    )
    assert_rows(
        findings,
        [
            ("rates", rule.name, rule.column, count, 5, status)
            for rule, (count, status) in expected.items()
        ],
    )


def test_custom_and_builtin_rules_share_one_scan_except_unique(spark, tidy_shop):
    @dataclass(frozen=True)
    class StartsWith(Rule):
        prefix: str
        name = "starts_with"

        def violations(self):
            return F.count_if(~F.col(self.column).startswith(self.prefix))

    rules = [StartsWith("order_date", "2023"), Unique("order_id"), NotNull("amount")]
    findings = check_table(read_source(spark, tidy_shop, "raw_orders"), "orders", rules)
    assert_rows(
        findings.select("rule", "violations"),
        [("starts_with", 1), ("unique", 1), ("not_null", 0)],
    )
    read_schemas = re.findall("ReadSchema: struct<(.*)>", get_final_plan(findings))
    assert read_schemas == ["order_date:string,amount:double", "order_id:string"]


def test_required_columns_reports_missing_column_and_checks_remaining_columns(
    spark, tidy_shop, tmp_path
):
    drifted_sources = Sources(spark, tmp_path / "changed")
    orders, customers, products = Sources(spark, tidy_shop).raw_tables()
    orders = orders.withColumnRenamed("amount", "total").replace("O2", None)
    orders.write.parquet(drifted_sources.path_of("raw_orders"))
    customers.write.parquet(drifted_sources.path_of("raw_customers"))
    products.selectExpr("1 AS extra", *reversed(products.columns)).write.parquet(
        drifted_sources.path_of("raw_products")
    )

    report = queries.required_columns(spark, drifted_sources.folder)
    assert_rows(
        report.filter("null_count IS DISTINCT FROM 0"),
        [
            ("raw_orders", "amount", False, None, 4, False),
            ("raw_orders", "order_id", True, 1, 4, False),
        ],
    )
    assert_rows(
        report.filter("source_valid").select("table_name").distinct(),
        [("raw_customers",), ("raw_products",)],
    )
