"""Tests for a warehouse across multiple runs: backfills, customer history, incremental loads, audits and retention."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.cli import EXIT_VALIDATION_FAILED, main
from ordermill.incremental.queries import materialize_lookups
from ordermill.operators.history import END_OF_TIME
from ordermill.plans.model import rebuild_year
from ordermill.plans.warehouse import Warehouse
from ordermill.quality.mart_audit import audit_mart_layer
from ordermill.reports import dashboard
from ordermill.sources.raw import DELIVERY_TABLES, ShopTables, Sources
from ordermill.sources.tables import IncompleteTableError
from tests.compare import assert_rows, get_parquet_mtimes
from tests.shops import make_customer, source, make_clean_tables, write_rows, write_shop

CITY_CHANGE_DATE = date(2024, 2, 1)
TWO_VERSIONS = [
    ("Portsea", date(2022, 1, 1), CITY_CHANGE_DATE),
    ("Fellgate", CITY_CHANGE_DATE, END_OF_TIME),
]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("refreshed")
    source_dir = write_shop(folder / "sources", **make_clean_tables())
    assert (
        main(
            [
                "refresh",
                "--sources",
                source_dir,
                "--warehouse",
                str(folder / "warehouse"),
            ]
        )
        == 0
    )
    return folder / "warehouse"


@pytest.fixture
def warehouse(spark, refreshed, tmp_path) -> Warehouse:
    """Return a copy of the refreshed warehouse. Using a copy also verifies that warehouses are relocatable."""
    return Warehouse(spark, shutil.copytree(refreshed, tmp_path / "warehouse"))


def run(warehouse: Warehouse, *command: str) -> int:
    return main([*command, "--warehouse", warehouse.folder.path])


def get_first_customer_versions(history_df):
    return history_df.filter("customer_id = 'C1'").select(
        "city", "valid_from", "valid_to"
    )


def make_delivery(spark, orders=(), customers=(), products=()) -> ShopTables:
    table_rows = zip(DELIVERY_TABLES, (orders, customers, products))
    return ShopTables(*(source(spark, table, list(rows)) for table, rows in table_rows))


def test_backfill_fails_when_mart_layer_is_incomplete(spark, warehouse, tidy_shop):
    with pytest.raises(OSError), warehouse.mart.rewriting():
        raise OSError("made-up outage")
    with pytest.raises(IncompleteTableError):
        rebuild_year(Sources(spark, tidy_shop).raw_tables(), warehouse.mart, 2023)


def test_closed_customer_versions_are_preserved_unless_history_is_reset(
    spark, warehouse, tmp_path
):
    updated_source_dir = write_shop(
        tmp_path / "later",
        **make_clean_tables()
        | {"raw_customers": [make_customer(1, "C1", city="Fellgate")]},
    )
    assert run(warehouse, "ingest", "--sources", updated_source_dir) == 0
    assert (
        run(warehouse, "model", "--history-as-of", str(CITY_CHANGE_DATE))
        == run(warehouse, "publish")
        == 0
    )
    assert_rows(
        get_first_customer_versions(warehouse.published.table("dim_customers").read()),
        TWO_VERSIONS,
    )

    mtimes_before = get_parquet_mtimes(warehouse.mart.folder.path)
    assert (
        run(warehouse, "model")
        == run(warehouse, "refresh", "--sources", updated_source_dir)
        == EXIT_VALIDATION_FAILED
    )
    assert get_parquet_mtimes(warehouse.mart.folder.path) == mtimes_before

    write_rows(
        tmp_path / "inbox" / "1.parquet",
        "customer_updates",
        [make_customer(1, "C1", customer_name="Ana Berg")],
    )
    path_args = ["--inbox", f"{tmp_path}/inbox", "--output", f"{tmp_path}/streamed"]
    assert run(warehouse, "stream", "customer_history", *path_args) == 0
    assert_rows(
        get_first_customer_versions(spark.read.parquet(f"{tmp_path}/streamed")),
        TWO_VERSIONS,
    )

    assert (
        run(warehouse, "model", "--reset-history", "--calendar-end", "2025-12-31") == 0
    )
    reset_history_df = get_first_customer_versions(warehouse.mart.read("dim_customers"))
    assert_rows(reset_history_df, [("Fellgate", date(2022, 1, 1), END_OF_TIME)])
    assert_rows(
        warehouse.mart.read("dim_date").agg(F.min("date_id"), F.max("date_id")),
        [(20220101, 20251231)],
    )


def test_audit_detects_stale_marts_and_dates_missing_from_dim_date(warehouse):
    mart = warehouse.mart
    null_spend_df = mart.read("mart_customer_segments").withColumn(
        "total_spent", F.lit(None).cast("double")
    )
    mart.write("mart_customer_segments", null_spend_df)
    mart.write(
        "mart_product_performance", mart.read("mart_product_performance").limit(0)
    )
    mart.write("dim_date", mart.read("dim_date").filter("date_id <> 20230115"))
    findings = audit_mart_layer(mart)
    assert findings.count() == 10
    assert_rows(
        findings.filter("status <> 'passed'").select(
            "table_name", "rule", "violations", "status"
        ),
        [
            ("fact_orders", "in_calendar", 1, "warning"),
            ("mart_customer_segments", "not_null", 1, "failed"),
            ("mart_customer_segments", "matches_fact", 1, "failed"),
            ("mart_product_performance", "non_empty", 1, "failed"),
            ("mart_product_performance", "matches_fact", 1, "failed"),
        ],
    )


def test_dashboard_texts_read_only_from_mart_layer(warehouse, capsys):
    files = dashboard.texts(dashboard.load_tables(warehouse.mart)).inputFiles()
    assert files and all(f"{warehouse.folder.path}/mart/" in file for file in files)
    assert run(warehouse, "dashboard", "--texts", "--published") == 0
    assert "Avg ₹800" in capsys.readouterr().out
