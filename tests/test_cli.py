"""CLI tests that run in the shared test SparkSession."""

import pytest

from ordermill.cli import EXIT_VALIDATION_FAILED, main
from tests.compare import assert_rows
from tests.shops import make_order, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_stages_run_individually_and_produce_readable_output(spark, tmp_path, capsys):
    source_args = ["--sources", f"{tmp_path}/sources", "--source-format", "orc"]
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        "order_feed",
        [make_order(1, "streamed", customer_id="CUST_00001")],
    )
    for command in (
        [
            "bootstrap",
            *source_args,
            "--orders",
            "400",
            "--customers",
            "20",
            "--products",
            "10",
        ],
        ["ingest", *source_args, *warehouse_args],
        ["model", *warehouse_args],
        ["backfill", "2023", *warehouse_args],
        ["gate", *warehouse_args],
        ["publish", *warehouse_args, "--strict"],
        ["describe", *warehouse_args],
        [
            "export",
            "mart_customer_segments",
            *warehouse_args,
            "--to",
            f"{tmp_path}/exports",
        ],
        ["dashboard", *warehouse_args, "--published", "--year", "2023"],
        [
            "stream",
            "fact_orders",
            *warehouse_args,
            "--inbox",
            f"{tmp_path}/inbox",
            "--output",
            f"{tmp_path}/streamed",
        ],
    ):
        assert main(command) == 0

    stdout = capsys.readouterr().out
    assert "fact_orders: version 0, 400 rows, 24 columns" in stdout
    assert "2023-06" in stdout
    assert "2022-06" not in stdout
    assert ("first_order", "string") in spark.read.parquet(
        f"{tmp_path}/exports/mart_customer_segments"
    ).dtypes
    streamed_df = spark.read.parquet(f"{tmp_path}/streamed")
    assert_rows(
        streamed_df.selectExpr("order_id", "region IS NOT NULL"), [("streamed", True)]
    )


def test_validation_failure_returns_dedicated_exit_code(messy_shop, tmp_path, caplog):
    assert main(["gate", "--warehouse", str(tmp_path)]) == EXIT_VALIDATION_FAILED
    assert (
        main(["refresh", "--sources", messy_shop, "--warehouse", str(tmp_path)])
        == EXIT_VALIDATION_FAILED
    )
    assert "stopped at stage ingest" in caplog.text


def test_query_command_writes_csv(spark, tidy_shop, tmp_path):
    output_args = ["--output", f"{tmp_path}/statuses", "--output-format", "csv"]
    assert (
        main(["query", "status_distribution", "--sources", tidy_shop, *output_args])
        == 0
    )
    written_df = spark.read.csv(f"{tmp_path}/statuses", header=True)
    assert_rows(written_df, [("completed", "1"), ("pending", "1"), ("cancelled", "1")])
