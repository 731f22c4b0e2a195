"""Tests that streams recover from an interruption at any point in a micro-batch."""

import os
from datetime import date

import pytest
from ordermill.streaming.inbox import start_stream
from ordermill.streaming.order_status import StatusDistribution
from ordermill.streaming.quality_monitor import QualityMonitor
from tests.compare import assert_rows
from tests.shops import make_messy_tables, make_order, source, write_rows


def crash_after(method):
    def wrapper(*args):
        method(*args)
        raise OSError("made-up crash")

    return wrapper


def test_running_stream_updates_table_after_each_batch(spark, tmp_path):
    job = StatusDistribution(spark, tmp_path / "job")
    inbox = tmp_path / "inbox"
    write_rows(
        inbox / "1.parquet", "order_feed", [make_order(1, status="pending", amount=0.1)]
    )
    query = start_stream(job, str(inbox), every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(job.read().filter("order_count > 0"), [("pending", 1, 0.1)])
        write_rows(
            tmp_path / "2.parquet",
            "order_feed",
            [make_order(2, amount=0.2), make_order(3, status="lost")],
        )
        (tmp_path / "2.parquet").rename(inbox / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.read(),
        [
            ("completed", 1, 0.2),
            ("pending", 0, 0.0),
            ("cancelled", 0, 0.0),
            ("refunded", 0, 0.0),
        ],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_data_is_processed_regardless_of_file_age_or_batch_date(spark, tmp_path):
    job = QualityMonitor(spark, tmp_path / "job")
    inbox = tmp_path / "inbox"
    write_rows(inbox / "fresh.parquet", "order_feed", [make_order(1)])
    start_stream(job, str(inbox)).awaitTermination()
    write_rows(
        inbox / "delayed.parquet", "order_feed", [make_order(2, batch_date=date.min)]
    )
    os.utime(inbox / "delayed.parquet", (1e9, 1e9))
    start_stream(job, str(inbox)).awaitTermination()
    assert_rows(
        job.read().select("batch_date", "row_count"),
        [(date(2024, 1, 1), 1), (date.min, 1)],
    )


def test_stale_checkpoint_raises_error(spark, tmp_path):
    job = QualityMonitor(spark, tmp_path)
    batch_df = source(spark, "order_feed", [make_order(1)])
    job.apply(batch_df, batch_id=5)
    with pytest.raises(RuntimeError, match="is at batch 5"):
        job.apply(batch_df, batch_id=0)
