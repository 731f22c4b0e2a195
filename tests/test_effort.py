"""Check that jobs do not read, write or shuffle more rows than necessary."""

import logging

import pytest
from pyspark.sql import functions as F
from ordermill.incremental.queries import materialize_lookups
from ordermill.models import queries as model
from ordermill.models.dimensions import customer_dimension
from ordermill.models.staging import stage_customers, stage_orders
from ordermill.operators.pruning import cluster_by_key, read_by_keys
from ordermill.plans.refresh import refresh
from ordermill.plans.warehouse import Warehouse
from ordermill.reports.queries import filter_options
from ordermill.session import create_local_df
from ordermill.sources.raw import Sources
from ordermill.sources.tables import Layer
from ordermill.streaming.order_status import StatusDistribution
from tests.compare import assert_rows
from tests.effort import effort_of
from tests.shops import make_order, source

STATE_ROWS = 60_000
INCREMENTAL_ROW_LIMIT = STATE_ROWS // 10


def make_large_source(spark, table: str, row: dict, key: str):
    """Replicate ``row`` STATE_ROWS times, giving each copy a unique ``ingest_seq`` and key."""
    sequenced_df = source(spark, table, [row]).withColumn(
        "ingest_seq", F.expr(f"explode(sequence(1L, {STATE_ROWS}))")
    )
    return sequenced_df.withColumn(key, F.format_string("K%06d", "ingest_seq"))


def run(df) -> None:
    df.write.format("noop").mode("append").save()


@pytest.mark.parametrize(
    "step", [20_000, 700, 7], ids=["few keys", "listed keys", "ranges of keys"]
)
def test_read_by_keys_returns_all_matching_rows(spark, tmp_path, step):
    edge_case_keys = [(None,), ("",), ("it's \\ é",)]
    keys_df = (
        spark.range(STATE_ROWS)
        .selectExpr("string(id) AS name")
        .union(create_local_df(spark, edge_case_keys, "name string"))
    )
    stored_df = Layer(spark, tmp_path).store("names", cluster_by_key(keys_df, "name"))
    lookup_keys = [(str(i),) for i in range(0, STATE_ROWS, step)] + edge_case_keys
    assert_rows(
        read_by_keys(
            stored_df,
            create_local_df(spark, lookup_keys * 2 + [("absent",)], "name string"),
            "name",
        ),
        lookup_keys,
    )


def test_small_batch_avoids_full_state_scan(spark, tmp_path):
    status_job = StatusDistribution(spark, tmp_path)
    status_job.apply(make_large_source(spark, "order_feed", make_order(0), "order_id"))
    with effort_of(spark) as metrics:
        status_job.apply(
            source(
                spark,
                "order_feed",
                [make_order(STATE_ROWS + 1, "K030000", status="refunded")],
            )
        )
    assert 0 < sum(metrics.read) < INCREMENTAL_ROW_LIMIT
    counts_df = (
        status_job.read().filter("order_count > 0").select("status", "order_count")
    )
    assert_rows(counts_df, [("completed", STATE_ROWS - 1), ("refunded", 1)])


def test_refresh_writes_orders_three_times(spark, sample_shop, tmp_path):
    sources = Sources(spark, sample_shop)
    order_count = sources.read("raw_orders").count()
    with effort_of(spark) as metrics:
        refresh(sources, Warehouse(spark, tmp_path))
    assert sum(row_count > 0.9 * order_count for row_count in metrics.written) == 3


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(model.stg_orders, 1), (model.fact_orders_as_of, 2), (filter_options, 1)],
)
def test_orders_shuffle_count_with_broadcast_disabled(
    spark, like_a_cluster, larger_shop, query, shuffles
):
    order_count = Sources(spark, larger_shop).read("raw_orders").count()
    with effort_of(spark) as metrics:
        run(query(spark, larger_shop))
    assert (
        sum(row_count > 0.9 * order_count for row_count in metrics.shuffled) == shuffles
    )


def test_staging_logs_removed_duplicate_count(spark, tidy_shop, caplog):
    with caplog.at_level(logging.INFO, "ordermill"):
        model.stg_orders(spark, tidy_shop)
    assert "1 duplicate rows removed" in caplog.text
