"""Tests for shuffle volume, output size and memory usage when tables are too large to broadcast."""

from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill import session
from ordermill.models import queries as model
from ordermill.models.fact import build_order_fact, detect_order_skew
from ordermill.models.marts import monthly_revenue
from ordermill.models.staging import (
    clean_orders,
    stage_and_count_orders,
    stage_customers,
    stage_orders,
    stage_products,
)
from ordermill.operators import sieve, star
from ordermill.operators.dedup import (
    first_copies,
    first_of_few_copies,
    union_with_source_rank,
)
from ordermill.operators.joins import lookup
from ordermill.operators.pruning import read_by_keys
from ordermill.operators.skew import SkewConfig
from ordermill.operators.star import lookup_two_dimensions
from ordermill.plans.model import build_staging
from ordermill.reports.dashboard import kpi_cards, kpis, kpis_by_slice
from ordermill.session import settings, unsorted_writes
from ordermill.sources.raw import Sources
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Layer
from ordermill.sources.versions import VersionedTable
from tests.compare import assert_rows, assert_same_rows, get_final_plan
from tests.effort import effort_of
from tests.shops import make_customer, make_order, make_product, write_shop

NUM_ORDERS = 20_000

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """Write synthetic orders with a few duplicates, skewed customer and product keys, and unmatched and null IDs."""
    orders = [
        make_order(
            seq,
            f"O{seq * 7919 % (NUM_ORDERS - 200)}" if seq % 999 else None,
            customer_id=("C0", None, f"C{seq % 110}")[min(seq % 7, 2)],
            product_id=("P0", None, f"P{seq % 97}")[min(seq % 5, 2)],
            amount=seq * 7907 % 100_003 / 100 - 1,
        )
        for seq in range(NUM_ORDERS)
    ]
    customers = [
        make_customer(seq, f"C{seq}" if seq < 100 else None, city=f"Town {seq}")
        for seq in range(101)
    ]
    products = [
        make_product(seq, f"P{seq}" if seq < 90 else None, cost=float(seq))
        for seq in range(91)
    ]
    folder = tmp_path_factory.mktemp("busy")
    return write_shop(
        folder, raw_orders=orders, raw_customers=customers, raw_products=products
    )


@pytest.fixture(scope="module")
def wide_shop(tmp_path_factory) -> str:
    """Write synthetic customers and products with a few duplicates and null IDs, plus a single order."""
    ids = {
        seq: f"K{seq * 7919 % (NUM_ORDERS - 200)}" if seq % 999 else None
        for seq in range(NUM_ORDERS)
    }
    customers = [
        make_customer(seq, key, customer_name=f"{seq**9:x}") for seq, key in ids.items()
    ]
    products = [
        make_product(seq, key, product_name=f"{seq**9:x}") for seq, key in ids.items()
    ]
    folder = tmp_path_factory.mktemp("wide")
    return write_shop(
        folder,
        raw_orders=[make_order(1)],
        raw_customers=customers,
        raw_products=products,
    )


def measure_query(df):
    with effort_of(df.sparkSession) as metrics:
        df.write.format("noop").mode("append").save()
    return metrics


def make_orders_for_years(spark, num_years: int):
    """Return synthetic orders that cycle through `num_years` years and a null year."""
    return spark.range(NUM_ORDERS).selectExpr(
        "id", f"int(2020 + nullif(id % {num_years + 1}, 0)) AS order_year"
    )


def count_large_shuffles(df) -> int:
    return sum(row_count > NUM_ORDERS / 2 for row_count in measure_query(df).shuffled)


def test_two_dimension_lookup_shuffles_orders_once(spark, busy_shop):
    orders, customers, products = Sources(spark, busy_shop).raw_tables()
    cities = customers.select("customer_id", "city")
    costs = products.select("product_id", "cost")
    joined_df = lookup_two_dimensions(
        orders,
        {"customer_id": cities, "product_id": costs},
        SkewConfig(orders, "ingest_seq"),
    )
    assert count_large_shuffles(joined_df) == 1
    assert_same_rows(
        joined_df, lookup(lookup(orders, cities, "customer_id"), costs, "product_id")
    )


def test_read_after_large_upsert_does_not_shuffle_table(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.publish(spark.range(NUM_ORDERS).selectExpr("id", "'old' AS state"))
    table.amend(
        materialize(
            spark.range(NUM_ORDERS // 2, NUM_ORDERS + 1).selectExpr(
                "id", "'new' AS state"
            )
        ),
        "id",
    )
    assert count_large_shuffles(table.read()) == 0
    assert_rows(
        table.read().groupBy("state").count(),
        [("old", NUM_ORDERS // 2), ("new", NUM_ORDERS // 2 + 1)],
    )
    assert_rows(table.read(0).groupBy("state").count(), [("old", NUM_ORDERS)])


def test_fact_build_shuffles_staged_orders_once(spark, busy_shop):
    orders = model.stg_orders(spark, busy_shop)
    staged_tables = (
        orders,
        model.stg_customers(spark, busy_shop),
        model.stg_products(spark, busy_shop),
    )
    fact = build_order_fact(*staged_tables, detect_order_skew(orders))
    assert count_large_shuffles(fact) == 1
    assert_same_rows(fact, build_order_fact(*staged_tables))


def test_staging_shuffles_full_rows_only_for_duplicate_orders(
    spark, busy_shop, tmp_path
):
    raw_df = Sources(spark, busy_shop).read("raw_orders")
    staged_df = stage_orders(raw_df)
    baseline_df = clean_orders(first_copies(raw_df, "order_id"))
    assert sum(measure_query(staged_df).shuffled_bytes) < 0.7 * sum(
        measure_query(baseline_df).shuffled_bytes
    )
    assert_same_rows(Layer(spark, tmp_path).store("stg_orders", staged_df), baseline_df)
    for file in tmp_path.rglob("*.parquet"):
        ids = pq.read_table(file)["order_id"].drop_null().to_pylist()
        assert ids == sorted(ids)


def test_deduplication_loses_no_orders_when_prefilter_is_saturated(
    spark, busy_shop, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD_BITS", 3)
    raw_df = Sources(spark, busy_shop).read("raw_orders")
    combined_df = union_with_source_rank(
        raw_df.filter("ingest_seq >= 100"), raw_df.filter("ingest_seq < 150")
    )
    assert_same_rows(
        first_of_few_copies(combined_df, "order_id"),
        first_copies(combined_df, "order_id"),
    )


def test_stored_tables_compress_better_than_snappy(spark, busy_shop, tmp_path):
    def get_parquet_size(folder: Path) -> int:
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    raw_df = Sources(spark, busy_shop).read("raw_orders")
    raw_df.write.parquet(str(tmp_path / "plain"), compression="snappy")
    assert_same_rows(Layer(spark, tmp_path).store("kept", raw_df), raw_df)
    assert get_parquet_size(tmp_path / "kept") < 0.8 * get_parquet_size(
        tmp_path / "plain"
    )


def test_fact_build_from_raw_tables_shuffles_ids_then_orders(spark, busy_shop):
    fact = model.fact_orders(spark, busy_shop)
    assert count_large_shuffles(fact) == 2
    assert_same_rows(
        fact,
        model.enriched_orders(spark, busy_shop, customers=True, products=True).select(
            fact.columns
        ),
    )


def test_monthly_revenue_does_not_shuffle_per_customer_amounts(spark, busy_shop):
    fact = materialize(
        model.fact_orders(spark, busy_shop).withColumn("customer_id", F.col("order_id"))
    )
    zero_amount_fact = materialize(
        fact.withColumns({"net_revenue": F.lit(0.0), "gross_profit": F.lit(0.0)})
    )
    shuffle_bytes, baseline_bytes = (
        sum(measure_query(monthly_revenue(df)).shuffled_bytes)
        for df in (fact, zero_amount_fact)
    )
    assert shuffle_bytes < 1.1 * baseline_bytes


def test_kpis_by_slice_drops_customer_id_before_exploding_slices(spark):
    schema = "order_year int, region string, category string, customer_id string"
    rows = [
        (2023, "N", "a", "C1"),
        (2023, "N", None, "C1"),
        (2023, None, "a", "C1"),
        (None, "N", "a", "C2"),
    ]
    fact = spark.createDataFrame([*rows, (2023, "N", "a", None)], schema)
    kpis_df = kpis_by_slice(
        fact.selectExpr("*", "'completed' AS status", "1D AS net_revenue")
    )
    plan_after_explode = (
        kpis_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("Generate")[0]
    )
    assert "customer_id" not in plan_after_explode
    assert_rows(
        kpis_df.drop("total_revenue", "avg_order_value"),
        [
            (None, None, None, 5, 2),
            (2023, None, None, 4, 1),
            (None, "N", None, 4, 2),
            (None, None, "a", 4, 2),
            (2023, "N", None, 3, 1),
            (2023, None, "a", 3, 1),
            (None, "N", "a", 3, 2),
            (2023, "N", "a", 2, 1),
        ],
    )


@pytest.mark.parametrize(
    "delivered",
    ["true", "ingest_seq < 19000 AND order_id IS NOT NULL"],
    ids=["copies", "none"],
)
def test_duplicates_are_counted_without_sorting_all_orders(spark, busy_shop, delivered):
    raw_df = Sources(spark, busy_shop).read("raw_orders").filter(delivered)
    (staged_df, get_duplicate_count), baseline_df = stage_and_count_orders(
        raw_df
    ), first_copies(raw_df, "order_id")
    assert sum(measure_query(staged_df).shuffled_bytes) < 0.7 * sum(
        measure_query(baseline_df).shuffled_bytes
    )
    assert get_duplicate_count() == raw_df.count() - baseline_df.count()


def test_staging_shuffles_full_rows_only_for_duplicate_customers_and_products(
    spark, wide_shop, tmp_path
):
    raw_tables = Sources(spark, wide_shop).raw_tables()
    staging = Layer(spark, tmp_path)
    with effort_of(spark) as metrics:
        build_staging(raw_tables, staging)
    baseline_tables = {
        "stg_customers": stage_customers(raw_tables.customers),
        "stg_products": stage_products(raw_tables.products),
    }
    baseline_bytes = sum(
        sum(measure_query(df).shuffled_bytes) for df in baseline_tables.values()
    )
    assert sum(metrics.shuffled_bytes) < 0.5 * baseline_bytes
    for name, df in baseline_tables.items():
        assert_same_rows(staging.read(name), df)


def test_fact_is_partitioned_by_year_without_sorting(spark, tmp_path):
    mart = Layer(spark, tmp_path)
    fact = make_orders_for_years(spark, 5)
    with effort_of(spark) as metrics:
        mart.write("fact_orders", fact)
    assert not any(metrics.held_bytes)
    assert_same_rows(mart.read("fact_orders"), fact)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_overlapping_unsorted_writes_restore_config_after_last_exit(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_write:
        first_write.enter_context(unsorted_writes(spark, ["order_year"]))
        with unsorted_writes(spark, ["order_year"]):
            first_write.close()
            assert spark.conf.get(key) == "16"
    assert spark.conf.get(key) == "0"


def test_write_loses_no_orders_when_partitions_exceed_max_concurrent_writers(
    spark, tmp_path
):
    fact = make_orders_for_years(spark, 20).coalesce(1)
    assert_same_rows(Layer(spark, tmp_path).store("fact_orders", fact), fact)


def test_grid_shape_minimizes_dimension_replication_within_memory_limit(
    spark, monkeypatch
):
    table_sizes_mb = {"orders": 6400, "customers": 200, "products": 50}
    monkeypatch.setattr(
        star, "estimated_bytes", lambda df: table_sizes_mb[df.columns[0]] << 20
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert star._choose_grid_shape(
            *(spark.range(1).toDF(name) for name in table_sizes_mb)
        ) == (13, 4)


def measure_shuffle_bytes_with_and_without_money(spark, report_fn) -> list[int]:
    orders = spark.range(NUM_ORDERS).selectExpr(
        "string(id) AS customer_id", "'completed' AS status"
    )
    facts = (
        materialize(orders.withColumn("net_revenue", amount))
        for amount in (F.rand(1) * 1e4, F.lit(0.0))
    )
    return [sum(measure_query(report_fn(fact)).shuffled_bytes) for fact in facts]


def test_kpis_do_not_shuffle_per_customer_amounts(spark):
    shuffle_bytes, baseline_bytes = measure_shuffle_bytes_with_and_without_money(
        spark, kpis
    )
    assert shuffle_bytes < 1.1 * baseline_bytes


def test_kpi_cards_do_not_shuffle_per_customer_amounts(spark):
    shuffle_bytes, baseline_bytes = measure_shuffle_bytes_with_and_without_money(
        spark, kpi_cards
    )
    assert shuffle_bytes < 1.1 * baseline_bytes


def test_single_large_lookup_avoids_sort_with_default_hash_join_threshold(
    spark, busy_shop
):
    orders, customers, _ = Sources(spark, busy_shop).raw_tables()
    cities = customers.select("customer_id", "city")
    with settings(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"}
    ):
        joined_df = lookup(
            orders, cities, "customer_id", skew=detect_order_skew(orders)
        )
        assert "Sort" not in get_final_plan(joined_df)
        assert_same_rows(
            joined_df,
            orders.join(cities, "customer_id", "left").select(joined_df.columns),
        )


def test_year_partition_is_replaced_without_sorting(spark, tmp_path):
    mart = Layer(spark, tmp_path)
    fact = make_orders_for_years(spark, 5)
    mart.write("fact_orders", fact)
    with effort_of(spark) as metrics:
        mart.replace_partition("fact_orders", 2023, fact.withColumn("id", -F.col("id")))
    assert not any(metrics.held_bytes)
    assert_same_rows(
        mart.read("fact_orders"),
        fact.withColumn("id", F.expr("if(order_year = 2023, -id, id)")),
    )


def test_reading_scattered_keys_does_not_shuffle_table(spark):
    stored_df = materialize(
        spark.range(NUM_ORDERS).selectExpr("id", "string(nullif(id, 0)) AS order_id")
    )
    requested_df = materialize(stored_df.filter("id % 20 = 0"))
    result_df = read_by_keys(stored_df, requested_df, "order_id")
    assert count_large_shuffles(result_df) == 0
    assert_same_rows(result_df, requested_df)


def test_orders_are_staged_in_small_partitions(spark, busy_shop, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_SORTABLE_BYTES", 64 << 10)
    raw_df = Sources(spark, busy_shop).read("raw_orders")
    raw_df.repartition(16).write.parquet(str(tmp_path / "raw_orders.parquet"))
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        conf_before = spark.conf.getAll
        staged_df = model.stg_orders(spark, str(tmp_path))
        assert spark.conf.getAll == conf_before
    assert (
        staged_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < NUM_ORDERS / 4
    )
    assert_same_rows(staged_df, stage_orders(raw_df))
