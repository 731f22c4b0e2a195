"""Tests for deduplication and lookup joins, focusing on null keys and data skew."""

from pyspark.sql import functions as F

from ordermill.operators.dedup import (
    count_duplicates,
    first_copies,
    union_with_source_rank,
    deduplicate_keep_last,
    deduplicate_new_keys,
)
from ordermill.operators.joins import lookup, upsert
from ordermill.operators.skew import SkewConfig, find_hot_keys
from ordermill.session import settings, create_local_df
from tests.compare import (
    assert_rows,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
)

DUPLICATE_KEY_ROWS = [
    (5, "a"),
    (1, "a"),
    (9, "a"),
    (2, None),
    (3, None),
    (4, "A"),
    (6, ""),
]


def copies(spark, rows=DUPLICATE_KEY_ROWS):
    return create_local_df(spark, rows, "ingest_seq bigint, id string")


def make_skewed_df(spark, count=60_000):
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(count, numPartitions=12).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_dedup_treats_null_as_regular_key(spark):
    assert_rows(
        first_copies(copies(spark), "id"), [(1, "a"), (2, None), (4, "A"), (6, "")]
    )
    assert_rows(
        deduplicate_keep_last(copies(spark), "id"),
        [(9, "a"), (3, None), (4, "A"), (6, "")],
    )
    assert_rows(
        copies(spark).agg(
            count_duplicates("id"), count_duplicates("id", where="ingest_seq > 2")
        ),
        [(3, 1)],
    )


def test_dedup_prefers_earlier_source_regardless_of_ingest_seq(spark):
    incoming_df = copies(spark, [(0, "a"), (0, None), (8, "b"), (7, "b")])
    merged_df = first_copies(union_with_source_rank(copies(spark), incoming_df), "id")
    assert_rows(
        merged_df.drop("source_rank"),
        [(1, "a"), (2, None), (4, "A"), (6, ""), (7, "b")],
    )
    assert_rows(deduplicate_new_keys(incoming_df, copies(spark), "id"), [(7, "b")])


def test_dedup_drops_hot_key_duplicates_before_shuffle(spark):
    plan = get_final_plan(
        first_copies(make_skewed_df(spark).withColumnRenamed("id", "ingest_seq"), "key")
    )
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_null_safe_lookup_is_opt_in(spark):
    df = create_local_df(spark, [("a",), (None,), ("",)], "id string")
    lookup_df = create_local_df(spark, [("a", 1), (None, 2)], "id string, value int")
    assert_rows(lookup(df, lookup_df, "id"), [("a", 1), (None, None), ("", None)])
    assert_rows(
        lookup(df, lookup_df, "id", how="inner", match_null=True), [("a", 1), (None, 2)]
    )


def test_upsert_replaces_whole_rows_and_inserts_new_keys(spark):
    target_df = create_local_df(
        spark, [("a", 1), ("b", 2), (None, 3)], "id string, value int"
    )
    updates_df = create_local_df(
        spark, [(None, "a"), (4, None), (5, "c")], "value int, id string"
    )
    assert_rows(
        upsert(target_df, updates_df, "id"),
        [("a", None), ("b", 2), (None, 4), ("c", 5)],
    )


def test_only_hot_keys_get_salt_buckets(spark):
    salt_buckets = find_hot_keys(make_skewed_df(spark), "key")
    assert set(salt_buckets) == {0, None}
    assert all(9 <= count <= 13 for count in salt_buckets.values())
    assert find_hot_keys(make_skewed_df(spark, count=0), "key") == {}


def test_salting_balances_shuffle_join_without_changing_results(spark, like_a_cluster):
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS value")
    unsalted_df = lookup(skewed_df, lookup_df, "key")
    salted_df = lookup(skewed_df, lookup_df, "key", skew=SkewConfig(skewed_df, "id"))

    def get_max_partition_fraction(df):
        return (
            max(
                count
                for _, count in collect_sorted_rows(
                    df.groupBy(F.spark_partition_id()).count()
                )
            )
            / 60_000
        )

    assert (
        get_max_partition_fraction(salted_df)
        < 0.25
        < 0.33
        < get_max_partition_fraction(unsalted_df)
    )
    assert_same_rows(salted_df, unsalted_df)


def test_small_lookup_table_is_broadcast_without_salting(spark):
    skewed_df = make_skewed_df(spark)
    plan = get_final_plan(
        lookup(
            skewed_df,
            spark.range(10).selectExpr("id AS key", "1 AS value"),
            "key",
            skew=SkewConfig(skewed_df, "id"),
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_aqe_applies_skew_join_between_dedup_and_aggregation(spark):
    lookup_df = first_copies(
        spark.range(2000).selectExpr("id AS ingest_seq", "id % 1000 AS key"), "key"
    )
    totals_df = (
        lookup(make_skewed_df(spark), lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("id"), F.sum("ingest_seq"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "Join(skew=true)" in get_final_plan(totals_df)
