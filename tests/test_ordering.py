"""Compare distributed ranking and window operators with plain Python. Ties and hot keys span range partitions."""

import random
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill.operators import ordering
from ordermill.session import create_local_df
from tests.compare import assert_rows, get_final_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_random = random.Random(3)
VALUES = [
    _random.choice([0.0, 7.5, float(_random.randrange(-40, 40))]) for _ in range(500)
]


def make_indexed_df(spark, values):
    return create_local_df(spark, enumerate(values), "id int, value double")


@pytest.mark.parametrize(
    "values",
    [VALUES, [100.0, 90.0, 90.0, 90.0, 50.0, 50.0, None], [1.0] * 40, [0.0, -0.0], []],
)
def test_ties_get_average_rank(spark, values):
    ranks = pd.Series(values, dtype=float).rank(ascending=False, na_option="bottom")
    assert_rows(
        ordering.with_average_rank(make_indexed_df(spark, values), "value", "id").drop(
            "value"
        ),
        enumerate(ranks),
    )


def test_running_total_accumulates_across_range_partitions(spark):
    sorted_rows = sorted(enumerate(VALUES), key=lambda row: (-row[1], row[0]))
    weights = [row_id if row_id % 5 else 0 for row_id, _ in sorted_rows]
    expected = [
        (*row, prefix_sum, sum(weights))
        for row, prefix_sum in zip(sorted_rows, accumulate(weights, initial=0))
    ]
    weight_expr = F.expr("if(id % 5 = 0, NULL, id)")
    assert_rows(
        ordering.with_running_total(
            make_indexed_df(spark, VALUES), [F.desc("value"), "id"], weight_expr
        ),
        expected,
    )


def test_quantile_scores_use_count_of_strictly_lower_values(spark):
    def compute_score(values, value):
        return 1 + 5 * sum(other < value for other in values) // len(values)

    negated = [-value for value in VALUES]
    expected = [
        (row_id, value, compute_score(VALUES, value), compute_score(negated, -value))
        for row_id, value in enumerate(VALUES)
    ]
    measures = {"up": F.col("value"), "down": -F.col("value")}
    assert_rows(
        ordering.with_quantile_scores(
            make_indexed_df(spark, VALUES), measures, levels=5
        ),
        expected,
    )


def test_previous_row_crosses_partition_boundaries_for_hot_key(spark):
    keys = [None if row_id % 7 == 0 else value for row_id, value in enumerate(VALUES)]
    last_id_by_key, expected = {}, []
    for row_id, key in enumerate(keys):
        expected.append((row_id, last_id_by_key.get(key)))
        last_id_by_key[key] = row_id
    assert_rows(
        ordering.with_previous_row(
            make_indexed_df(spark, keys), "value", ["id"]
        ).select("id", "previous.id"),
        expected,
    )


def test_single_key_is_distributed_across_partitions(spark):
    df = ordering.with_previous_row(
        spark.range(8000).withColumn("key", F.lit("guest")), "key", ["id"]
    )
    partition_counts = (
        df.groupBy(F.spark_partition_id()).agg(F.count("previous")).collect()
    )
    assert sum(count for _, count in partition_counts) == 7999
    assert max(count for _, count in partition_counts) < 1500


def test_top_n_avoids_full_sort(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS odd", "id DIV 10 AS value")
    order_by = [F.desc("value"), "id"]
    overall_df = ordering.get_top_n(df, order_by, 2)
    per_group_df = ordering.get_top_n(df, order_by, 1, per=["odd"])
    assert_rows(overall_df.select("id", "position"), [(90, 1), (91, 2)])
    assert_rows(per_group_df.select("id", "position"), [(90, 1), (91, 1)])
    assert "TakeOrderedAndProject" in get_final_plan(overall_df)
    assert "row_number(), 1, Partial" in get_final_plan(per_group_df)
