"""Check that incremental jobs match a full recompute regardless of batch boundaries or replays."""

from datetime import date

import pytest

from ordermill.incremental import queries
from ordermill.incremental.monthly_revenue import IncrementalMonthlyRevenue
from ordermill.models.queries import dim_customers
from tests.compare import assert_rows
from tests.shops import make_order, source


def test_rewrites_only_months_with_new_orders_and_rounds_once(
    spark, tidy_shop, tmp_path
):
    mart = IncrementalMonthlyRevenue(
        spark, tmp_path / "mart", **queries.materialize_lookups(spark, tidy_shop)
    )
    mart.apply(
        source(
            spark,
            "order_feed",
            [
                make_order(1, "a", amount=0.004),
                make_order(2, "b", order_date="2022-05-05"),
            ],
        )
    )
    late_batch_df = source(
        spark, "order_feed", [make_order(3, "c", amount=0.004), make_order(4, "b")]
    )
    for _ in range(2):
        mart.apply(late_batch_df)

    january_row = (2023, 1, "Coast", 2, 0.01, -599.99, 0.0, 1)
    assert_rows(
        mart.read(), [january_row, (2022, 5, "Coast", 1, 100.0, -200.0, 100.0, 1)]
    )
    written_df = spark.read.parquet(str(tmp_path / "mart" / "mart_monthly_revenue"))
    assert_rows(written_df.filter("load > 0").drop("load"), [january_row])
