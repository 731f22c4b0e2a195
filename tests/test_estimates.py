"""Compare approximate aggregations with exact results."""

import math
from collections import defaultdict

import pytest

from ordermill.reports import estimates, queries
from ordermill.sources.tables import Layer
from tests.compare import (
    assert_rows,
    assert_same_rows,
    get_reference_rows,
    collect_sorted_rows,
)

SHOP_FIXTURES = ["larger_shop", "messy_shop", "empty_shop"]


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_approx_distinct_buyers_within_tolerance_at_each_rollup_level(
    spark, request, tmp_path, shop
):
    shop = request.getfixturevalue(shop)
    buyers_by_group = defaultdict(list)
    for order in get_reference_rows("completed_orders", shop):
        year = order["order_year"]
        month = order["order_month"]
        region = order["region"]
        if year is not None and region is not None:
            for group in (
                ("month_region", year, month, region),
                ("year_region", year, None, region),
                ("year", year, None, None),
                ("total", None, None, None),
            ):
                buyers_by_group[group].append(order["customer_id"])

    result_df = queries.approx_unique_customers(spark, shop, work_dir=str(tmp_path))
    assert {row[:4]: row[4:] for row in collect_sorted_rows(result_df)} == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for group, ids in buyers_by_group.items()
    }
    assert_same_rows(
        estimates.estimate_distinct_buyers(
            Layer(spark, tmp_path).read("buyer_sketches")
        ),
        result_df,
    )


def test_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    fact_df = spark.range(300_000).selectExpr(
        "string(id) AS customer_id",
        "2023 AS order_year",
        "1 AS order_month",
        "'Coast' AS region",
        "'completed' AS status",
    )
    size_bytes, estimate = (
        estimates.buyer_sketches(fact_df)
        .selectExpr("length(buyers)", "hll_sketch_estimate(buyers)")
        .first()
    )
    assert size_bytes < 17_000
    assert estimate == pytest.approx(300_000, rel=0.03)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_approx_quantile_rank_error_within_half_percent(spark, request, shop):
    shop = request.getfixturevalue(shop)
    revenues_by_category = defaultdict(list)
    for order in get_reference_rows("completed_orders", shop):
        if order["category"] is not None and order["net_revenue"] is not None:
            revenues_by_category[order["category"]].append(order["net_revenue"])

    result_rows = collect_sorted_rows(queries.approx_order_value_quantiles(spark, shop))
    assert {row[0]: row[1] for row in result_rows} == {
        category: len(revenues) for category, revenues in revenues_by_category.items()
    }
    for category, count, *quantiles in result_rows:
        sorted_revenues = sorted(revenues_by_category[category])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                sorted_revenues[min_rank - 1]
                <= estimate
                <= sorted_revenues[max_rank - 1]
            )


def test_heavy_hitters_include_key_at_exact_frequency_threshold(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 200 = 1 THEN 'half' WHEN id % 3 > 0 THEN string(id) END AS key"
    df = spark.range(50_000, numPartitions=5).selectExpr(key_expr)
    assert_rows(
        estimates.find_heavy_hitters(df, ["key"]), [("key", "just", 500, 50_000)]
    )
