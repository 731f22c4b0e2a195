"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.models.fact import completed
from ordermill.models.marts import MONTH_KEYS

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def buyer_sketches(fact: DataFrame) -> DataFrame:
    """Aggregate completed orders by month and region into an order count and a HyperLogLog sketch of customers."""
    return (
        completed(fact, *MONTH_KEYS)
        .groupBy(*MONTH_KEYS)
        .agg(
            F.expr("count(*) AS order_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias(
                "buyers"
            ),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by month and region, by year and region, by year, and overall."""
    grouping_sets = [MONTH_KEYS, ("order_year", "region"), ("order_year",), ()]
    level_expr = (
        "CASE WHEN order_month IS NOT NULL THEN 'month_region' WHEN region IS NOT NULL THEN 'year_region'"
        " WHEN order_year IS NOT NULL THEN 'year' ELSE 'total' END AS level"
    )
    return (
        sketches.groupingSets(grouping_sets, *MONTH_KEYS)
        .agg(
            F.expr("sum(order_count) AS order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .selectExpr(level_expr, "*")
    )


def order_value_quantiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed order values by category."""
    quantiles = F.percentile_approx(
        "net_revenue", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        completed(fact, "category", "net_revenue")
        .groupBy("category")
        .agg(F.expr("count(*) AS order_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "category",
            "order_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each string column's non-null values that occur in at least ``min_share`` of rows, with row counts.

    A frequent-items sketch first finds at most ``2 / min_share`` candidates per column, including every
    heavy hitter. Only the candidates are then counted, so the long tail is never shuffled.
    """
    total_rows = df.count()
    candidates = df.freqItems(list(columns), min_share / 2).first()
    candidate_exprs = [
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        ).alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(*candidate_exprs)
        .unpivot([], None, "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(
            F.expr("count(*) AS approx_rows"),
            F.lit(total_rows).cast("long").alias("total_rows"),
        )
        .filter(F.try_divide("approx_rows", "total_rows") >= min_share)
    )
