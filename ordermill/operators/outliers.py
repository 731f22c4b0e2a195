"""Iterative sigma clipping, for any number of groups at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.session import union_all
from ordermill.sources.scratch import materialize

# Keeps values that lie exactly on a bound, regardless of floating-point rounding.
_TOLERANCE = 1e-9


def _run_clipping_iteration(
    value_counts: DataFrame, state: DataFrame, group_col: str, sigmas: float
) -> DataFrame:
    """Compute statistics for the values within each group's bounds, and tighten the bounds accordingly.

    Moments are centred on the previous mean to keep the variance numerically stable.
    """
    inliers = lookup(value_counts, state, group_col, how="inner").filter(
        "value BETWEEN low AND high"
    )
    moments = inliers.groupBy(
        group_col, "row_count", "kept", "passes", "mean", "low", "high"
    ).agg(
        F.expr("sum(count) AS size"),
        F.expr("sum(count * (value - mean)) / sum(count) AS shift"),
        F.expr("sum(count * (value - mean) * (value - mean)) / sum(count) AS squares"),
        F.expr("min(value) = max(value) AS is_constant"),
    )
    stats = moments.selectExpr(
        f"`{group_col}`",
        "row_count",
        "size AS kept",
        "size <=> kept AS settled",
        "passes + if(size < kept, 1, 0) AS passes",
        "mean + shift AS mean",
        "if(is_constant, 0D, sqrt(greatest(squares - shift * shift, 0D))) AS deviation",
        "low",
        "high",
    )
    mean = F.col("mean")
    margin = F.col("deviation") * sigmas + _TOLERANCE
    return stats.withColumns(
        {
            "low": F.greatest("low", mean - margin),
            "high": F.least("high", mean + margin),
        }
    )


def trim_outliers(
    df: DataFrame, group_col: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Remove values more than ``sigmas`` population standard deviations from their group mean, until convergence.

    Returns one row per non-null group: ``row_count`` before trimming, ``kept`` after it, the number of
    ``passes`` that removed values, and the final ``mean`` and ``deviation``. Null, NaN and infinite
    values are ignored.

    A group's remaining values always form an interval, so the value counts are materialized once and each
    iteration aggregates them against the bounds of the groups that have not converged. The bounds are
    materialized too, so that Spark knows their size and broadcasts them when they are small enough.
    """
    if sigmas < 1:
        raise ValueError("limits closer than one deviation could remove every value")
    finite_df = df.select(group_col, F.col(value_col).alias("value")).filter(
        F.abs("value") < float("inf")
    )
    value_counts = materialize(
        finite_df.filter(F.col(group_col).isNotNull())
        .groupBy(group_col, "value")
        .count()
    )
    state = materialize(
        value_counts.groupBy(group_col)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count * value) / sum(count) AS mean"),
        )
        .selectExpr(
            "*",
            "bigint(NULL) AS kept",
            "0 AS passes",
            "double('-inf') AS low",
            "double('inf') AS high",
        )
    )
    converged = []
    while True:
        stats = materialize(
            _run_clipping_iteration(value_counts, state, group_col, sigmas)
        )
        converged.append(stats.filter("settled"))
        state = stats.filter("NOT settled")
        if state.isEmpty():
            return union_all(converged).select(
                group_col, "row_count", "kept", "passes", "mean", "deviation"
            )
