"""Diffs between two published versions of a mart."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ordermill.models.marts import MONTH_KEYS


def compare_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Full outer join two versions on ``keys``, returning each metric as ``<name>_before`` and ``<name>_after``.

    ``metrics`` maps names to columns. ``change_type`` is ``added``, ``removed``, ``changed`` or ``unchanged``.
    """

    def pack_metrics(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*keys, f"struct({', '.join(metrics.values())}) AS {alias}")

    change_type = (
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'"
        " WHEN before = after THEN 'unchanged' ELSE 'changed' END AS change_type"
    )
    metric_exprs = [
        f"{side}.{column} AS {name}_{side}"
        for name, column in metrics.items()
        for side in ("before", "after")
    ]
    return (
        pack_metrics(before, "before")
        .join(pack_metrics(after, "after"), list(keys), "full")
        .selectExpr(*keys, change_type, *metric_exprs)
    )


def product_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the products whose order count, revenue or rank differs between two versions of the product mart."""
    metrics = {
        "orders": "total_orders",
        "revenue": "total_revenue",
        "rank": "revenue_rank",
    }
    return compare_versions(before, after, ["product_id"], metrics).filter(
        "change_type <> 'unchanged'"
    )


def monthly_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare order count and revenue by month and region between two versions of the monthly mart."""
    metrics = {"orders": "total_orders", "revenue": "total_revenue"}
    return compare_versions(before, after, MONTH_KEYS, metrics).drop("change_type")
