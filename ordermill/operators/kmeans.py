"""Deterministic k-means for low-dimensional points.

A single random initialization often converges to a poor local optimum, and each restart would scan the data
many times. Spark therefore first aggregates the points onto a grid of bounded size. The restarts run on that
summary, and only the best result is refined against the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

_GRID_CELLS = 128 * 128
_NUM_INITS = 24
_MIN_IMPROVEMENT = 1e-3


def _distances_sql(columns: Sequence[str], centroids: Centroids) -> str:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - double('{value!r}'), 2)"
            for name, value in zip(columns, centroid)
        )

    return f"array({', '.join(map(squared_distance_sql, centroids))})"


def nearest_centroid(columns: Sequence[str], centroids: Centroids) -> Column:
    """Return the 1-based index of the centroid nearest to each point."""
    if not centroids:
        return F.lit(None).cast("int")
    distances = _distances_sql(columns, centroids)
    return F.expr(f"int(array_position({distances}, array_min({distances})))")


def _aggregate_grid_cells(points: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Bin the points into a grid and return one row per non-empty cell: the point count, then the mean coordinates."""
    bins_per_axis = max(int(_GRID_CELLS ** (1 / len(columns))), 1)
    bounds = points.selectExpr(
        *(f"struct(min(`{name}`), max(`{name}`))" for name in columns)
    ).first()
    if bounds[0][0] is None:
        return np.empty((0, len(columns) + 1))
    bin_indices = [
        F.floor((F.col(name) - low) / ((high - low) or 1) * bins_per_axis)
        for name, (low, high) in zip(columns, bounds)
    ]
    cells = (
        points.groupBy(*bin_indices)
        .agg(F.expr("count(*)"), *map(F.avg, columns))
        .collect()
    )
    return np.array(sorted(cells))[:, len(columns) :].round(9)


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centroids]:
    """Run weighted k-means++ initialization and Lloyd's algorithm, and return the cost and centroids."""

    def squared_distances_to(centroids: Sequence[np.ndarray]) -> np.ndarray:
        return np.stack(
            [
                sum((axis - value) ** 2 for axis, value in zip(cells.T, centroid))
                for centroid in centroids
            ]
        )

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances_to(centroids).min(axis=0)

    cost = np.inf
    while True:
        distances = squared_distances_to(centroids)
        previous_cost = cost
        cost = float((weights * distances.min(axis=0)).sum())
        if cost >= previous_cost * (1 - _MIN_IMPROVEMENT / 10):
            return cost, np.array(centroids).tolist()
        labels = distances.argmin(axis=0)
        centroids = [
            np.average(cells[labels == label], axis=0, weights=weights[labels == label])
            for label in np.unique(labels)
        ]


def fit_centroids(
    points: DataFrame, columns: Sequence[str], k: int, seed: int = 0
) -> Centroids:
    """Fit ``k`` centroids with no empty clusters. Return fewer only if there are fewer than ``k`` distinct points.

    ``points`` is scanned several times, so it should be materialized. Its coordinates must be finite.
    """
    summary = _aggregate_grid_cells(points, columns)
    if not len(summary):
        return []
    rng = np.random.default_rng(seed)
    _, centroids = min(
        _run_weighted_kmeans(summary[:, 1:], summary[:, 0], k, rng)
        for _ in range(_NUM_INITS)
    )

    cost = np.inf
    while True:
        clusters = sorted(
            points.withColumn(
                "_distance", F.expr(f"array_min({_distances_sql(columns, centroids)})")
            )
            .groupBy(nearest_centroid(columns, centroids).alias("number"))
            .agg(
                F.sum("_distance").alias("cost"),
                F.array(*(F.round(F.avg(name), 9) for name in columns)).alias("mean"),
                F.max(F.array("_distance", *columns)).alias("farthest"),
            )
            .collect()
        )
        centroids = [centroids[cluster.number - 1] for cluster in clusters]
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if len(centroids) < k and max_distance > 0:
            centroids.append(farthest_point)
            continue
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        if cost == 0 or cost >= previous_cost * (1 - _MIN_IMPROVEMENT):
            return centroids
        centroids = [cluster.mean for cluster in clusters]
