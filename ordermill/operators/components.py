"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink
geometrically and the edge count never grows. Each step is a per-node min aggregation plus a join, so
a node's adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.operators.skew import SkewConfig, can_broadcast
from ordermill.sources.scratch import materialize, workspace


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _detect_edge_skew(
    materialized_edges: DataFrame, row_id_col: str
) -> SkewConfig | None:
    """Return a skew config if the edges are too large to broadcast, since a large component's root is a hot key."""
    return (
        None
        if can_broadcast(materialized_edges)
        else SkewConfig(materialized_edges, row_id_col)
    )


def _large_star(edges: DataFrame, skew: SkewConfig | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", skew=skew).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, skew: SkewConfig | None) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _get_min_neighbours(edges), "high", skew=skew)
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``pairs`` has two columns, the endpoints of an undirected edge.
    """
    oriented_edges = pairs.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    with workspace(pairs.sparkSession) as store:
        edges = store(oriented_edges.filter("high <> low").distinct())
        while not _is_star_forest(edges):
            edges = store(
                _small_star(
                    _large_star(edges, _detect_edge_skew(edges, "high")),
                    _detect_edge_skew(edges, "low"),
                )
            )
        return materialize(edges.toDF("node", "root"))
