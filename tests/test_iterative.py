"""Compare connected components and outlier trimming with brute-force reference implementations."""

import math
import random
import statistics
from itertools import pairwise

import pytest

from ordermill.operators.components import connected_components
from ordermill.operators.outliers import trim_outliers
from ordermill.quality import queries
from ordermill.session import create_local_df
from tests.compare import assert_rows, collect_sorted_rows


def reference_connected_components(edges) -> dict:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def reference_sigma_clip(values: list[float]) -> tuple:
    row_count, iterations = len(values), 0
    while True:
        mean, stddev = statistics.fmean(values), statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev + 1e-9]
        if len(inliers) == len(values):
            return row_count, len(inliers), iterations, mean, stddev
        values, iterations = inliers, iterations + 1


def test_connected_components_on_chain_star_and_cycle(spark):
    chain_edges = list(pairwise(random.Random(1).sample(range(200), 200)))
    star_edges = [(999, leaf) for leaf in range(300, 600)]
    edges = [
        *chain_edges,
        *star_edges,
        (700, 701),
        (701, 702),
        (702, 700),
        (701, 700),
        (800, 800),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert_rows(
        connected_components(
            create_local_df(spark, [*edges, (900, None)], "a int, b int")
        ),
        expected,
    )


def test_connected_components_merges_hubs_with_broadcast_disabled(
    spark, like_a_cluster
):
    edges = [
        (hub, leaf)
        for hub, first_leaf in ((5, 100), (999, 399))
        for leaf in range(first_leaf, first_leaf + 300)
    ] + [(5, 1)]
    expected = [(node, 1) for node in (5, 999, *range(100, 699))]
    assert_rows(
        connected_components(create_local_df(spark, edges, "a int, b int")), expected
    )


def test_trim_outliers_iterates_until_convergence(spark):
    rng = random.Random(2)
    groups = {
        "layered": [rng.gauss(0, 1) for _ in range(200)] + [8.0, 40.0, -300.0, 5000.0],
        "constant once trimmed": [0.1] * 30 + [9.0],
        "far from zero": [1e6 + step / 1000 for step in range(20)],
        "on the limit": [0.0] * 9 + [10.0],
        "": [4.2],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    invalid_rows = [(None, 1.0), ("", None), ("", math.nan), ("", -math.inf)]
    result_rows = collect_sorted_rows(
        trim_outliers(
            create_local_df(spark, rows + invalid_rows, "name string, x double"),
            "name",
            "x",
        )
    )
    assert {row[0]: row[1:] for row in result_rows} == {
        name: pytest.approx(reference_sigma_clip(values), rel=1e-9)
        for name, values in groups.items()
    }
    assert reference_sigma_clip(groups["layered"])[2] >= 4
