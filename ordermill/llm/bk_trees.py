"""BK-trees over 64-bit fingerprints, after Burkhard and Keller, "Some approaches to best-match file searching" (1973).

A node has at most one child per Hamming distance, and that child's entire subtree is at this distance from
the node. Many small trees are built and searched in a batch: their nodes share one array, each tree's root first.
"""

from collections.abc import Iterator

import numpy as np

from ordermill.llm.arrays import SLICE_SIZE, ranges

_NUM_DISTANCES = 65


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _get_root_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[:-1], np.diff(offsets))


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each node's parent index within its tree, as if inserted in order. A root is its own parent."""
    roots = _get_root_indices(offsets)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        edges = parents[pending] * _NUM_DISTANCES + _distance(
            nodes[pending], nodes[parents[pending]]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        child = pending[first_indices][inverse]
        pending, child = pending[child != pending], child[child != pending]
        parents[pending] = child
    return parents - roots


class BKForest:
    """A search index over the trees produced by :func:`build_trees`."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray, offsets: np.ndarray):
        parents = parents + _get_root_indices(offsets)
        children = np.flatnonzero(parents != np.arange(len(nodes)))
        edges = parents[children] * _NUM_DISTANCES + _distance(
            nodes[children], nodes[parents[children]]
        )
        order = np.argsort(edges)
        self._nodes = nodes
        self._offsets = offsets
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, probes: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, node) indices for all matches within ``radius`` in each probe's tree, in bounded batches.

        By the triangle inequality, only edges within ``radius`` of the probe-to-node distance can lead to a match.
        """
        stack = [(np.arange(len(probes)), self._offsets[tree_ids])]
        while stack:
            probe_ids, node_ids = stack.pop()
            distance = _distance(probes[probe_ids], self._nodes[node_ids])
            yield probe_ids[distance <= radius], node_ids[distance <= radius]
            min_dist = np.maximum(distance - radius, 0)
            max_dist = np.minimum(distance + radius, _NUM_DISTANCES - 1)
            first_edge = np.searchsorted(
                self._edges, node_ids * _NUM_DISTANCES + min_dist
            )
            edge_count = (
                np.searchsorted(
                    self._edges, node_ids * _NUM_DISTANCES + max_dist, "right"
                )
                - first_edge
            )
            probe_ids = np.repeat(probe_ids, edge_count)
            node_ids = self._children[ranges(first_edge, edge_count)]
            for start in range(0, len(probe_ids), SLICE_SIZE):
                stack.append(
                    (
                        probe_ids[start : start + SLICE_SIZE],
                        node_ids[start : start + SLICE_SIZE],
                    )
                )
