"""Tests comparing the multi-index with a linear scan, and nearest neighbour search with brute force."""

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.binary_codes import MultiIndex, fit_binary_encoder
from ordermill.llm.neighbours import SearchSettings, find_nearest_neighbours
from ordermill.session import create_local_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def recall(neighbours_df, matrix: np.ndarray, step: int, k: int) -> float:
    """Return recall@k, using every ``step``-th row as a query. Also verify all scores and ranks."""
    scores = matrix @ matrix.T
    hits = 0
    rows = sorted(neighbours_df.collect())
    np.fill_diagonal(scores, -np.inf)
    query_ids = range(0, len(matrix), step)
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(scores[query_id, vec_id], abs=1e-12)
        hits += (scores[query_id] > scores[query_id, vec_id]).sum() < k
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    return hits / len(rows)


@pytest.mark.parametrize("bits", [3, 17, 64])
def test_index_returns_all_codes_within_hamming_radius(bits):
    rng = np.random.default_rng(1)
    bit_matrix = rng.random((700, bits)) < rng.random((700, 1))
    codes = bit_matrix.astype(np.uint64) @ (
        np.uint64(1) << np.arange(bits, dtype=np.uint64)
    )
    index = MultiIndex(codes, bits)
    for radius in range(bits + 2):
        for code in (np.uint64(0), codes[radius]):
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            assert list(index.within(int(code), radius)) == list(expected)


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(1).normal(size=(8, 16)).repeat(20, axis=0)
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    untrained, trained = (
        fit_binary_encoder(sample, 0, iterations) for iterations in (0, 30)
    )
    alignment = [
        np.abs((unit_vectors - encoder.centre) @ encoder.projection).sum()
        for encoder in (untrained, trained)
    ]
    assert alignment[1] > 1.1 * alignment[0]
    assert trained.projection.T @ trained.projection == pytest.approx(np.eye(16))


def test_recall_on_clusters_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(30, 96)).repeat(40, axis=0) + rng.normal(
        size=(1200, 96)
    )
    matrix = (
        (clustered * rng.lognormal(sigma=0.5, size=(1200, 1)) / 10)
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    settings = SearchSettings(sample_vectors=600, shard_vectors=400, block_queries=25)
    assert (
        recall(
            find_nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
            ),
            matrix,
            20,
            10,
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (1, [-1.0, -1.0]),
        (1, [-1.0, -1.0]),
        (1, [5.0, 5.0]),
    ]
    vectors_df = embeddings(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -3.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vectors", "one vector"])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows))
        )
        == []
    )


def test_embedding_neighbours_query_recall(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    rows = sorted(
        queries.read_table(spark, source_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert (
        recall(
            queries.embedding_neighbours(spark, source_dir),
            np.array([row[1] for row in rows]),
            20,
            20,
        )
        >= 0.9
    )
