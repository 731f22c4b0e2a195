"""Approximate nearest neighbours by inner product, using multi-index hashing of learned binary codes.

Vectors are hash-partitioned into shards by id, so even a vector that makes up a third of the table causes no skew.
Each block of queries probes each shard, retrieves all codes within a Hamming radius, and scores those candidates
exactly. The radius is learned: small for clustered vectors, and large where neighbours are barely closer than other
rows. Recall therefore holds on any data, while the amount of scoring the index saves depends on the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import flat_lists
from ordermill.llm.binary_codes import BinaryEncoder, MultiIndex, fit_binary_encoder
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.ordering import get_top_n
from ordermill.session import get_shuffle_partitions, create_local_df
from ordermill.sources.scratch import materialize


@dataclass(frozen=True)
class SearchSettings:
    """Settings for fitting the binary codes and partitioning the search.

    Codes and radius are fitted on at most ``sample_vectors`` vectors and ``sample_queries`` queries. The radius is
    the smallest that reaches the target ``recall`` on that sample. A task holds about ``shard_vectors`` vectors and
    ``block_queries`` queries at a time.
    """

    recall: float = 0.97
    sample_vectors: int = 8192
    sample_queries: int = 512
    shard_vectors: int = 8192
    block_queries: int = 2048
    seed: int = 0


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return materialize(deduplicate_by_key(valid_df, ["vec_id"], ["embedding"]))


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    values, offsets = flat_lists(table["embedding"].combine_chunks())
    matrix = np.zeros((len(table), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _sample_by_hash(df: DataFrame, row_count: int, size: int, seed: int) -> pa.Table:
    """Sample at most ``size`` of the ``row_count`` rows, choosing those with the lowest id hashes."""
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / 2**53
    return (
        df.filter(id_hash < 2 * (size + 20) / row_count)
        .orderBy(id_hash, "vec_id")
        .limit(size)
        .toArrow()
    )


def _estimate_search_radius(
    encoder: BinaryEncoder, vectors: pa.Table, queries: pa.Table, k: int, recall: float
) -> int:
    matrix, query_matrix = (
        _to_matrix(table, len(encoder.centre)) for table in (vectors, queries)
    )
    codes = encoder.encode(matrix)
    ids = vectors["vec_id"].to_numpy()
    distances = []
    for query_id, query, code in zip(
        queries["vec_id"].to_numpy(), query_matrix, encoder.encode(query_matrix)
    ):
        nearest = np.argsort(-(matrix @ query))[: k + 1]
        distances.extend(
            np.bitwise_count(codes[nearest[ids[nearest] != query_id][:k]] ^ code)
        )
    return (
        int(np.quantile(distances, recall, method="higher"))
        if distances
        else encoder.bits
    )


def _search_shard(
    encoder: BinaryEncoder, radius: int, k: int, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    matrix, query_matrix = (
        _to_matrix(table, len(encoder.centre)) for table in (shard, queries)
    )
    ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    index = MultiIndex(encoder.encode(matrix), encoder.bits)
    top_ids, top_scores = [ids[:0]], [np.zeros(0)]
    for query_id, query, code in zip(
        query_ids, query_matrix, encoder.encode(query_matrix).tolist()
    ):
        query_radius = radius
        while len(hits := index.within(code, query_radius)) < min(k + 1, len(ids)):
            query_radius += 2
        hits = hits[ids[hits] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", matrix.take(hits, axis=0), query)
        candidates = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(hits) > k
            else np.arange(len(hits))
        )
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        top_ids.append(ids[hits[top_k]])
        top_scores.append(scores[top_k])
    hit_query_ids = np.repeat(
        query_ids, np.array([len(hit_ids) for hit_ids in top_ids[1:]], np.int64)
    )
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors, or all of them if there are fewer.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding``; other columns are ignored. ``score`` is the inner product in double precision, ties go to the lower
    id, and a query never matches its own id. Rows are dropped if their id is null, or their vector is null, empty or
    zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    spark, vectors, queries = (
        vectors.sparkSession,
        _prepare_vectors(vectors),
        _prepare_vectors(queries),
    )
    (vector_count, max_vector_dim), (query_count, max_query_dim) = (
        df.selectExpr("count(*)", "max(size(embedding))").first()
        for df in (vectors, queries)
    )
    if not vector_count or not query_count:
        return create_local_df(
            spark, [], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
        )

    vector_sample = _sample_by_hash(
        vectors, vector_count, settings.sample_vectors, settings.seed
    )
    encoder = fit_binary_encoder(
        _to_matrix(vector_sample, max(max_vector_dim, max_query_dim)), settings.seed
    )
    query_sample = _sample_by_hash(
        queries, query_count, settings.sample_queries, settings.seed + 1
    )
    radius = _estimate_search_radius(
        encoder, vector_sample, query_sample, k, settings.recall
    )

    n_shards = math.ceil(vector_count / settings.shard_vectors)
    n_blocks = math.ceil(query_count / settings.block_queries)
    n_partitions = min(n_shards * n_blocks, get_shuffle_partitions(spark))

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {n_replicas - 1}))")
        )
        return replicated.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    grouped_queries = replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
    cogrouped = replicate_and_group(
        vectors, "shard", n_shards, "block", n_blocks
    ).cogroup(grouped_queries)
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(encoder, radius, k, shard, block),
        "query_id BIGINT, vec_id BIGINT, score DOUBLE",
    )
    top_k = get_top_n(candidates, [F.desc("score"), "vec_id"], k, per=["query_id"])
    return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")
