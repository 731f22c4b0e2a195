"""Near-duplicate document detection with SimHash fingerprints and BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Two fingerprints within Hamming
distance ``r`` match on at least one of any ``r + 1`` disjoint sets of bits. A *shard* holds the fingerprints that
match on such a set, and oversized shards are split recursively on their remaining bits. Each shard gets a BK-tree,
which is joined to the blocks of fingerprints that probe it. The materialized trees are broadcast if they fit within
the session's broadcast threshold; otherwise a regular join on the shard key is used.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import bk_trees
from ordermill.llm.arrays import flat_lists, slices
from ordermill.llm.documents import distinct_documents, document_key
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup, semi_join, anti_join
from ordermill.operators.skew import SkewConfig, can_broadcast
from ordermill.session import get_shuffle_partitions, create_local_df, union_all
from ordermill.sources.scratch import Materializer, materialize, workspace

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PROBES_PER_BLOCK = 256


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a bigint, by strict per-bit majority over the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased. Text shorter than a shingle counts as one shingle. Text that is null or has no
    words returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py() or b"", shingle_words) for text in texts),
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def _extend_mask(mask: int, split_count: int) -> list[int]:
    """Extend ``mask`` with each of ``split_count`` disjoint subsets of its unset bits. Masks are signed bigints."""
    unset_bits = [
        bit
        for bit in (-(1 << 63), *(1 << shift for shift in range(63)))
        if not mask & bit
    ]
    return [mask | sum(unset_bits[i::split_count]) for i in range(split_count)]


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int, store: Materializer
) -> DataFrame:
    """Return one row per shard of 2 to ``tree_size`` distinct fingerprints: ``mask``, masked ``bits`` and ``nodes``."""
    pending, masks, completed = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        # The number of masks depends only on the radius and depth, and each split consumes some of the 64 bits.
        splits = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _extend_mask(mask, radius + 1)
        ]
        splits = F.broadcast(
            create_local_df(
                fingerprints.sparkSession, splits, "mask BIGINT, narrower BIGINT"
            )
        )
        pending = store(pending).join(splits, "mask")
        pending = pending.selectExpr(
            "fingerprint", "narrower AS mask", "fingerprint & narrower AS bits"
        )
        oversized = store(
            pending.groupBy("mask", "bits").count().filter(F.col("count") > tree_size)
        )
        completed.append(anti_join(pending, oversized, "mask", "bits"))
        pending = semi_join(pending, oversized, "mask", "bits")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    shards = (
        union_all(completed)
        .groupBy("mask", "bits")
        .agg(F.expr("sort_array(collect_list(fingerprint)) AS nodes"))
    )
    return shards.filter("size(nodes) > 1")


def _build_bk_trees(nodes: pa.Array) -> pa.Array:
    values, offsets = flat_lists(nodes)
    return pa.ListArray.from_arrays(
        offsets, bk_trees.build_trees(values, offsets).astype(np.int32)
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each item to its set's lowest member, on entry and on return."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _search_trees(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per fingerprint per batch, preserving the connected components of all matches."""
    for batch in (
        chunk[rows]
        for chunk in batches
        for rows in slices(chunk["nodes"].value_lengths().to_numpy())
    ):
        (nodes, offsets), (parents, _), (probes, probe_offsets) = map(
            flat_lists, batch.columns
        )
        fingerprints, inverse = np.unique(
            np.concatenate([nodes, probes]), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        tree_idx = np.repeat(np.arange(len(batch)), np.diff(probe_offsets))
        for probe_idx, node_idx in bk_trees.BKForest(nodes, parents, offsets).search(
            probes, tree_idx, radius
        ):
            _union_sets(roots, inverse[len(nodes) + probe_idx], inverse[node_idx])
        is_child = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"one": fingerprints[is_child], "other": fingerprints[roots[is_child]]}
        )


def _find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tree_size: int, store: Materializer
) -> DataFrame:
    shards = _shard_fingerprints(fingerprints, radius, tree_size, store)
    trees = store(
        shards.withColumn(
            "parents", F.arrow_udf(_build_bk_trees, "array<int>")("nodes")
        )
    )
    starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(_PROBES_PER_BLOCK))
    probes = F.explode(
        F.transform(starts, lambda start: F.slice("nodes", start, _PROBES_PER_BLOCK))
    )
    blocks = trees.select("mask", "bits", probes.alias("probes"))
    joined = blocks.join(
        F.broadcast(trees) if can_broadcast(trees) else trees, ["mask", "bits"]
    )
    repartitioned = joined.select("nodes", "parents", "probes").repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "probes"
    )
    return repartitioned.mapInArrow(
        partial(_search_trees, radius), "one BIGINT, other BIGINT"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and ``fingerprint``, and each fingerprint's ``leader`` (lowest key in group)."""
    if not 0 <= max_distance < tree_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and tree_size must be at least 2 ** max_distance"
        )
    simhash = fingerprint(F.col("text"), shingle_words)
    keyed = materialize(
        docs.select(document_key("text").alias("key"), simhash.alias("fingerprint"))
    )
    with workspace(docs.sparkSession) as store:
        fingerprints = store(
            keyed.groupBy("fingerprint").agg(
                F.expr("min((key.doc_id IS NULL AS last, key)) AS lowest")
            )
        )
        components = connected_components(
            _find_near_duplicate_edges(
                fingerprints.select("fingerprint"), max_distance, tree_size, store
            )
        )
        clustered = lookup(
            fingerprints,
            components.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
        )
        clustered = store(
            clustered.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = clustered.groupBy("root").agg(
            F.min("lowest")["key"].alias("leader")
        )
        assignments = lookup(
            clustered,
            representatives,
            "root",
            skew=SkewConfig(clustered, "fingerprint"),
        )
        return keyed, materialize(assignments.select("fingerprint", "leader"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, its :func:`fingerprint` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the lowest id in the connected component. Texts that are null or have no words get fingerprint 0 and are matched
    as usual. ``component_id`` is null only if all ids in the component are null. Duplicate rows are preserved, texts
    are never truncated, extra columns are ignored, and empty input produces empty output. ``tree_size`` caps the
    number of nodes per BK-tree and never changes the result.
    """
    keyed, representatives = _cluster_documents(
        docs, shingle_words, max_distance, tree_size
    )
    assignments = lookup(
        keyed, representatives, "fingerprint", skew=SkewConfig(keyed, "key")
    )
    return assignments.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 2048,
) -> DataFrame:
    """Keep exactly one document per :func:`find_near_duplicate_groups` group: the one with the lowest id, nulls last.

    Ties on id are broken by content, so the result is deterministic.
    """
    _, representatives = _cluster_documents(
        docs, shingle_words, max_distance, tree_size
    )
    representative_keys = representatives.select(
        F.col("leader").alias("key")
    ).distinct()
    return (
        distinct_documents(docs, "text")
        .join(representative_keys, "key", "left_semi")
        .drop("key")
    )
