"""Suffix-array deduplication: remove every passage that occurs more than once in a corpus, by merging shard BWTs.

A *window* is a substring of ``min_length`` bytes. A suffix array over the whole corpus would not fit in one task, so
windows are first partitioned into small groups such that identical windows are always co-located:

1. A window's *anchor* is its minimizer: the lowest hash among its shorter, fixed-length substrings. Identical windows
   have the same anchor, so a window whose anchor occurs only once is unique and is filtered out.
2. A shared anchor's *home* is the block of text where it first occurs, and serves as the partition key. Adjacent
   windows with the same home are extracted as one *run*, and identical runs are deduplicated with a copy count.
3. An oversized home, such as one for a licence in every third document, is repartitioned using longer anchors and
   smaller blocks. In the final pass the anchor is the window itself, which bounds the size of a home.

Within a group, a Burrows-Wheeler transform (BWT) is built for each shard of runs. Only the transforms are shuffled
together, and merging them identifies the repeated windows. Anchors only affect partitioning: a hash collision costs
time but does not change the result.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.llm import bwt
from ordermill.llm.arrays import (
    SubstringHasher,
    changes,
    sizes_to_offsets,
    ranges,
    positions_to_rows,
    slices,
    text_slices,
)
from ordermill.llm.documents import DOCUMENT_COLUMNS, document_key, let
from ordermill.operators.joins import lookup, semi_join, anti_join
from ordermill.operators.skew import SkewConfig
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import Materializer, materialize, workspace

_WINDOWS_PER_CHUNK = 1 << 14
_SHARDS_PER_GROUP = 4


class _PartitionScheme(NamedTuple):
    """The anchor length in bytes and the number of windows per home block."""

    anchor_length: int
    home_windows: int


def _get_partition_schemes(width: int) -> list[_PartitionScheme]:
    return [
        _PartitionScheme(width // 4 + 1, 4096),
        _PartitionScheme(width - width // 8, 64),
        _PartitionScheme(width, 32),
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_chunk_anchors(
    chunks: Sequence[bytes], width: int, anchor_length: int, hasher: SubstringHasher
) -> tuple:
    """Find the segments of adjacent windows that share an anchor.

    Return each segment's chunk index, first and last window start, anchor, and whether the anchor recurs within it.
    """
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    hasher.load(np.frombuffer(b"".join(chunks), np.uint8))
    hashes = hasher.between(
        slice(offsets[-1] - anchor_length + 1), slice(anchor_length, None)
    ).view(np.int64)
    # Replace the low bits with the position, so the sliding minimum also gives the argmin.
    position_mask = (1 << 24) - 1
    packed = hashes & ~position_mask | np.arange(len(hashes))
    anchor_pos = _sliding_minimum(packed, width - anchor_length + 1) & position_mask
    anchors = hashes.take(anchor_pos)

    past_last_window = offsets[1:] - width + 1
    is_boundary = np.append(changes(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk = positions_to_rows(boundaries[:-1], offsets)
    in_bounds = boundaries[:-1] < past_last_window[chunk]
    chunk, first, last = (
        chunk[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds] - 1,
    )
    return (
        chunk,
        first - offsets[chunk],
        last - offsets[chunk],
        anchors[first],
        anchor_pos[first] != anchor_pos[last],
    )


def _extract_segments(
    width: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = SubstringHasher()
    for texts in (
        batch[rows] for batch in batches for rows in text_slices(batch["data"])
    ):
        chunks = [
            (row, start, data[start : start + _WINDOWS_PER_CHUNK + width - 1])
            for row, data in enumerate(texts["data"].to_pylist())
            for start in range(0, len(data) - width + 1, _WINDOWS_PER_CHUNK)
        ]
        for chunk_slice in slices(np.array([len(data) for _, _, data in chunks])):
            rows, starts, data = zip(*chunks[chunk_slice])
            chunk, first, last, anchor, recurs = _find_chunk_anchors(
                data, width, anchor_length, hasher
            )
            row, start = np.take(rows, chunk), np.take(starts, chunk)
            yield pa.record_batch(
                {
                    "key": texts["key"].take(row),
                    "first": pa.array(start + first, pa.int32()),
                    "last": pa.array(start + last, pa.int32()),
                    "anchor": anchor,
                    "recurs": recurs | (texts["copies"].to_numpy()[row] > 1),
                }
            )


def _extract_runs(
    width: int, max_windows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[rows] for batch in batches for rows in text_slices(batch["data"], 1 << 22)
    ):
        row = np.repeat(np.arange(len(texts)), texts["segments"].value_lengths())
        first, last, home = (
            field.to_numpy() for field in texts["segments"].flatten().flatten()
        )
        is_start = changes(row) | changes(home) | (first != np.roll(last, 1) + 1)
        row, first, last, home = (
            row[is_start],
            first[is_start],
            last[np.roll(is_start, -1)],
            home[is_start],
        )
        # Periodic text maps to one home regardless of length. Its splits are identical, so they get deduplicated.
        n_splits = (last - first) // max_windows + 1
        row, first, last, home = (
            np.repeat(values, n_splits) for values in (row, first, last, home)
        )
        first += ranges(np.zeros_like(n_splits), n_splits) * max_windows
        last = np.minimum(last, first + max_windows - 1)
        data = texts["data"].to_pylist()
        yield pa.record_batch(
            {
                "key": texts["key"].take(row),
                "start": first,
                "home": home,
                "data": pa.array(
                    [
                        data[i][low : high + width]
                        for i, low, high in zip(row, first, last)
                    ]
                ),
                "copies": texts["copies"].take(row),
            }
        )


def _build_shard_bwt(runs: pa.Table) -> pa.Table:
    return pa.table(
        {
            "group": runs["group"][:1],
            "keys": [runs["key"].to_pylist()],
            "copies": [runs["copies"].to_pylist()],
            "transform": [bwt.transform(runs["data"].to_pylist()).tobytes()],
        }
    )


def _merge_shards(width: int, shards: pa.Table) -> pa.Table:
    merged = bwt.ShardedBWT(
        [np.frombuffer(shard, bwt.SYMBOL) for shard in shards["transform"].to_pylist()]
    )
    keys, copies = (
        shards[name].combine_chunks().flatten() for name in ("keys", "copies")
    )
    run, first, last = merged.repeated_windows(width, copies.to_numpy())
    intervals = pa.StructArray.from_arrays(
        [first.astype(np.int32), last.astype(np.int32)], ["first", "last"]
    )
    runs, counts = np.unique(run, return_counts=True)
    return pa.table(
        {
            "key": keys.take(runs),
            "repeats": pa.ListArray.from_arrays(sizes_to_offsets(counts), intervals),
        }
    )


def _find_repeats_by_bwt_merge(runs: DataFrame, width: int, n_groups: int) -> DataFrame:
    """Build a BWT per shard and merge them per group. The tasks have small inputs but are compute-heavy."""
    n_partitions = min(n_groups, get_shuffle_partitions(runs.sparkSession))
    bucketed = runs.withColumns(
        {
            "group": F.pmod(F.xxhash64("home"), n_groups),
            "shard": F.pmod(F.xxhash64("key"), _SHARDS_PER_GROUP),
        }
    )
    shards = bucketed.repartition(n_partitions, "group", "shard").groupBy(
        "group", "shard"
    )
    transforms = shards.applyInArrow(
        _build_shard_bwt,
        "group BIGINT, keys ARRAY<BINARY>, copies ARRAY<BIGINT>, transform BINARY",
    )
    grouped = transforms.repartition(n_partitions, "group").groupBy("group")
    return grouped.applyInArrow(
        lambda group: _merge_shards(width, group),
        "key BINARY, repeats ARRAY<STRUCT<first: INT, last: INT>>",
    )


def _build_keyed_schema(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"key {texts.schema['key'].dataType.simpleString()}, {columns_ddl}"
    )


def _find_candidate_runs(
    texts: DataFrame, width: int, scheme: _PartitionScheme, store: Materializer
) -> DataFrame:
    """Return runs of windows with shared anchors: the text's ``key``, ``start``, ``home``, ``data`` and ``copies``."""
    with workspace(texts.sparkSession) as store_temp:
        schema = _build_keyed_schema(
            texts, "first INT, last INT, anchor BIGINT, recurs BOOLEAN"
        )
        segments = store_temp(
            texts.mapInArrow(
                partial(_extract_segments, width, scheme.anchor_length), schema
            )
        )
        homes = segments.groupBy("anchor").agg(
            F.expr(f"min(xxhash64(key) ^ (first DIV {scheme.home_windows:d})) AS home"),
            F.expr("sum(if(recurs, 2, 1)) > 1 AS shared"),
        )
        homes = homes.filter("shared").drop("shared")
        joined = lookup(
            segments, homes, "anchor", how="inner", skew=SkewConfig(segments, "key")
        )
        per_text = store(
            joined.groupBy("key").agg(
                F.expr("sort_array(collect_set((first, last, home))) AS segments")
            )
        )
    schema = _build_keyed_schema(
        texts, "start INT, home BIGINT, data BINARY, copies BIGINT"
    )
    extract_runs = partial(_extract_runs, width, 2 * scheme.home_windows)
    return lookup(texts, per_text, "key", how="inner").mapInArrow(extract_runs, schema)


def _find_repeats(
    texts: DataFrame,
    width: int,
    schemes: Sequence[_PartitionScheme],
    home_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Return the intervals of repeated window starts per key. ``texts`` has ``key``, ``data`` and ``copies``."""
    digest = F.expr("unhex(left(sha2(data, 256), 32))")
    locations = store(
        _find_candidate_runs(texts, width, schemes[0], store).withColumn("run", digest)
    )
    runs = locations.groupBy(F.col("run").alias("key"), "home", "data").agg(
        F.sum("copies").alias("copies")
    )
    runs = store(runs.withColumn("size", F.length("data")))

    home_sizes = runs.groupBy("home").agg(F.sum("size").alias("size"))
    oversized = store(
        home_sizes.filter(f"size > {home_bytes:d}" if schemes[1:] else "false")
    )
    total_bytes, oversized_bytes = (
        df.agg(F.sum("size")).first()[0] or 0 for df in (runs, oversized)
    )
    n_groups = 2 * (total_bytes - oversized_bytes) // home_bytes + 1
    repeats = _find_repeats_by_bwt_merge(
        anti_join(runs, oversized, "home"), width, n_groups
    )
    if oversized_bytes:
        skewed_runs = semi_join(runs, oversized, "home").select("key", "data", "copies")
        repeats = repeats.unionByName(
            _find_repeats(skewed_runs, width, schemes[1:], home_bytes, store)
        )

    repeats = store(repeats.withColumnRenamed("key", "run"))
    joined = lookup(
        locations.select("key", "start", "run"),
        repeats,
        "run",
        how="inner",
        skew=SkewConfig(locations, "key"),
    )
    intervals = joined.select("key", "start", F.inline("repeats")).groupBy("key")
    return intervals.agg(
        F.expr("collect_set((start + first AS first, start + last AS last)) AS repeats")
    )


def _merge_covered_spans(repeats: Column, width: int) -> Column:
    """Merge repeated windows into maximal byte ranges. Intervals of starts never overlap, but their windows may."""

    def merge_intervals(intervals: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(right["first"] > left["last"] + width, F.lit(True))

        span_starts = F.filter(
            intervals, lambda interval, i: has_gap(F.get(intervals, i - 1), interval)
        )
        span_ends = F.filter(
            intervals, lambda interval, i: has_gap(interval, F.get(intervals, i + 1))
        )
        return F.zip_with(
            span_starts["first"],
            span_ends["last"],
            lambda first, last: F.struct(
                first.alias("start"), (last + width).alias("end")
            ),
        )

    return let(F.sort_array(repeats), merge_intervals)


def _split_around_spans(data: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, row_spans in zip(data, spans.to_pylist()):
        text_bytes = text.as_py() or b""
        boundaries = [
            0,
            *(offset for span in row_spans for offset in (span["start"], span["end"])),
            len(text_bytes),
        ]
        yield [
            text_bytes[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]


def _remove_spans_as_bytes(data: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(data, spans)), pa.binary())


def _remove_spans_as_text(data: pa.Array, spans: pa.Array) -> pa.Array:
    texts = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _split_around_spans(data, spans)
    )
    return pa.array(texts, pa.string())


def find_repeated_passages(
    docs: DataFrame,
    min_length: int = 200,
    carry: Sequence[str] = (),
    home_bytes: int = 1 << 17,
) -> DataFrame:
    """Find every byte covered by a ``min_length``-byte UTF-8 substring that also occurs elsewhere in any document.

    All occurrences count, including the first and overlapping ones. Matches never cross document boundaries. Returns
    one row per input row: ``doc_id``, the ``carry`` columns, ``n_bytes``, ``spans`` (maximal, ascending, zero-based
    ``[start, end)`` ranges), ``kept_bytes`` (the bytes outside the spans) and ``kept_text``, which also drops partial
    characters left at span boundaries.

    Null text is treated as empty. Null and duplicate ids are allowed, and duplicate rows count as repeats of each
    other. Texts are never truncated, other columns are ignored, and empty input returns no rows. ``home_bytes`` limits
    the amount of text per merge and never affects the result.
    """
    data = F.col("text").cast("binary")
    key = document_key("text").alias("key")
    texts = docs.select(
        key, data.alias("data"), F.lit(1).cast("bigint").alias("copies")
    )
    with workspace(docs.sparkSession) as store:
        eligible_texts = texts.filter(F.length("data") >= min_length)
        repeats = _find_repeats(
            eligible_texts,
            min_length,
            _get_partition_schemes(min_length),
            home_bytes,
            store,
        )
        spans_df = materialize(
            repeats.select(
                "key", _merge_covered_spans(F.col("repeats"), min_length).alias("spans")
            )
        )

    joined = lookup(
        docs.select(
            key, data.alias("data"), F.struct("doc_id", *carry).alias("carried")
        ),
        spans_df,
        "key",
    )
    spans = F.coalesce("spans", F.array())
    return joined.select(
        "carried.*",
        F.coalesce(F.length("data"), F.lit(0)).cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        F.arrow_udf(_remove_spans_as_bytes, "binary")("data", spans).alias(
            "kept_bytes"
        ),
        F.arrow_udf(_remove_spans_as_text, "string")("data", spans).alias("kept_text"),
    )


def remove_repeated_passages(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` and recompute ``n_chars``.

    Documents that consist entirely of repeated text are dropped. Null text becomes an empty string.
    """
    annotated = find_repeated_passages(docs, min_length, carry=("lang", "source"))
    remaining = annotated.filter(
        "NOT exists(spans, span -> span.start = 0 AND span.end = n_bytes)"
    )
    updated_cols = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("bigint"),
    }
    return remaining.withColumns(updated_cols).select(*DOCUMENT_COLUMNS)
