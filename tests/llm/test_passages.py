"""Tests comparing the Burrows-Wheeler transform (BWT), BWT merging and passage deduplication with brute force."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import bwt, queries
from ordermill.llm.documents import DOCUMENT_COLUMNS
from ordermill.llm.passages import find_repeated_passages, remove_repeated_passages
from tests.compare import assert_rows
from tests.llm.corpora import documents, generate_text

byte_strings = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab"]), max_size=12
).map(b"".join)
shards = st.lists(
    st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4
)


def sliding_windows(data: bytes, width: int) -> list[bytes]:
    return [data[start : start + width] for start in range(len(data) - width + 1)]


def reference_passage_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Compute each document's id, byte length, duplicate spans and remaining bytes by brute force."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        window for _, data in encoded for window in sliding_windows(data, width)
    )
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if window_counts[window] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def test_bwt_matches_textbook_example():
    assert (
        bytes(
            symbol - 1 if symbol else ord("$") for symbol in bwt.transform([b"banana"])
        )
        == b"annb$aa"
    )


@given(shards, st.integers(1, 12), st.integers(1, 5))
@settings(deadline=None)
def test_interleave_sorts_suffixes_and_computes_lcp(shards, depth, stride):
    merged = bwt.ShardedBWT(list(map(bwt.transform, shards)))
    texts = sum(shards, [])
    rows, lcp_array = merged.interleave(depth, stride)
    suffixes = [
        texts[text_id][len(texts[text_id]) - length :][:depth]
        for text_id, length in zip(*merged.locate())
    ]
    ordered = [suffixes[row] for row in rows]
    assert ordered == sorted(
        text[start:][:depth] for text in texts for start in range(len(text) + 1)
    )
    for previous, suffix, lcp in zip(ordered, ordered[1:], lcp_array[1:]):
        exact_lcp = len(commonprefix([previous, suffix]))
        assert exact_lcp - stride < min(lcp, len(suffix)) <= exact_lcp
        assert (lcp == depth == len(suffix)) == (exact_lcp == depth)


@given(shards, st.integers(1, 9))
@settings(deadline=None)
def test_repeated_windows_match_brute_force(shards, width):
    texts = sum(shards, [])
    copies = np.array([1 + (text_id == 2) for text_id in range(len(texts))])
    window_counts = Counter(
        window
        for text, count in zip(texts, copies)
        for window in sliding_windows(text, width) * count
    )
    repeated_ranges = zip(
        *bwt.ShardedBWT(list(map(bwt.transform, shards))).repeated_windows(
            width, copies
        )
    )
    assert [
        (text_id, start)
        for text_id, first, last in repeated_ranges
        for start in range(first, last + 1)
    ] == [
        (text_id, start)
        for text_id, text in enumerate(texts)
        for start, window in enumerate(sliding_windows(text, width))
        if window_counts[window] > 1
    ]


@pytest.mark.parametrize("depth", [35, 75, 79, 155, 200, 203])
def test_deep_interleave_computes_lcp_in_bounded_passes(monkeypatch, depth):
    text = generate_text(1, 70).encode()
    texts = [text, *(text[:offset] + b"#" + text[offset:] for offset in (3, 150, 260))]
    merged = bwt.ShardedBWT([bwt.transform([text]) for text in texts])
    passes = []
    refine = bwt._refine
    monkeypatch.setattr(
        bwt, "_refine", lambda *args: passes.append(args) or refine(*args)
    )
    rows, lcp_array = merged.interleave(depth)
    assert len(passes) <= 9
    suffixes = [
        texts[text_id][len(texts[text_id]) - length :][:depth]
        for text_id, length in zip(*merged.locate())
    ]
    ordered = [suffixes[row] for row in rows]
    assert ordered == sorted(suffixes)
    for previous, suffix, lcp in zip(ordered, ordered[1:], lcp_array[1:]):
        exact_lcp = len(commonprefix([previous, suffix]))
        assert exact_lcp - 5 < min(lcp, len(suffix)) <= exact_lcp
        assert (lcp == depth == len(suffix)) == (exact_lcp == depth)


@given(st.lists(byte_strings, min_size=1, max_size=6))
@settings(deadline=None)
def test_bwt_orders_by_suffix_then_text_id(texts):
    suffixes = sorted(
        (text[start:], text_id, start)
        for text_id, text in enumerate(texts)
        for start in range(len(text) + 1)
    )
    assert list(bwt.transform(texts)) == [
        texts[text_id][start - 1] + 1 if start else 0 for _, text_id, start in suffixes
    ]


@pytest.mark.parametrize(
    ("width", "home_bytes"), [(200, 1 << 19), (40, 2000)], ids=["roomy", "crowded"]
)
def test_edge_case_documents_match_brute_force(
    spark, like_a_cluster, width, home_bytes
):
    passage = generate_text(1, 70)
    long_text = generate_text(2, 9000)
    digits = "".join(f"{i:04d}" for i in range(200))
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {passage} {generate_text(-doc_id - 500, doc_id % 7)}",
        )
        for doc_id in range(10, 50)
    ]
    rows += [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, f"x{long_text[15_500:17_000]}y"),
        (4, "é" * 20_000),
    ]
    rows += [
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (6, generate_text(6, 60)),
        (6, generate_text(7, 60)),
        (None, generate_text(6, 55)),
    ]
    rows += [
        (7, "a" * width),
        (8, "b" * (width + 1)),
        (60, digits[: width - 1]),
        (61, digits[width - 1 : width + 30]),
    ]
    rows += [
        (62, digits[: width + 30]),
        (63, f"ä{digits[400 : 399 + width]}é"),
        (64, f"ü{digits[400 : 399 + width]}è"),
    ]
    rows += [(100 + size, "the " * size) for size in range(0, 300, 7)]
    passages_df = find_repeated_passages(
        documents(spark, rows), width, home_bytes=home_bytes
    )
    assert_rows(passages_df.drop("kept_text"), reference_passage_dedup(rows, width))


def test_removal_respects_character_boundaries_and_drops_fully_duplicated_documents(
    spark,
):
    rows = [
        (1, "ä0123456789é one"),
        (2, "ü0123456789è two"),
        (3, "0123456789"),
        (4, None),
        (5, "untouched text"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), 10)
    assert tuple(deduplicated_df.columns) == DOCUMENT_COLUMNS
    expected = [(1, "ä one", 5), (2, "ü two", 5), (4, "", 0), (5, "untouched text", 14)]
    assert_rows(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_repeated_passages_query_matches_brute_force(spark, sample_shop):
    rows = (
        queries.read_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            spans,
        )
        for doc_id, size, spans, remaining_bytes in reference_passage_dedup(rows, 200)
    ]
    assert_rows(queries.repeated_passages(spark, sample_shop), expected)
