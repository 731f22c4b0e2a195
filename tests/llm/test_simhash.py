"""Tests comparing SimHash fingerprints, BK-tree search and near-duplicate clusters with brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import bk_trees, queries
from ordermill.llm.arrays import sizes_to_offsets
from ordermill.llm.documents import DOCUMENT_COLUMNS
from ordermill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_rows, get_final_plan
from tests.llm.corpora import documents, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups: list[set[int]] = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= 3 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    component_ids = {}
    for group in groups:
        ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, f"{value:016x}", component_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@given(
    st.lists(st.sets(st.integers(-256, 255), min_size=1), min_size=1, max_size=3),
    st.integers(0, 4),
)
@settings(deadline=None)
def test_search_finds_all_nodes_within_radius_in_queried_tree(trees, radius):
    nodes = np.array([node for tree in trees for node in tree])
    offsets = sizes_to_offsets(list(map(len, trees)))
    tree_ids = np.repeat(np.arange(len(trees)), np.diff(offsets))
    match_batches = bk_trees.BKForest(
        nodes, bk_trees.build_trees(nodes, offsets), offsets
    ).search(nodes ^ 5, tree_ids, radius)
    within_radius = (
        np.bitwise_count((nodes[:, None] ^ 5 ^ nodes).view(np.uint64)) <= radius
    )
    expected = zip(*np.nonzero(within_radius & (tree_ids[:, None] == tree_ids)))
    assert sorted(pair for batch in match_batches for pair in zip(*batch)) == list(
        expected
    )


@pytest.mark.parametrize("tree_size", [2048, 24], ids=["whole shards", "split shards"])
def test_groups_match_brute_force_on_edge_cases_and_edit_chains(
    spark, like_a_cluster, tree_size
):
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    rows = []
    for doc_id in range(300, 180, -1):
        words[rng.randrange(400)] = generate_text(doc_id, 1)
        rows.append((doc_id, " ".join(words)))
    rows += enumerate(
        [None, "", " \t\x0b\n", "One", "one\r", "Ä b", "ä\x0cB", "a\xa0b c d"], 1
    )
    rows += [
        (9, generate_text(9, 70_000)),
        (10, "same row"),
        (10, "same row"),
        (None, "same row"),
        (None, "no id at all"),
    ]
    groups = find_near_duplicate_groups(documents(spark, rows), tree_size=tree_size)
    expected = reference_simhash_clusters(rows)
    assert_rows(
        groups.selectExpr(
            "doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id"
        ),
        expected,
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2


def test_deduplication_keeps_one_document_per_group_and_shuffles_text_once(
    spark, like_a_cluster
):
    text = generate_text(1, 50)
    rows = [
        (7, text),
        (3, text.replace("a", "A")),
        (3, text.replace("a", "A")),
        (None, text),
        (3, "x"),
        (None, "y"),
    ]
    deduped = drop_near_duplicates(documents(spark, rows))
    assert tuple(deduped.columns) == DOCUMENT_COLUMNS
    assert_rows(deduped.select("doc_id", "text"), [rows[1], (3, "x"), (None, "y")])
    assert get_final_plan(deduped).count("Exchange hashpartitioning") == 2


def test_simhash_groups_query_matches_brute_force(spark, sample_shop):
    rows = (
        queries.read_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        queries.simhash_groups(spark, sample_shop), reference_simhash_clusters(rows)
    )
