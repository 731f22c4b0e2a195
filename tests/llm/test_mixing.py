"""Tests for hierarchical token budget allocation and document sampling."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries, recipe
from ordermill.llm.mixing import (
    Level,
    Mixture,
    map_column_values,
    allocate_leaf_budgets,
    mix_documents,
    select_mixture,
)
from ordermill.session import create_local_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import documents, generate_text


@pytest.fixture
def mixture(spark) -> Mixture:
    language_level = Level(
        "lang", F.col("lang"), map_column_values("lang", {"muted": 0.0}, 1.0)
    )
    return Mixture(
        (
            language_level,
            Level(
                "source",
                F.col("source"),
                map_column_values("source", {"heavy": 3.0}, 1.0),
            ),
        ),
        max_epochs=2,
    )


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (100, {"scarce": 10, "light": 10, "heavy": 30, None: 50}),
        (400, {"scarce": 20, "light": 45, "heavy": 135, None: 200}),
        (2000, {"scarce": 20, "light": 200, "heavy": 200, None: 1580}),
        (9000, {"scarce": 20, "light": 200, "heavy": 200, None: 2000}),
        (3, {"heavy": 1, None: 2}),
    ],
    ids=[
        "by weight",
        "siblings make up for one",
        "then the other language does",
        "all are full",
        "whole tokens",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, mixture, total, budgets
):
    rows = [
        ("en", "scarce", 10),
        ("en", "light", 100),
        ("en", "heavy", 100),
        (None, None, 1000),
        ("muted", "any", 50),
    ]
    leaves_df = create_local_df(
        spark, rows, "lang string, source string, tokens bigint"
    )
    assert (
        dict(
            collect_sorted_rows(
                allocate_leaf_budgets(leaves_df, replace(mixture, total_tokens=total)),
                "source",
                "budget",
            )
        )
        == budgets
    )


def test_selection_is_prefix_of_seeded_epoch_shuffles(spark, like_a_cluster, mixture):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(100)]
    )

    def collect_selection(total: int, seed: int = 0) -> set[tuple]:
        selected_df = select_mixture(
            docs_df, replace(mixture, total_tokens=total, seed=seed)
        )
        return set(collect_sorted_rows(selected_df, "doc_id", "epoch", "tokens_taken"))

    small = collect_selection(300)
    medium = collect_selection(605)
    multi_epoch = collect_selection(1300)
    assert small < medium
    assert Counter(tokens_taken for _, _, tokens_taken in medium) == {10: 60, 5: 1}
    assert Counter(epoch for _, epoch, _ in multi_epoch) == {0: 100, 1: 30}
    assert {doc_id for doc_id, epoch, _ in multi_epoch if epoch} != {
        doc_id for doc_id, _, _ in small
    }
    assert collect_selection(300, seed=1) != small


def test_mixing_handles_edge_case_documents(spark, mixture):
    included = [
        (1, "a b", None, None),
        (1, "c", "en", "web"),
        (None, generate_text(1, 50_000), "en", "web"),
    ]
    excluded = [(2, None), (3, ""), (4, "d", "muted", "web")]
    mixed_df = mix_documents(
        documents(spark, included + included[:1] + excluded),
        replace(mixture, total_tokens=10**9),
    )
    assert_rows(mixed_df, [(*row, len(row[1])) for row in included] * 2)


def test_source_mixture_matches_token_total_and_domain_weights(spark, larger_shop):
    selected_df = queries.source_mixture(spark, larger_shop)
    total = sum(
        len(row.text.split())
        for row in queries.read_table(spark, larger_shop, "documents").collect()
    )
    domain_tokens = dict(selected_df.groupBy("domain").sum("tokens_taken").collect())
    assert sum(domain_tokens.values()) == total
    assert domain_tokens == pytest.approx(
        {domain: total * weight for domain, weight in recipe.DOMAIN_WEIGHTS.items()},
        abs=1,
    )
    leaf_totals = (
        selected_df.groupBy("lang", "source", "leaf_budget")
        .sum("tokens_taken")
        .collect()
    )
    assert all(budget == tokens for _, _, budget, tokens in leaf_totals)
