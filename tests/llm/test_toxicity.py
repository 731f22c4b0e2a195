"""Tests for the CRF against brute-force enumeration and the tagger on held-out documents. All insults are made up."""

import random
from itertools import product

import numpy as np
import pytest

from ordermill.llm import crf, queries
from ordermill.llm.toxicity import (
    SPANS_TYPE,
    TrainingConfig,
    fit_tagger,
    score_documents,
)
from ordermill.session import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def offending(row, text: str) -> list[str]:
    return [text[span.start : span.end] for span in row.spans]


@pytest.mark.parametrize(
    ("length", "spread"), [(1, 3), (2, 3), (7, 3), (10, 3), (10, 60)]
)
def test_forward_backward_matches_brute_force_enumeration(length, spread):
    emissions = np.random.default_rng(length).normal(0, spread, length)
    is_start = np.isin(np.arange(length), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ ~is_start[1:]
    weights = np.exp(tag_sequences @ emissions + 1.5 * pair_counts)
    chain = crf.ForwardBackward(emissions, 1.5, is_start)
    assert chain.log_partition() == pytest.approx(np.log(weights.sum()))
    assert chain.marginals() == pytest.approx(weights @ tag_sequences / weights.sum())
    assert chain.expected_pairs() == pytest.approx(
        weights @ pair_counts / weights.sum()
    )


@pytest.mark.parametrize("penalty", [1.0, 1e-6])
def test_fit_stays_finite_on_perfectly_separable_data(penalty):
    words = np.random.default_rng(1).zipf(1.3, 20_000) % 300
    tags = words % 7 == 0
    is_start = np.arange(len(words)) % 50 == 0
    weights = crf.fit(np.arange(len(words)), words, tags, is_start, penalty)
    marginals = crf.ForwardBackward(
        weights.bias + weights.features[words], weights.coupling, is_start
    ).marginals()
    assert list(marginals > 0.5) == list(tags)


def test_tagger_learns_context_dependent_toxicity_from_span_labels(spark):
    texts, labels = [], []
    for doc_id in range(120):
        prefix = generate_text(doc_id, 10)
        phrase = ["zorbling turnip", "turnip", "zorbling"][doc_id % 3]
        texts.append(f"{prefix} {phrase} {generate_text(-doc_id - 500, 10)}")
        spans = [{"start": len(prefix) + 1, "end": len(prefix) + 1 + len(phrase)}] * (
            phrase != "turnip"
        )
        labels.append((doc_id, len(spans), spans))
    labels_df = create_local_df(
        spark, labels, f"doc_id bigint, toxic int, spans {SPANS_TYPE}"
    )
    tagger = fit_tagger(
        documents(spark, enumerate(texts)), labels_df, span_column="spans"
    )
    eval_texts = ["\U0001f600 you Zorbling  TURNIP!", "a fine turnip"]
    scored = sorted(
        score_documents(documents(spark, enumerate(eval_texts)), tagger).collect()
    )
    assert list(map(offending, scored, eval_texts)) == [["Zorbling  TURNIP"], []]
    assert scored[0].score > 0.5 > scored[1].score


def test_tagger_learns_stems_from_document_labels_and_handles_edge_cases(spark):
    rng = random.Random(1)
    insults = [
        f"zorb{generate_text(rng.random(), 1)} " * 2 * (doc_id % 4 == 0)
        for doc_id in range(200)
    ]
    texts = [
        f"{generate_text(doc_id, 40)} {insult}" for doc_id, insult in enumerate(insults)
    ]
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    labels += [(0, 0), (None, 1), (1, None), (999, 1), (200, 1)]
    docs = documents(spark, [*enumerate(texts), (200, None), (4, texts[4])])
    labels_df = with_conflicting_columns(
        create_local_df(spark, labels, "doc_id bigint, toxic int")
    )
    tagger = fit_tagger(docs, labels_df, TrainingConfig(max_docs=100))

    eval_texts = [
        None,
        "",
        "?!",
        generate_text(900, 80_000),
        f"{generate_text(900, 80_000)} zorbwick, and zorbwit and zorbo",
    ]
    scored = sorted(
        score_documents(documents(spark, enumerate(eval_texts)), tagger).collect()
    )
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert scored[3].score < 0.5 < scored[4].score
    assert offending(scored[4], eval_texts[4]) == ["zorbwick", "zorbwit", "zorbo"]
    assert (
        len(
            set(
                map(
                    str,
                    collect_sorted_rows(
                        score_documents(documents(spark, [(None, "zorbo")] * 2), tagger)
                    ),
                )
            )
        )
        == 1
    )


def fit_test_tagger(spark, toxic: list[str], clean: list[str]):
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    docs = documents(spark, enumerate(toxic + clean))
    return fit_tagger(docs, create_local_df(spark, labels, "doc_id bigint, toxic int"))


def make_text_with_insults(seed: int, insults: list[str]) -> str:
    return " ".join(
        f"{generate_text(1000 * seed + index, 8)} {insult}"
        for index, insult in enumerate(insults)
    )


def test_tags_insult_that_only_cooccurs_with_other_insults(spark):
    insults = ["zorbling", "twerpish", "snorkwit", "quaggle"]
    toxic = [
        make_text_with_insults(seed, insults if seed % 2 else insults[:-1])
        for seed in range(1, 31)
    ]
    tagger = fit_test_tagger(
        spark, toxic, [generate_text(seed, 40) for seed in range(150)]
    )
    eval_text = make_text_with_insults(99, insults)
    assert (
        offending(
            score_documents(documents(spark, [(1, eval_text)]), tagger).first(),
            eval_text,
        )
        == insults
    )


def test_near_duplicate_toxic_documents_do_not_cause_false_positives(spark):
    toxic = [
        make_text_with_insults(seed, ["zorbling", "zorbling"]) for seed in range(1, 21)
    ]
    near_duplicates = [
        f"{toxic[0]} a quiet turnip sat there {generate_text(seed, 1)}"
        for seed in range(60)
    ]
    tagger = fit_test_tagger(
        spark, toxic + near_duplicates, [generate_text(seed, 40) for seed in range(150)]
    )
    eval_texts = ["a quiet turnip sat there", near_duplicates[0]]
    scored = sorted(
        score_documents(documents(spark, enumerate(eval_texts)), tagger).collect()
    )
    assert list(map(offending, scored, eval_texts)) == [[], ["zorbling", "zorbling"]]
    assert scored[0].score < 0.5 < scored[1].score


def test_tagger_trained_without_labels_predicts_non_toxic(spark):
    tagger = fit_tagger(
        documents(spark, []), create_local_df(spark, [], "doc_id bigint, toxic int")
    )
    assert collect_sorted_rows(score_documents(documents(spark, []), tagger)) == []
    (row,) = score_documents(
        documents(spark, [(1, generate_text(1, 5000))]), tagger
    ).collect()
    assert row.score < 0.5
    assert row.spans == []


def test_precision_and_recall_on_held_out_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    held_out = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    outcomes = collect_sorted_rows(
        held_out.join(queries.read_table(spark, dataset_dir, "labels"), "doc_id"),
        "predicted",
        "toxic",
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.95
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.85
