"""Tests for document quality metrics, quantile sketch accuracy, and per-group thresholds."""

import re
from collections import Counter

import pytest

from ordermill.llm import queries, sketches
from ordermill.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    measure,
)
from tests.compare import (
    assert_rows,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
)
from tests.llm.corpora import documents, generate_text

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    repeated_text = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    texts = [
        None,
        "",
        " \n\t\x0b",
        "a " * 8,
        "a " * 9,
        "x\n\n \nx\nx \n \nx",
        "\U0001f600 #a|\xa0b\x1c",
    ]
    texts += [
        "ab " * 30_000,
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated_text} {generate_text(3, 70)}",
        f"{repeated_text} {generate_text(3, 69)}",
    ]
    texts += [generate_text(4, 60_000) + repeated_text]
    rows = [*enumerate(texts), (0, None), (None, repeated_text)]
    verdicts = evaluate_quality(documents(spark, [(*row, None, None) for row in rows]))
    assert_rows(
        verdicts.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    assert_rows(verdicts.filter("kept").select("doc_id"), [(9,), (10,), (12,)])


def test_measure_avoids_python_udfs_and_shuffles(spark, sample_shop):
    plan = get_final_plan(measure(queries.read_table(spark, sample_shop, "documents")))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = spark.range(10_001).selectExpr(
        "1 AS all", "id % 7 AS part", "if(id < 1000, 0, id * id) AS value"
    )
    merged = sketches.merge(
        sketches.build_sketch(values, ["all", "part"], "value"), ["all"]
    )
    assert_same_rows(merged, sketches.build_sketch(values, ["all"], "value"))
    estimates = sketches.quantiles(
        merged, ["all"], low=0.05, middle=0.5, top=1.0
    ).first()
    assert estimates[1:] == pytest.approx(
        (10_001, 0, 5000**2, 10_000**2), rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_are_per_source_with_language_fallback(spark, like_a_cluster):
    def generate_code(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", " && ", 30)

    inliers = [
        (doc_id, generate_text(doc_id, 60), "en", "web") for doc_id in range(100)
    ]
    inliers += [
        (doc_id, generate_code(doc_id), "shell", "scripts")
        for doc_id in range(100, 120)
    ]
    inliers += [(200, generate_code(1), "shell", "tiny source")]
    outliers = [
        (0, generate_code(1), "en", "web"),
        (None, generate_code(1), "en", "tiny source"),
        (202, generate_code(1), None, None),
    ]
    outliers += [(203, generate_text(1, 60).upper(), "en", "web")]
    filtered = drop_low_quality(
        documents(spark, inliers + outliers), QualityRules(min_group_docs=20)
    )
    assert_rows(filtered, [(*row, len(row[1])) for row in inliers])


def test_quality_verdicts_query_keeps_good_documents_and_rejects_bad_ones(
    spark, larger_shop
):
    verdicts = queries.quality_verdicts(spark, larger_shop)
    texts = collect_sorted_rows(
        queries.read_table(spark, larger_shop, "documents"), "doc_id", "text"
    )
    assert_rows(
        verdicts.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in texts],
    )
    labelled = verdicts.filter("NOT base_failed").join(
        queries.read_table(spark, larger_shop, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.1
