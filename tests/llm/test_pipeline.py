"""Tests for each corpus pipeline stage, using documents with known defects."""

import corpus_pipeline
from ordermill.llm.documents import DOCUMENT_COLUMNS
from ordermill.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (doc_id, generate_text(doc_id, 400), "en", "src1" if doc_id < 2 else "web")
        for doc_id in range(30)
    ]
    passage = generate_text(100, 60)
    overlapping = [
        (40, f"{generate_text(40, 200)}:{passage}"),
        (41, f"{passage};{generate_text(41, 200)}"),
        (42, passage),
    ]
    edge_cases = [(None, generate_text(43, 50_000), None, None)]
    duplicates = [clean[3], (50, clean[4][1]), (51, clean[5][1].replace(" ", "\t", 1))]
    low_quality = [
        (60, None),
        (61, ""),
        (62, "spam " * 100),
        (63, generate_text(63, 100).replace(" ", " | ")),
    ]

    docs = documents(spark, clean + overlapping + edge_cases + duplicates + low_quality)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, docs, "unused")))
        docs = with_conflicting_columns(results[-1])
    assert all(tuple(result.columns) == DOCUMENT_COLUMNS for result in results[:-1])

    def get_id_text_pairs(rows) -> list:
        return sorted((row[:2] for row in rows), key=repr)

    filtered, deduped, passage_deduped, mixed = (
        get_id_text_pairs(collect_sorted_rows(result)) for result in results[:-1]
    )
    assert filtered == get_id_text_pairs(clean + overlapping + edge_cases + duplicates)
    assert deduped == get_id_text_pairs(clean + overlapping + edge_cases)
    assert passage_deduped == get_id_text_pairs(
        [
            *clean,
            (40, f"{generate_text(40, 200)}:"),
            (41, f";{generate_text(41, 200)}"),
            *edge_cases,
        ]
    )
    assert set(mixed) <= set(passage_deduped)
    assert mixed.count(clean[0][:2]) == 2

    tokenized = results[-1].collect()
    assert sorted((row.doc_id for row in tokenized), key=repr) == sorted(
        (doc_id for doc_id, _ in mixed), key=repr
    )
    assert all(row.round_trip for row in tokenized)
    assert len({tuple(row.token_ids) for row in tokenized}) == len(tokenized)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokenized = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokenized.columns, tokenized.count()) == (
        ["doc_id", "reading", "n_tokens", "token_ids", "round_trip"],
        0,
    )
