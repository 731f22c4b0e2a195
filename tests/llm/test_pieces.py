"""Tests for BPE tokenization: parity with SentencePiece, BPE-dropout, and lossless round trips."""

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ordermill.llm import queries, recipe
from ordermill.llm.arrays import mix64
from ordermill.llm.merges import PIECE_BITS
from ordermill.llm.pieces import decode, tokenize_documents
from ordermill.session import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text

TEXTS = [
    "",
    " ",
    "  two  spaces ",
    " " * 100,
    "a\r\n\tb\0",
    "<s></s><unk><0x41>",
    "日本語 \U0001f9a9 \u0301\U0010ffff",
]
TEXTS += ["internationalisation" * 30, "=" * 5000, generate_text(1, 60_000)]
TEXTS += [generate_text(size, 40).replace(" ", "")[:size] for size in range(70)]


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_training_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
    )


def reference_bpe_encode(
    processor, text: str, dropout_key: int, dropout: float
) -> list[int]:
    """Encode text by repeatedly merging the highest-scoring pair not skipped by hash-based dropout."""
    symbols = list(enumerate(f" {text}".replace(" ", "\u2581")))
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            if (
                piece_id
                and mix64(np.array([dropout_key]) + (offset << PIECE_BITS | piece_id))[
                    0
                ]
                / 2**64
                >= dropout
            ):
                candidates.append(
                    (-processor.get_score(piece_id), index, (offset, left + right))
                )
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, index, merged = min(candidates)
        symbols[index : index + 2] = [merged]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, sample_shop, vocabulary, library
):
    texts = TEXTS + [
        row.text
        for row in queries.read_table(spark, sample_shop, "documents").collect()
    ]
    docs = documents(spark, enumerate(texts))
    encoded = dict(
        collect_sorted_rows(
            tokenize_documents(docs, vocabulary, 0), "doc_id", "token_ids"
        )
    )
    assert encoded == dict(enumerate(library.encode(texts)))


def test_token_ids_match_reference_bpe_with_dropout(spark, vocabulary, library):
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(2, 30),
                "internationalisation" * 5,
                "a" + " " * 70 + "b, and     c",
            ]
        ),
    )
    keyed_rows = docs.select(
        "doc_id", "text", F.xxhash64(F.lit(7), F.struct("doc_id"))
    ).collect()
    encoded = dict(
        collect_sorted_rows(
            tokenize_documents(docs, vocabulary, 0.3, seed=7), "doc_id", "token_ids"
        )
    )
    assert encoded == {
        doc_id: reference_bpe_encode(library, text, key, 0.3)
        for doc_id, text, key in keyed_rows
    }


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip_is_lossless(spark, vocabulary, dropout):
    rows = [*enumerate([*TEXTS, "\u2581a\u2581 b", None]), (0, ""), (None, "no id")]
    encoded = tokenize_documents(documents(spark, rows), vocabulary, dropout)
    decoded = encoded.select(
        "doc_id", decode(F.col("token_ids"), vocabulary), "round_trip"
    )
    assert sorted(collect_sorted_rows(decoded), key=repr) == sorted(
        ((*row, True) for row in rows), key=repr
    )


def test_segmentations_vary_with_seed_and_document_but_not_with_partitioning(
    spark, vocabulary, library
):
    docs = documents(spark, [(doc_id, generate_text(1, 200)) for doc_id in range(12)])
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            tokenize_documents(df, vocabulary, seed=seed), "doc_id", "token_ids"
        )
        for df, seed in ((docs.coalesce(1), 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned
    assert len({tuple(ids) for _, ids in baseline + reseeded}) == 24
    assert all(
        1 < len(ids) / len(library.encode(generate_text(1, 200))) < 1.3
        for _, ids in baseline
    )


def test_decode_handles_invalid_token_ids(spark, vocabulary, library):
    word_id = library.piece_to_id("\u2581the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = create_local_df(
        spark,
        [([library.bos_id(), word_id, -1, 10**6, None, lead_byte_id],)],
        "ids array<int>",
    )
    assert collect_sorted_rows(ids.select(decode(F.col("ids"), vocabulary))) == [
        ("the" + "\ufffd" * 4,)
    ]


def test_dropout_tokens_query_round_trips_every_document(spark, sample_shop):
    encoded = queries.dropout_tokens(spark, sample_shop)
    docs = queries.read_table(spark, sample_shop, "documents")
    assert encoded.filter("round_trip AND n_tokens > 0").count() == docs.count()
