"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

Skipping some merges exposes a model to many segmentations of the same word. The library's own sampler uses an RNG
whose state depends on what the process encoded earlier, so a retried task would produce different tokens. Here each
decision is a hash of the seed, document, position and piece, so ids are deterministic across partitionings and retries.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ordermill.llm.arrays import (
    to_code_points,
    sizes_to_offsets,
    ranges,
    slices,
    text_slices,
)
from ordermill.llm.merges import (
    TOMBSTONE,
    NO_PIECE,
    PIECE_BITS,
    BPEMerger,
    pack_merge_entry,
    pair_key,
)
from ordermill.schemas import BOOLEAN, INT, build_schema

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = "  Unsurprisingly, \N{LATIN SMALL LIGATURE FI}ne-grained  tokenizers\tdisagree on 1,234 \U0001f9a9s\n"


class Vocabulary(NamedTuple):
    """A model's pieces as arrays, a few megabytes at most. Pieces use plain spaces, not the model's space marker."""

    piece_of_character: np.ndarray
    piece_of_byte: np.ndarray
    # Characters in multi-character pieces get class ids from 1. ``joins`` marks the pairs adjacent in some piece.
    class_of_character: np.ndarray
    joins: np.ndarray
    pairs: np.ndarray
    entries: np.ndarray
    # The bytes of each piece, followed by a fallback entry for out-of-vocabulary ids.
    spellings: pa.Array


def _piece_to_bytes(model: sentencepiece.SentencePieceProcessor, piece: int) -> bytes:
    if model.is_byte(piece):
        return bytes.fromhex(model.id_to_piece(piece)[3:5])
    if model.is_control(piece):
        return b""
    text = (
        "\N{REPLACEMENT CHARACTER}"
        if model.is_unknown(piece)
        else model.id_to_piece(piece)
    )
    return text.replace(_SPACE_MARK, " ").encode()


def _build_code_point_table(mapping: dict[str, int], default: int) -> np.ndarray:
    """Build a lookup table indexed by code point. The last entry is ``default`` and covers all higher code points."""
    table = np.full(max(map(ord, mapping)) + 2, default, np.int32)
    table[list(map(ord, mapping))] = list(mapping.values())
    return table


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a BPE model with byte fallback and no text normalisation. Other models cannot decode losslessly."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    all_ids = range(model.get_piece_size())
    piece_bytes = [_piece_to_bytes(model, piece) for piece in all_ids]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = {
        piece_bytes[piece].decode(): piece
        for piece in all_ids
        if not any(check(piece) for check in special_checks)
    }
    ranks = {
        score: rank
        for rank, score in enumerate(
            sorted(set(map(model.get_score, ids.values())), reverse=True)
        )
    }
    merges = sorted(
        (
            pair_key(ids[text[:split]], ids[text[split:]]),
            pack_merge_entry(ranks[model.get_score(piece)], piece),
        )
        for text, piece in ids.items()
        for split in range(1, len(text))
        if text[:split] in ids and text[split:] in ids
    )
    bigrams = {pair for text in ids for pair in pairwise(text)}
    classes = {
        character: class_id
        for class_id, character in enumerate(sorted(set().union(*bigrams)), 1)
    }
    adjacency = np.zeros((len(classes) + 1,) * 2, bool)
    for left, right in bigrams:
        adjacency[classes[left], classes[right]] = True

    vocabulary = Vocabulary(
        _build_code_point_table(
            {text: piece for text, piece in ids.items() if len(text) == 1}, NO_PIECE
        ),
        np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]),
        _build_code_point_table(classes, 0),
        adjacency,
        *np.array(merges, np.int64).T.copy(),
        pa.array([*piece_bytes, _piece_to_bytes(model, model.unk_id())], pa.binary()),
    )
    encoded = _encode(
        vocabulary,
        BPEMerger(vocabulary.pairs, vocabulary.entries, 0),
        [_PROBE_TEXT],
        np.zeros(1, np.int64),
    )
    if len(all_ids) > NO_PIECE or encoded.to_pylist() != [model.encode(_PROBE_TEXT)]:
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback and without normalisation"
        )
    return vocabulary


def _encode(
    vocabulary: Vocabulary,
    merger: BPEMerger,
    texts: Sequence[str | None],
    keys: np.ndarray,
) -> pa.Array:
    code_points, offsets = to_code_points(
        [f" {text}" if text else "" for text in texts]
    )
    symbols = vocabulary.piece_of_character.take(code_points, mode="clip")
    classes = vocabulary.class_of_character.take(code_points, mode="clip")
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.take(
        classes[:-1] * len(vocabulary.joins) + classes[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    sizes = np.diff(offsets)
    position_keys = np.repeat(keys, sizes) + (
        ranges(np.zeros_like(sizes), sizes) << PIECE_BITS
    )
    merger.merge(symbols, position_keys, boundaries[:-1], np.diff(boundaries))

    # Use byte fallback for characters without a piece, and for the space marker, which would otherwise decode to a space.
    positions = np.flatnonzero(symbols != TOMBSTONE)
    pieces = symbols.take(positions)
    counts = np.ones(len(positions), np.int64)
    oov_idx = np.flatnonzero(pieces == NO_PIECE)
    oov_code_points = code_points[positions[oov_idx]]
    counts[oov_idx] += np.searchsorted([0x80, 0x800, 0x10000], oov_code_points, "right")
    ids = np.repeat(pieces, counts)
    starts = sizes_to_offsets(counts)
    utf8 = np.frombuffer(
        oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ranges(starts[oov_idx], counts[oov_idx])] = vocabulary.piece_of_byte[utf8]
    is_null = pa.array([text is None for text in texts])
    return pa.ListArray.from_arrays(
        starts[np.searchsorted(positions, offsets)], ids, mask=is_null
    )


def _decode(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    unknown_id = len(vocabulary.spellings) - 1
    pieces = np.minimum(
        token_ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
    )
    offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    piece_bytes = pa.ListArray.from_arrays(
        offsets, vocabulary.spellings.take(pieces), mask=token_ids.is_null()
    )
    texts = pc.binary_join(piece_bytes, b"").to_pylist()
    return pa.array(
        (text and text.decode(errors="replace").removeprefix(" ") for text in texts),
        pa.string(),
    )


def _tokenize(
    vocabulary: Vocabulary, dropout: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merger = BPEMerger(vocabulary.pairs, vocabulary.entries, dropout)
    for docs in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        texts = docs["text"].to_pylist()
        ids = _encode(vocabulary, merger, texts, docs["hash_key"].to_numpy())
        round_trips = [
            text == decoded
            for text, decoded in zip(texts, _decode(vocabulary, ids).to_pylist())
        ]
        yield pa.record_batch(
            {"keys": docs["keys"], "token_ids": ids, "round_trip": round_trips}
        )


def tokenize_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize the ``text`` column, skipping each candidate merge with probability ``dropout``.

    Returns one row per input row: the ``keys``, ``n_tokens``, ``token_ids``, and ``round_trip``, which is true if the
    ids decode back to the text. Rows with the same text, keys and ``seed`` get the same ids; keys may be null. Null
    text gives null ids and empty text an empty array. Strings such as ``<s>`` are treated as ordinary text, and other
    columns are ignored.

    With no dropout, the ids match the SentencePiece library's, except that a literal space marker in the text is
    encoded as bytes. A task's memory use grows with its longest text.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    keyed = docs.select(F.struct(*keys).alias("keys"), "text").withColumn(
        "hash_key", F.xxhash64(F.lit(seed), "keys")
    )
    schema = build_schema(
        keyed.select("keys").schema, token_ids=ArrayType(INT), round_trip=BOOLEAN
    )
    return keyed.mapInArrow(partial(_tokenize, vocabulary, dropout), schema).selectExpr(
        "keys.*",
        "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens",
        "token_ids",
        "round_trip",
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text.

    Null input returns null and control pieces are omitted. Unknown ids and invalid UTF-8 become U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [_decode(vocabulary, token_ids[rows]) for rows in slices(sizes)]
        )

    return F.arrow_udf(decode_batch, "string")(ids.cast("array<int>"))
