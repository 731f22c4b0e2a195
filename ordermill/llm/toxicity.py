"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

A token is a lowercased run of letters, marks and digits. Its features are the full word and its prefixes of four to
eight characters, so unseen forms of a known stem also match. The CRF is trained on token labels, taken from annotated
spans where available and otherwise inferred from a small set of cues: words and stems that predict the document label.
A document's score is based on its maximum token marginal and the sum of its squared marginals. The weights of these
two inputs are also learned, and determine whether a single ambiguous word is enough to flag a document.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm import crf
from ordermill.llm.arrays import (
    SubstringHasher,
    changes,
    to_code_points,
    sizes_to_offsets,
    mix64,
    text_slices,
    find_true_runs,
)
from ordermill.operators.ordering import get_top_n
from ordermill.sources.scratch import materialize

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"

_STEM_LENGTHS = (8, 7, 6, 5, 4)
_FILTER_BITS = 18
_CONTEXT_WORDS = 5
# Significance threshold. A sample has roughly 100,000 distinct words, so expect about one false positive.
_CHANCE = 1e-5

# Maps each Basic Multilingual Plane character to lowercase, or to 0 for separators. Higher code points are separators.
_CASE_FOLD_TABLE = np.array(
    [
        ord(chr(code).lower()[0]) if unicodedata.category(chr(code))[0] in "LMN" else 0
        for code in range(1 << 16)
    ],
    np.uint16,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training the CRF.

    The sample is drawn using ``seed`` and has at most ``max_docs`` untruncated documents per label, with total sizes
    capped at ``max_toxic_chars`` and ``max_clean_chars`` characters. ``cue_precision`` is the minimum fraction of a
    cue's occurrences that must be in toxic documents.
    """

    max_docs: int = 4000
    max_toxic_chars: int = 3_000_000
    max_clean_chars: int = 5_000_000
    cue_precision: float = 0.9
    field_penalty: float = 1.0
    score_penalty: float = 0.1
    seed: int = 0


class Tagger(NamedTuple):
    """A trained model: the sorted feature hashes of toxic tokens, the CRF weights and the document score weights."""

    features: np.ndarray
    weights: crf.CRFWeights
    score_weights: np.ndarray


def _extract_word_features(
    texts: Sequence[str | None], hasher: SubstringHasher
) -> tuple[np.ndarray, ...]:
    code_points, offsets = to_code_points([text or "" for text in texts])
    lowercased = _CASE_FOLD_TABLE.take(code_points, mode="clip")
    starts, ends = find_true_runs(lowercased > 0, offsets)
    hasher.load(lowercased)
    feature_ends = [
        ends,
        *(np.minimum(starts + length, ends) for length in _STEM_LENGTHS),
    ]
    salts = mix64(np.arange(len(feature_ends)))
    features = np.stack(
        [hasher.between(starts, end) ^ salt for end, salt in zip(feature_ends, salts)]
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    text_starts = np.repeat(offsets[:-1], counts)
    return (
        counts,
        (starts - text_starts).astype(np.int32),
        (ends - text_starts).astype(np.int32),
        features,
    )


class _Tokens:
    """A tokenized batch of texts. Each token has a ``row``, ``start`` and ``end`` in it, and a ``features`` column."""

    def __init__(self, texts: pa.Array, hasher: SubstringHasher):
        chunks = [
            _extract_word_features(texts[rows].to_pylist(), hasher)
            for rows in text_slices(texts)
        ] or [_extract_word_features([], hasher)]
        counts, self.start, self.end, self.features = map(np.hstack, zip(*chunks))
        self.offsets = sizes_to_offsets(counts)
        self.row = np.repeat(np.arange(len(texts)), counts)

    def having(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and feature index of every match against the sorted feature ``vocabulary``."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[vocabulary >> 64 - _FILTER_BITS] = True
        candidates = np.flatnonzero(
            prefilter.take((self.features >> 64 - _FILTER_BITS).view(np.int64))
        )
        feature_idx = np.searchsorted(vocabulary[:-1], self.features.take(candidates))
        is_match = vocabulary[feature_idx] == self.features.take(candidates)
        return candidates[is_match] % max(len(self.row), 1), feature_idx[is_match]

    def marginals(self, vocabulary: np.ndarray, weights: crf.CRFWeights) -> np.ndarray:
        """Compute the marginal probability that each token is toxic."""
        token_idx, feature_idx = self.having(vocabulary)
        emissions = weights.bias + np.bincount(
            token_idx, weights.features[feature_idx], len(self.row)
        )
        return crf.ForwardBackward(
            emissions, weights.coupling, changes(self.row)
        ).marginals()

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.bincount(self.row, values, len(self.offsets) - 1).astype(float)

    def evidence(self, marginals: np.ndarray) -> np.ndarray:
        """Build one row of score features per text. Squaring stops a long text's small marginals from accumulating."""
        max_marginals = np.zeros(len(self.offsets) - 1)
        np.maximum.at(max_marginals, self.row, marginals)
        return np.column_stack(
            [
                np.ones(len(max_marginals)),
                max_marginals,
                np.log1p(self.totals(marginals**2)),
            ]
        )


def _select_high_precision_cues(
    tokens: _Tokens, is_toxic: np.ndarray, min_precision: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that reach ``min_precision``, and their precisions.

    Precision is the fraction of a feature's occurrences that are in toxic documents.
    """
    selected, in_toxic_doc = [], is_toxic[tokens.row]
    for features in tokens.features:
        cues, toxic_counts = np.unique(features[in_toxic_doc], return_counts=True)
        clean_features = np.sort(features[~in_toxic_doc])
        clean_counts = np.searchsorted(clean_features, cues, "right") - np.searchsorted(
            clean_features, cues
        )
        precisions = toxic_counts / (toxic_counts + clean_counts)
        selected.append(
            (cues[precisions >= min_precision], precisions[precisions >= min_precision])
        )
    cues, precisions = map(np.concatenate, zip(*selected))
    return np.sort(cues), precisions[np.argsort(cues)]


def _count_effective_contexts(
    tokens: _Tokens, token_idx: np.ndarray, cue_idx: np.ndarray, cue_count: int
) -> np.ndarray:
    """Return the lower of each cue's effective left and right context counts. Exact or near duplicates add little."""
    effective_counts = []
    for direction in (-1, 1):
        context = np.zeros(len(token_idx), np.uint64)
        for distance in range(1, _CONTEXT_WORDS + 1):
            context = mix64(context) ^ tokens.features[0].take(
                token_idx + direction * distance, mode="wrap"
            )
        order = np.lexsort((context, cue_idx))
        starts = np.flatnonzero(changes(cue_idx[order]) | changes(context[order]))
        group_cues = cue_idx[order[starts]]
        counts = np.diff(starts, append=len(cue_idx))
        effective_counts.append(
            np.bincount(group_cues, counts, cue_count) ** 2
            / np.maximum(np.bincount(group_cues, counts**2, cue_count), 1)
        )
    return np.minimum(*effective_counts)


def _sum_document_values_by_cue(
    cue_idx: np.ndarray, row_idx: np.ndarray, values: np.ndarray, cue_count: int
) -> np.ndarray:
    """Sum ``values`` over the distinct documents containing each cue. Occurrences must be sorted by cue and row."""
    return np.bincount(
        cue_idx, values[row_idx] * (changes(cue_idx) | changes(row_idx)), cue_count
    )


def _infer_token_labels(
    tokens: _Tokens, is_toxic: np.ndarray, min_precision: float
) -> np.ndarray:
    """Infer token labels by greedily selecting the cues that best cover the toxic documents.

    A document's weight is divided by four for each selected cue it contains. A cue's gain must exceed the weight of
    two uncovered documents, which excludes rare benign words that appear in toxic documents by chance. Statistically
    significant cues are exempt, so an insult that always co-occurs with others is still tagged. Occurrences in clean
    documents are penalized heavily, so a word is preferred over a shorter stem that also matches benign words.
    """
    cues, precisions = _select_high_precision_cues(tokens, is_toxic, min_precision)
    token_idx, cue_idx = tokens.having(cues)
    order = np.lexsort((token_idx, cue_idx))
    token_idx = token_idx[order]
    cue_idx = cue_idx[order]
    toxic_doc_counts = _sum_document_values_by_cue(
        cue_idx, tokens.row[token_idx], is_toxic, len(cues)
    )
    support = (
        np.minimum(
            toxic_doc_counts,
            _count_effective_contexts(tokens, token_idx, cue_idx, len(cues)),
        )
        * precisions**4
    )
    base_rate = (is_toxic[tokens.row].sum() + 1) / (len(tokens.row) + 1)
    is_significant = base_rate**support < _CHANCE
    confidence = support / np.maximum(toxic_doc_counts, 1)

    tags = np.zeros(len(tokens.row), bool)
    doc_weights = is_toxic.astype(float)
    while len(cue_idx):
        gains = (
            _sum_document_values_by_cue(
                cue_idx, tokens.row[token_idx], doc_weights, len(cues)
            )
            * confidence
        )
        gains *= is_significant | (gains > 2)
        tagged_idx = token_idx[(cue_idx == gains.argmax()) & (gains.max() > 0)]
        tags[tagged_idx] = True
        doc_weights[tokens.row[tagged_idx]] /= 4
        is_candidate = (gains[cue_idx] > 0) & ~tags[token_idx]
        token_idx = token_idx[is_candidate]
        cue_idx = cue_idx[is_candidate]
    return tags


def _sample_per_label(labelled: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample the ``max_docs`` lowest-hash rows per label. A prefilter leaves only about twice that many to rank."""
    counts = {False: 1, True: 1} | dict(labelled.groupBy("toxic").count().collect())
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id"), 11) / 2**53
    )
    expected_rank = uniform_hash * F.when(F.col("toxic"), counts[True]).otherwise(
        counts[False]
    )
    candidates = labelled.filter(expected_rank < 2 * (config.max_docs + 20))
    return get_top_n(
        candidates, [uniform_hash, "doc_id"], config.max_docs, per=["toxic"]
    )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, spans: Column, config: TrainingConfig
) -> pa.Table:
    labelled = labels.select(
        "doc_id",
        F.expr("int(toxic) <> 0 AS toxic"),
        spans.cast(SPANS_TYPE).alias("spans"),
    )
    labelled = (
        labelled.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max((toxic, spans)) AS label"))
    )
    matched_labels = labelled.select("doc_id", "label.*").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(_sample_per_label(materialize(matched_labels), config))

    max_chars = F.when(F.col("toxic"), config.max_toxic_chars).otherwise(
        config.max_clean_chars
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .filter(F.length("text").between(1, max_chars))
    )
    texts = texts.select("toxic", "position", "text", "spans").distinct()
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("position", "text")
    )
    sample = (
        texts.withColumn("fits", cumulative_chars <= max_chars).filter("fits").toArrow()
    )
    return sample.sort_by(
        [(name, "ascending") for name in ("toxic", "position", "text")]
    )


def _fit_sample(sample: pa.Table, config: TrainingConfig) -> Tagger:
    tokens = _Tokens(sample["text"].combine_chunks(), SubstringHasher())
    is_toxic = sample["toxic"].to_numpy()
    tags = _infer_token_labels(tokens, is_toxic, config.cue_precision)
    for row_idx, spans in enumerate(sample["spans"].to_pylist()):
        if spans is not None:
            doc_slice = slice(*tokens.offsets[row_idx : row_idx + 2])
            tags[doc_slice] = False
            for span in spans:
                tags[doc_slice] |= (tokens.start[doc_slice] < span["end"]) & (
                    tokens.end[doc_slice] > span["start"]
                )
    # Drop features seen only once: they would overfit to a single token, which its stem should cover instead.
    features, counts = np.unique(tokens.features[:, tags], return_counts=True)
    features = features[counts > 1]
    weights = crf.fit(
        *tokens.having(features), tags, changes(tokens.row), config.field_penalty
    )
    doc_features = tokens.evidence(tokens.marginals(features, weights))
    # Add an empty text as a negative example, so that a sample with no clean documents still yields low scores.
    examples = np.vstack([doc_features, np.eye(1, doc_features.shape[1])])
    return Tagger(
        features,
        weights,
        crf.fit_logistic(examples, np.append(is_toxic, False), config.score_penalty),
    )


def fit_tagger(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    span_column: str | None = None,
) -> Tagger:
    """Train the tagger on a bounded sample of the documents that have a ``doc_id`` and ``toxic`` value in ``labels``.

    ``span_column`` optionally names a column of ``labels`` with spans in the :func:`score_toxicity` format. Non-null
    spans provide the token labels. Rows with a null id or label are skipped, a document with conflicting labels is
    treated as toxic, and extra columns are ignored. Without toxic examples, the tagger detects nothing.
    """
    spans = F.col(span_column) if span_column else F.lit(None)
    return _fit_sample(_build_training_sample(docs, labels, spans, config), config)


def _tag_texts(
    tagger: Tagger, threshold: float, texts: pa.Array, hasher: SubstringHasher
) -> pa.Array:
    tokens = _Tokens(texts, hasher)
    marginals = tokens.marginals(tagger.features, tagger.weights)
    log_odds = (tokens.evidence(marginals) * tagger.score_weights).sum(axis=1)
    scores = np.where(np.diff(tokens.offsets) > 0, crf.logistic(log_odds), 0)
    run_starts, run_ends = find_true_runs(marginals >= threshold, tokens.offsets)
    flat_spans = pa.StructArray.from_arrays(
        [tokens.start[run_starts], tokens.end[run_ends - 1]], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(run_starts, tokens.offsets), flat_spans
    )
    return pa.StructArray.from_arrays(
        [scores, tokens.totals(marginals), spans], ["score", "toxic_tokens", "spans"]
    )


def score_toxicity(text: Column, tagger: Tagger, threshold: float = 0.5) -> Column:
    """Return a struct of the full text's ``score``, its expected number of ``toxic_tokens``, and its toxic ``spans``.

    A span is a run of tokens with marginals of at least ``threshold``. ``start`` and ``end`` (exclusive) are 0-based
    code point offsets. Text that is null or has no words scores 0. A task's memory use scales with its longest text.
    """

    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SubstringHasher()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _tag_texts(tagger, threshold, texts[rows], hasher)
                    for rows in text_slices(texts)
                ]
            )

    return F.arrow_udf(
        tag_batches, f"score DOUBLE, toxic_tokens DOUBLE, spans {SPANS_TYPE}"
    )(text)


def score_documents(
    docs: DataFrame, tagger: Tagger, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the :func:`score_toxicity` fields, which depend only on the text, for each input row.

    Null ids and duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", score_toxicity(F.col("text"), tagger, threshold).alias("found")
    ).select("doc_id", "found.*")
