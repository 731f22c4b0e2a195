"""Quality rules whose thresholds adapt to each language and source. Only built-in functions are used.

Texts that are too short or mostly repeat themselves fail everywhere. The others are measured by ``SIGNALS``, and a
quantile sketch per language, source and signal says what is usual there. A document is rejected if a signal lies
beyond the fences around its group's quartiles. So a source of code may be full of symbols, and a group without
outliers loses nothing, which no cut at a fixed percentile could offer.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import sketches
from ordermill.llm.documents import (
    WHITESPACE_CHARS,
    DOCUMENT_COLUMNS,
    document_key,
    let,
    words,
)
from ordermill.operators.joins import lookup, anti_join
from ordermill.operators.skew import SkewConfig
from ordermill.sources.scratch import materialize

_GROUP_KEYS = ("source", "lang")


class Signal(NamedTuple):
    """A ratio of a document's counts, and the spread to assume in a group whose quartiles are closer than that."""

    ratio: str
    least_spread: float


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", 1.25),
    "symbols": Signal("try_divide(n_symbols, n_words)", 0.04),
    "duplicate_lines": Signal("try_divide(n_dup_lines, n_lines)", 0.15),
    "capitals": Signal("try_divide(n_capitals, word_chars)", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """The fixed rules, and how the adaptive ones are derived.

    A fence lies ``fence_spreads`` interquartile ranges outside its quartile. A group with fewer than
    ``min_group_docs`` documents takes the merged sketch of its language, or failing that of the whole corpus.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    fence_spreads: float = 3.0
    min_group_docs: int = 200


def _count_repeated_ngram_words(tokens: Column, width: int) -> Column:
    """The number of words inside windows of ``width`` words that occur more than once."""
    starts = F.sequence(F.lit(1), F.size(tokens) - width + 1)

    def window(start: Column) -> Column:
        return F.slice(tokens, start, width)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, at - 1)["window"], F.get(ordered, at + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        added = F.transform(
            found, lambda start, at: F.least(start - F.get(found, at - 1), F.lit(width))
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    # Most texts repeat no window, which distinct hashes prove without building and sorting the windows.
    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", window(at)).alias("window"), at.alias("start")
        ),
    )
    return (
        F.when(F.size(tokens) <= width, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(tokens) - width + 1, 0)
        .otherwise(let(let(F.sort_array(windows), repeated_starts), covered))
    )


def measure(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Each document's ``key``, ``source``, ``lang`` and counts, and ``base_failed``: whether it breaks a fixed rule."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        document_key("text", *_GROUP_KEYS).alias("key"),
        *_GROUP_KEYS,
        text.alias("text"),
        words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(
            F.col("words"), rules.window_words
        ),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    counted = parts.select(
        "key",
        *_GROUP_KEYS,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | repetitive
    )


def _build_signal_map() -> Column:
    return F.create_map(
        *(
            part
            for name, signal in SIGNALS.items()
            for part in (F.lit(name), F.expr(signal.ratio))
        )
    )


def sketch_signals(measured: DataFrame) -> DataFrame:
    """A sketch per source, language and signal over all :func:`measure` rows that pass the fixed rules."""
    values = measured.filter("NOT base_failed").select(
        *_GROUP_KEYS, F.explode(_build_signal_map()).alias("signal", "value")
    )
    return sketches.build_sketch(values, [*_GROUP_KEYS, "signal"], "value")


def fences(sketched: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per source and language, the map ``fences`` from each signal to its ``low`` and ``high`` limit.

    ``sketched`` is a stored result of :func:`sketch_signals`, or the union of several.
    """

    def quartiles(name: str, keys: list[str], least_docs: int) -> DataFrame:
        found = sketches.quantiles(
            sketches.merge(sketched, keys), keys, lower=0.25, upper=0.75
        )
        return found.filter(F.col("n") >= least_docs).select(
            *keys, F.struct("lower", "upper", "n").alias(name)
        )

    groups = quartiles("own", [*_GROUP_KEYS, "signal"], 0)
    languages = quartiles("of_language", ["lang", "signal"], rules.min_group_docs)
    one_per_signal = F.broadcast(quartiles("of_corpus", ["signal"], 0))
    levels = lookup(groups, languages, "lang", "signal", match_null=True).join(
        one_per_signal, "signal"
    )

    usual = F.coalesce(
        F.when(F.col("own.n") >= rules.min_group_docs, F.col("own")),
        "of_language",
        "of_corpus",
    )
    least = F.create_map(
        *(
            F.lit(part)
            for name, signal in SIGNALS.items()
            for part in (name, signal.least_spread)
        )
    )
    margin = rules.fence_spreads * F.greatest(
        usual["upper"] - usual["lower"], least[F.col("signal")]
    )
    limits = F.struct(
        (usual["lower"] - margin).alias("low"), (usual["upper"] + margin).alias("high")
    )
    return levels.groupBy(*_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("signal", limits))).alias("fences")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    measured = materialize(measure(docs, rules))
    limits = materialize(fences(materialize(sketch_signals(measured)), rules))
    fenced = lookup(
        measured,
        limits,
        *_GROUP_KEYS,
        match_null=True,
        skew=SkewConfig(measured, "key"),
    )

    def is_outside(name: Column, value: Column) -> Column:
        fence = F.try_element_at("fences", name)
        return ~value.between(fence["low"], fence["high"])

    judged = fenced.withColumn(
        "outliers", F.map_keys(F.map_filter(_build_signal_map(), is_outside))
    ).drop("fences")
    return judged.withColumn("kept", F.expr("NOT base_failed AND size(outliers) = 0"))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, what :func:`measure` gives, the ``outliers`` signals, and ``kept``.

    A null or blank text has no words and fails. A null language or source is a group of its own. A value on a
    fence passes. Repeated rows all count and all get the same verdict. Texts of any length count whole, other
    columns are ignored, and an empty table stays empty.
    """
    return _apply_quality_rules(docs, rules).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that :func:`judge_quality` keeps. Rows that share an id, or lack one, are judged apart."""
    keyed = docs.select(
        *DOCUMENT_COLUMNS, document_key("text", *_GROUP_KEYS).alias("key")
    )
    return anti_join(
        keyed, _apply_quality_rules(docs, rules).filter("NOT kept"), "key"
    ).drop("key")
