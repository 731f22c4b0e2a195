"""Helpers for building test documents. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import create_local_df

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "key data spans fingerprint component_id kept n_words tokens n_tokens leaf domain epoch budget token_ids digest"
    " found toxic position reading host path rule verdict target size payload node up total branch shard block rank"
)

_SYLLABLES = [
    "an",
    "be",
    "cor",
    "dü",
    "el",
    "fi",
    "gré",
    "ho",
    "is",
    "ju",
    "ka",
    "lo",
    "mi",
    "ñe",
    "or",
    "pu",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in _CONFLICTING_COLUMNS.split()
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, adding conflicting columns."""
    full_rows = [(*row, "en", "web")[:4] + (len(row[1] or ""),) for row in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(create_local_df(spark, full_rows, schema))
