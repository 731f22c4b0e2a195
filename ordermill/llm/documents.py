"""Shared helpers for operators on document tables, whose columns are ``DOCUMENT_COLUMNS``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import deduplicate_by_key

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text returns an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"[{WHITESPACE_CHARS}]+"), ""
    )


def document_key(*content_cols: str) -> Column:
    """Build a non-null join key that also distinguishes documents with duplicate or null ids.

    Rows share a key only if they match on ``doc_id`` and on all ``content_cols``.
    """
    hash_inputs = [
        expr for name in content_cols for expr in (F.isnull(name), F.col(name))
    ]
    return F.struct("doc_id", F.xxhash64(*hash_inputs).alias("content"))


def distinct_documents(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate by :func:`document_key`, added as ``key``. A plain join on ``key`` needs no further shuffle."""
    keyed_df = docs.select(*DOCUMENT_COLUMNS, document_key(*content_cols).alias("key"))
    # A materialized key has nullable fields. Match that, or the join would cast the key and shuffle again.
    keyed_df = keyed_df.withColumn(
        "key", F.col("key").cast(keyed_df.schema["key"].dataType.toNullable())
    )
    return deduplicate_by_key(keyed_df, ["key"], ["lang", "source", "n_chars"])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
