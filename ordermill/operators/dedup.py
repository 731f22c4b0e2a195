"""Deduplication by key in ingestion order.

``ingest_seq`` is a row's ingestion order within its own table. Null is treated as a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.sieve import split_duplicate_candidates
from ordermill.operators.skew import can_broadcast

INGEST_SEQ = "ingest_seq"
SOURCE_RANK = "source_rank"


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot key shuffles only one row per
    input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        rows.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def get_latest_rows_per_key(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows that have their key's highest ``version_col`` value."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(version_col))
    return (
        rows.withColumn("_age", F.rank().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def union_with_source_rank(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Union two tables, ranking every row of ``earlier`` ahead of every row of ``later``.

    The result has the columns of both plus ``source_rank`` (0 or 1), which :func:`first_copies` sorts by first.
    """
    earlier = earlier.withColumn(SOURCE_RANK, F.lit(0))
    later = later.withColumn(SOURCE_RANK, F.lit(1))
    return earlier.unionByName(later, allowMissingColumns=True)


def first_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, keeping the earliest ingested row."""
    return deduplicate_by_key(
        rows,
        keys,
        [SOURCE_RANK, INGEST_SEQ] if SOURCE_RANK in rows.columns else [INGEST_SEQ],
    )


def first_of_few_copies(stored: DataFrame, key: str) -> DataFrame:
    """Like :func:`first_copies`, for a materialized table with few duplicates. Most rows skip the sort and shuffle."""
    if can_broadcast(stored):
        return first_copies(stored, key)
    unique_df, candidates_df = split_duplicate_candidates(stored, key)
    return unique_df.unionByName(first_copies(candidates_df, key))


def deduplicate_new_keys(
    rows: DataFrame, existing_df: DataFrame, *keys: str
) -> DataFrame:
    """Keep the earliest row of each key not in ``existing_df``. Existing keys are ranked first to avoid an anti join."""
    deduplicated = first_copies(
        union_with_source_rank(existing_df.select(*keys), rows), *keys
    )
    return deduplicated.filter(F.col(SOURCE_RANK) == 1).selectExpr(*rows.columns)


def deduplicate_keep_last(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a single table by key, keeping the latest ingested row."""
    return deduplicate_by_key(rows, keys, [F.desc(INGEST_SEQ)])


def count_duplicates(key: str, where: str = "true") -> Column:
    """Return an aggregate that counts rows beyond the first per key, among the rows matching ``where``."""
    return F.expr(
        f"count_if({where})"
        f" - count(DISTINCT if({where}, `{key}`, NULL))"
        f" - least(count_if(({where}) AND `{key}` IS NULL), 1)"
    )
