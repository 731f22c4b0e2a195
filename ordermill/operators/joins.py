"""Skew-tolerant equi-joins.

These joins never force a broadcast: Spark broadcasts the lookup table if it is under the session's
threshold. Above that, a lookup with a ``SkewConfig`` salts its hot keys, and adaptive query
execution (AQE) splits any remaining skewed partitions.

AQE does so only if both sides come directly from a shuffle and nothing downstream relies on the join's
partitioning. A plain join fails these conditions when the table was just deduplicated on the join key, or
when the result is grouped by it. Null-safe equality is planned on expressions of the key, which share
no partitioning with those adjacent operators, so these joins stay eligible for skew splitting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import (
    MAX_HASH_JOIN_BYTES,
    SkewConfig,
    estimated_bytes,
    can_broadcast,
    salt_hot_keys,
)
from ordermill.session import get_shuffle_partitions


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def _fits_shuffle_hash_join(df: DataFrame) -> bool:
    max_bytes = get_shuffle_partitions(df.sparkSession) * MAX_HASH_JOIN_BYTES
    return not can_broadcast(df) and estimated_bytes(df) <= max_bytes


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    match_null: bool = False,
    skew: SkewConfig | None = None,
) -> DataFrame:
    """Enrich ``df`` with the non-key columns of ``lookup_df``, which must have one row per key.

    Unmatched rows get nulls, or are dropped with ``how="inner"``. Null keys match only if ``match_null``
    is set. Passing ``skew`` salts the hot values of the first key, and uses a shuffle hash join to avoid a sort
    if each partition of ``lookup_df`` fits in a task's memory.
    """
    use_hash_join = skew is not None and _fits_shuffle_hash_join(lookup_df)
    if not match_null:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    df, lookup_df, salt_cols = salt_hot_keys(df, lookup_df, keys[0], skew)
    return _join_on_keys(
        df,
        lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df,
        [*keys, *salt_cols],
        how,
    ).drop(*salt_cols)


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _join_on_keys(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return _join_on_keys(df, other.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing rows with matching keys and inserting the rest.

    The target is not shuffled as long as the changed keys can be broadcast.
    """
    return anti_join(target, changes, *keys).unionByName(
        changes.select(*target.columns)
    )
