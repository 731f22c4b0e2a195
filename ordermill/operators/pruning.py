"""Data skipping for key lookups in large Parquet tables.

A table that is sorted by its key keeps each key in one page of one file. A predicate on the key is pushed down to
the scan, where Parquet's min/max statistics skip all other pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import semi_join
from ordermill.operators.sieve import prefilter_by_keys
from ordermill.operators.skew import can_broadcast

# Write options that keep Parquet pages small enough for effective page skipping.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

_MAX_LISTED_KEYS = 256
_NUM_KEY_RANGES = 32


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by ``key``, so that the output files hold disjoint key ranges."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def _build_balanced_or(predicates: list[str]) -> str:
    """Combine predicates into a balanced OR tree, because a long chain would overflow the planner's stack."""
    mid = len(predicates) // 2
    return (
        f"({_build_balanced_or(predicates[:mid])} OR {_build_balanced_or(predicates[mid:])})"
        if mid
        else predicates[0]
    )


def _build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a bounded-size predicate covering all the string keys: one range each, or shared ranges if there are many."""
    non_null_keys = keys_df.dropna()
    ranges = non_null_keys.select(F.hex(key), F.hex(key)).take(_MAX_LISTED_KEYS + 1)
    if len(ranges) > _MAX_LISTED_KEYS:
        by_partition = non_null_keys.repartitionByRange(_NUM_KEY_RANGES, key).groupBy(
            F.spark_partition_id().alias("_part")
        )
        ranges = (
            by_partition.agg(F.hex(F.min(key)), F.hex(F.max(key)))
            .drop("_part")
            .collect()
        )
    predicates = [
        f"`{key}` >= string(X'{low}') AND `{key}` <= string(X'{high}')"
        for low, high in set(ranges)
    ]
    return F.expr(_build_balanced_or([f"`{key}` IS NULL", *predicates]))


def read_by_keys(stored_df: DataFrame, requested_df: DataFrame, key: str) -> DataFrame:
    """Read the rows of a stored table whose string ``key`` exists in ``requested_df``, which should be cheap to rescan.

    A pushed-down predicate prunes the scan and, if the keys are too large to broadcast, a Bloom filter reduces the
    shuffle. A null-safe semi join then gives the exact result.
    """
    keys_df = requested_df.select(key)
    pruned = stored_df.filter(_build_key_range_filter(keys_df, key))
    return semi_join(
        pruned if can_broadcast(keys_df) else prefilter_by_keys(pruned, keys_df, key),
        keys_df.distinct(),
        key,
    )
