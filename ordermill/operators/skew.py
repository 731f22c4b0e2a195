"""Hot key salting for skewed joins whose smaller side is too large to broadcast."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import BIGINT, build_schema
from ordermill.session import get_shuffle_partitions, create_local_df

SALT_COLUMN = "_salt"

# Maximum on-disk bytes that one task can safely load into a hash table, which cannot spill.
MAX_HASH_JOIN_BYTES = 16 << 20

# Each split of a hot key is a quarter of a shuffle partition; the sample has about 100 rows per split.
_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 100


class SkewConfig(NamedTuple):
    """Settings for detecting and salting hot keys on the larger side of a join.

    ``source`` is a table that is cheap to scan and has a similar key distribution, such as the upstream raw
    table. ``row_id`` is a column on the larger side that varies among rows with the same key.
    """

    source: DataFrame
    row_id: str


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on its file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def find_hot_keys(source: DataFrame, key: str) -> dict[object, int]:
    """Map each key with too many rows for one task, including null, to its number of splits.

    There are fewer than four hot keys per shuffle partition. Detection uses a sample, which affects balance but never results.
    """
    total_splits = get_shuffle_partitions(source.sparkSession) * _SPLITS_PER_PARTITION
    row_count = max(source.count(), 1)
    fraction = min(total_splits * _SAMPLES_PER_SPLIT / row_count, 1.0)
    split_size = max(row_count * fraction / total_splits, 1)
    key_counts = (
        source.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    )
    return {
        value: math.ceil(count / split_size)
        for value, count in key_counts.filter(f"count > {split_size}").collect()
    }


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, skew: SkewConfig | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt a join on ``key`` to spread hot keys across tasks, and return both sides and the extra join columns.

    Each hot key row in ``df`` gets one of several salts, and matching ``lookup_df`` rows are replicated for each salt.
    Both sides are returned unchanged if ``skew`` is None, ``lookup_df`` will be broadcast, or no key is hot.
    """
    hot_keys = (
        {}
        if skew is None or can_broadcast(lookup_df)
        else find_hot_keys(skew.source, key)
    )
    if not hot_keys:
        return df, lookup_df, []
    split_counts = create_local_df(
        df.sparkSession,
        hot_keys.items(),
        build_schema(_hot_key=lookup_df.schema[key].dataType, _pieces=BIGINT),
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        joined = side.join(
            F.broadcast(split_counts), F.expr(f"`{key}` <=> _hot_key"), "left"
        )
        return joined.withColumn(SALT_COLUMN, F.expr(salt_sql)).drop(
            "_hot_key", "_pieces"
        )

    return (
        add_salt(df, f"pmod(xxhash64(`{skew.row_id}`), coalesce(_pieces, 1))"),
        add_salt(lookup_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
        [SALT_COLUMN],
    )
