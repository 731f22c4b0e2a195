"""Mergeable quantile sketches stored as DataFrames, based on Masson, Rim and Lee, "DDSketch" (2019).

A sketch counts non-negative values in logarithmic buckets, one row per bucket. Quantile estimates are within
``RELATIVE_ERROR`` of the true value. Sketches merge by summing counts, so results do not depend on partitioning or
task retries, and the sketch of a new crawl can be merged into a stored one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below roughly 1e-9 are treated as zero.
_ZERO_BUCKET = -1000


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-null values per key, returning the ``keys`` columns, ``bucket`` and ``n``."""
    bucket = F.greatest(
        F.ceil(F.log(value_col) / math.log(_GAMMA)), F.lit(_ZERO_BUCKET)
    )
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def _bucket_midpoint(bucket: Column) -> Column:
    return F.when(
        bucket > _ZERO_BUCKET, 2 * F.pow(F.lit(_GAMMA), bucket) / (_GAMMA + 1)
    ).otherwise(0.0)


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the value count ``n`` per key, and a quantile column for each of the named ``probabilities`` in [0, 1]."""
    key_window = Window.partitionBy(*keys)
    cdf = sketches.withColumn(
        "reached",
        F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window),
    )
    buckets = {
        name: F.min(F.when(F.col("reached") >= p, F.col("bucket")))
        for name, p in probabilities.items()
    }
    return cdf.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(_bucket_midpoint(bucket).alias(name) for name, bucket in buckets.items())
    )
