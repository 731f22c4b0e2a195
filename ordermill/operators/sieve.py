"""Bloom filter prefiltering that isolates the few rows needing a shuffle, so that the rest can skip it.

The filter has a bounded size and is broadcast as a table of 64-bit words. Its false positive rate grows with the
number of keys. False positives cost time but never affect results, because an exact step follows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20
_BITS_PER_KEY = 4


def _hash_key(key: str) -> Column:
    """Hash the key, keeping only the word index and mask bits, because extra random bits would not compress in a shuffle."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _WORD_BITS - 6 * _BITS_PER_KEY)


def _word(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 6 * _BITS_PER_KEY)


def _mask(key_hash: Column) -> Column:
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    key_hash = F.col("_hash")
    return F.broadcast(
        hashes.groupBy(_word(key_hash).alias("_word")).agg(
            F.bit_or(_mask(key_hash)).alias("_bits")
        )
    )


def _might_contain(key: str) -> Column:
    key_hash = _hash_key(key)
    return (_word(key_hash) == F.col("_word")) & (
        _mask(key_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    )


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and possible duplicates. Null is a regular key value.

    Only key hashes are shuffled. ``df`` is scanned three times, so it should be materialized.
    """
    duplicate_hashes = (
        df.groupBy(_hash_key(key).alias("_hash")).count().filter("count > 1")
    )
    bloom_filter = _build_bloom_filter(duplicate_hashes)
    is_candidate = _might_contain(key)
    return df.join(bloom_filter, is_candidate, "left_anti"), df.join(
        bloom_filter, is_candidate, "left_semi"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``. Key types must match."""
    return df.join(
        _build_bloom_filter(keys_df.select(_hash_key(key).alias("_hash"))),
        _might_contain(key),
        "left_semi",
    )
