"""Bloom filter for pruning rows with no matching join key before a shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

_KEYS_PER_WORD = 8
_BITS_PER_KEY = 3
_MAX_WORDS = 2**21


class BloomFilter:
    """A Bloom filter over the rows of `keys`, for DataFrames with the same key column names.

    The filter is broadcast and uses one byte per key, capped at 16 MB. Null is treated as a regular
    value. `keys` is evaluated more than once, so it should be cheap to compute or materialized.
    """

    def __init__(self, keys: DataFrame):
        num_words = min(max(1, math.ceil(keys.count() / _KEYS_PER_WORD)), _MAX_WORDS)
        key_hash = xxhash64(*keys.columns)
        mask = lit(0)
        for i in range(_BITS_PER_KEY):
            bit_index = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
        self._bitmap = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._marked = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, with a false positive rate of a few percent."""
        return df.join(broadcast(self._bitmap), self._marked, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passed`: rows guaranteed to have no matching key."""
        return df.join(broadcast(self._bitmap), self._marked, "left_anti")
