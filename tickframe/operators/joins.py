"""Lookup joins for DataFrames that have skewed join keys or are too wide to shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.runtime import MAX_BROADCAST_ROWS, materialize

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within one word.
_FILTER_WORDS, _BITS_PER_KEY = 1 << 20, 4


class KeyBloomFilter:
    """A Bloom filter that splits rows into possible key matches and definite non-matches without a shuffle.

    Its size is bounded, so the false positive rate grows beyond ten million keys, but there are no false negatives.
    The key columns must have the same types in all DataFrames.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[Column | str]):
        key_hash = F.xxhash64(*keys)
        positions = (
            F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bit_masks = (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in positions
        )
        word_index = F.pmod(key_hash, _FILTER_WORDS)
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
        self._words = F.broadcast(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        self._is_set = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return rows.join(self._words, self._is_set, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of ``candidates``)."""
        return rows.join(self._words, self._is_set, "left_anti")


def broadcast_if_small(lookup: DataFrame) -> DataFrame | None:
    """Eagerly evaluate a narrow DataFrame and mark it for broadcast, or return None if it exceeds the row limit."""
    spark = lookup.sparkSession
    limit = MAX_BROADCAST_ROWS.of(spark)
    head = lookup.limit(limit + 1).toArrow()
    return (
        F.broadcast(spark.createDataFrame(head, lookup.schema))
        if head.num_rows <= limit
        else None
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup``, which has one narrow row per key, onto ``rows`` while avoiding partition skew.

    A small lookup is broadcast. For a large lookup, only the entries for the most frequent keys are
    broadcast. The remaining keys cannot be hot and use a shuffle join; in that case ``rows`` is
    scanned three times. ``how`` must be ``inner`` or one of the left join types.
    """
    join_keys = list(keys)
    broadcast_lookup = broadcast_if_small(lookup)
    if broadcast_lookup is not None:
        return rows.join(broadcast_lookup, join_keys, how)

    lookup = materialize(lookup)
    key_counts = rows.groupBy(*join_keys).count().orderBy(F.desc("count"))
    hot_keys = F.broadcast(
        materialize(
            key_counts.limit(MAX_BROADCAST_ROWS.of(rows.sparkSession)).select(
                *join_keys
            )
        )
    )
    hot_joined = rows.join(hot_keys, join_keys, "left_semi").join(
        F.broadcast(lookup.join(hot_keys, join_keys, "left_semi")), join_keys, how
    )
    return hot_joined.unionByName(
        rows.join(hot_keys, join_keys, "left_anti").join(lookup, join_keys, how)
    )
