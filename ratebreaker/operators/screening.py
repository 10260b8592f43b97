"""Bloom filters that drop most non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20
_BITS_PER_KEY = 4


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `df` whose keys occur in `keys_df`, plus possible false positives.

    The keys are broadcast as a Bloom filter capped at about a million 64-bit words, regardless of
    cardinality. The false positive rate is below 1% for up to five million keys and rises
    gradually beyond that.
    """
    return _join_bloom_filter(df, keys_df, keys, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows `bloom_semi_join` drops. None of their keys occur in `keys_df`."""
    return _join_bloom_filter(df, keys_df, keys, "left_anti")


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
