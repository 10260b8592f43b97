"""An exact set similarity self-join that avoids comparing every pair with a common element.

Uses prefix filtering with multi-element signatures (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). Given a global element order, two sets that share at least `a` elements have
their first `k` common elements within the first `size - a + k` elements of each. Only sets that
share such a combination of `k` elements are compared. Rare elements should sort first.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.functions.payload import prevent_inlining
from ratebreaker.session import get_shuffle_partitions
from ratebreaker.storage.scratch import materialize

# (min size, max size, signature length), selected by the larger set in a pair. Longer signatures
# produce far fewer candidate pairs, but a large set would generate too many signatures.
_TIERS = ((1, 24, 3), (25, 200, 2), (201, 2**31 - 1, 1))

# Signatures shared by more than _POPULAR_SETS sets are salted to distribute their comparisons.
_POPULAR_SETS, _MIN_SETS_PER_LANE = 256, 16


def find_similar_pairs(
    sets: DataFrame, min_overlap: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the unique set ID pairs (`smaller`, `larger`) that meet both similarity thresholds.

    `sets` must have a unique `set_id` and `elements`, a deduplicated array in the global order.
    Deduplicate identical sets first, since they would all match each other. Any other columns of
    `sets` are passed through in the `smaller_set` and `larger_set` structs.

    Each candidate pair is verified in the join task and kept only for the signature of its first
    common elements, so pairs are never shuffled or materialized unless the caller does so.
    """
    sets = sets.filter(F.size("elements") >= min_overlap)
    size = F.size("elements").cast("bigint")
    smaller_signatures = []
    larger_signatures = []
    first_signatures = []
    for min_size, max_size, length in _TIERS:
        length = min(length, min_overlap)
        min_candidate_size = -(
            -min_size * min_jaccard.numerator // min_jaccard.denominator
        )
        smaller_overlap_ratio = 2 * min_jaccard / (1 + min_jaccard)
        is_candidate = size.between(min_candidate_size, max_size)
        is_in_tier = size.between(min_size, max_size)
        smaller_signatures.append(
            _build_signatures(
                is_candidate, smaller_overlap_ratio, min_overlap, length, min_size
            )
        )
        larger_signatures.append(
            _build_signatures(is_in_tier, min_jaccard, min_overlap, length, min_size)
        )
        first_signature = reduce(
            F.xxhash64, [F.get("shared", i) for i in range(length)], F.lit(min_size)
        )
        first_signatures.append(
            F.when(F.col("larger_size").between(min_size, max_size), first_signature)
        )

    def build_join_side(side: str, signatures: list[Column]) -> DataFrame:
        signature = F.explode(F.concat(*signatures)).alias("signature")
        columns = {
            side: F.col("set_id"),
            f"{side}_size": size,
            f"{side}_set": F.struct("*"),
        }
        return sets.select(
            *(value.alias(name) for name, value in columns.items()), signature
        )

    smaller_df, larger_df = build_join_side(
        "smaller", smaller_signatures
    ), build_join_side("larger", larger_signatures)
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    hot_signatures = (
        larger_df.groupBy("signature").count().filter(F.col("count") > _POPULAR_SETS)
    )
    hot_signatures = materialize(hot_signatures, "popular-signatures")
    target_buckets = F.coalesce(F.floor(F.col("count") / _MIN_SETS_PER_LANE), F.lit(1))
    num_buckets = F.least(target_buckets, F.lit(num_partitions))
    smaller_df, larger_df = (
        df.join(hot_signatures, "signature", "left") for df in (smaller_df, larger_df)
    )
    smaller_df = smaller_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    larger_df = larger_df.withColumn("lane", F.pmod(F.xxhash64("larger"), num_buckets))

    intersection = F.array_intersect("smaller_set.elements", "larger_set.elements")
    overlap = F.size("shared").cast("bigint")
    union_size = F.col("smaller_size") + F.col("larger_size") - overlap
    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    smaller_df, larger_df = (
        df.repartition(num_partitions, "signature", "lane")
        for df in (smaller_df, larger_df)
    )
    return (
        smaller_df.join(larger_df, ["signature", "lane"])
        .filter(F.struct("smaller_size", "smaller") < F.struct("larger_size", "larger"))
        .filter(
            F.col("smaller_size") >= _ceil_fraction(F.col("larger_size"), min_jaccard)
        )
        .withColumn("shared", prevent_inlining(intersection))
        .filter(
            (overlap >= min_overlap)
            & (overlap >= _ceil_fraction(union_size, min_jaccard))
        )
        .filter(F.col("signature") == F.coalesce(*first_signatures))
        .select("smaller", "larger", "smaller_set", "larger_set")
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return `count * fraction`, rounded up."""
    return F.ceil(count * fraction.numerator / fraction.denominator)


def _build_signatures(
    condition: Column, overlap_ratio: Fraction, min_overlap: int, length: int, tier: int
) -> Column:
    """Build prefix signatures for a set that must share `overlap_ratio` of its elements to match."""
    size = F.size("elements")
    required_overlap = F.greatest(
        F.lit(min_overlap), _ceil_fraction(size, overlap_ratio)
    ).cast("int")
    prefix = F.slice("elements", 1, size - required_overlap + length)
    return F.when(condition, _hash_combinations(prefix, length, F.lit(tier))).otherwise(
        F.array()
    )


def _hash_combinations(items: Column, length: int, seed: Column) -> Column:
    """Hash each combination of `length` items, preserving order. Collisions only add candidates."""
    if length == 1:
        return F.transform(items, lambda item: F.xxhash64(seed, item))

    def hash_combinations_from(item: Column, index: Column) -> Column:
        remaining_items = F.slice(items, index + 2, F.size(items))
        return _hash_combinations(remaining_items, length - 1, F.xxhash64(seed, item))

    return F.flatten(F.transform(items, hash_combinations_from))
