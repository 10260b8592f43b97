"""Exact order statistics computed from histograms.

Each group is aggregated to one row per distinct value before sorting. The histograms used here
are small: non-negative integers that sum to n have at most sqrt(2n) + 1 distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Build a histogram per group, with cumulative (`last_rank`) and total (`observations`) counts."""
    occurrences = F.count("*") if weight is None else F.sum(weight)
    histogram = df.groupBy(*keys, value_col).agg(occurrences.alias("occurrences"))
    group_window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "last_rank": F.sum("occurrences").over(group_window.orderBy(value_col)),
            "observations": F.sum("occurrences").over(group_window),
        }
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `rank_distinct_values` output to the value at rank ceil(probability * n).

    Ranks are compared using integer arithmetic.
    """
    reaches_rank = (
        F.col("last_rank") * probability.denominator
        >= F.col("observations") * probability.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate `rank_distinct_values` output to the middle value or the mean of the middle two."""
    upper_median = F.min(
        F.when(F.col("last_rank") * 2 > F.col("observations"), F.col(value_col))
    )
    return (quantile(value_col, Fraction(1, 2)) + upper_median) / 2
