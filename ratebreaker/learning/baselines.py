"""Statistical baselines that can replace fixed thresholds."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.arrays import states_before
from ratebreaker.functions.time import DAY, floor_to
from ratebreaker.operators.counts import count_by_device, build_load_series


def adaptive_global_breaker(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    alpha: float = 0.25,
    factor: float = 2.0,
    min_count: int = 10,
) -> DataFrame:
    """Flag windows whose count exceeds both `min_count` and `factor` times their baseline.

    The baseline is an exponentially weighted moving average (EWMA) of the preceding windows, with
    smoothing factor `alpha`. The series is processed in parallel chunks. Each warms up on the
    previous chunk, which is long enough that the weight of any older data underflows a double.
    """
    warmup_windows = math.ceil(
        math.log(sys.float_info.min / 2**52) / math.log(1 - alpha)
    )
    chunk_seconds = warmup_windows * limits.window_seconds
    chunk_start = floor_to(F.col("window_begin"), chunk_seconds)
    series_df = build_load_series(messages, limits.window_seconds)
    chunked_df = series_df.withColumn(
        "stretch", F.explode(F.array(chunk_start, chunk_start + chunk_seconds))
    )

    windows = F.sort_array(F.collect_list(F.struct("window_begin", "accumulate")))
    baselines = states_before(
        windows,
        windows[0]["accumulate"].cast("double"),
        lambda baseline, window: (1 - alpha) * baseline + alpha * window["accumulate"],
    )
    ewma_df = chunked_df.groupBy("stretch").agg(
        windows.alias("window"), baselines.alias("baseline")
    )
    exploded_df = ewma_df.select(
        "stretch", F.inline(F.arrays_zip("window", "baseline"))
    )
    count = F.col("window.accumulate")
    is_surge = (count > min_count) & (count > factor * F.col("baseline"))
    return exploded_df.filter(F.col("window.window_begin") >= F.col("stretch")).select(
        "window.*", "baseline", is_surge.alias("is_surge")
    )


def seasonal_load_anomalies(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS, mad_threshold: float = 3.0
) -> DataFrame:
    """Classify each window as 'flood', 'drop' or 'normal' for its UTC time of day.

    The baseline is the median over all days, and the spread is the median absolute deviation (MAD).
    """
    time_of_day_window = Window.partitionBy("time_of_day")
    deviation = F.col("accumulate") - F.col("usual_count")
    tolerance = mad_threshold * F.greatest("spread", F.lit(1))
    verdict = F.when(deviation > tolerance, "flood").when(
        deviation < -tolerance, "drop"
    )
    return (
        build_load_series(messages, limits.window_seconds)
        .withColumn("time_of_day", F.pmod("window_begin", F.lit(DAY)))
        .withColumn("usual_count", F.median("accumulate").over(time_of_day_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(time_of_day_window))
        .withColumn("verdict", verdict.otherwise("normal"))
        .drop("time_of_day")
    )


def clipped_device_baselines(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS, num_stddevs: int = 3
) -> DataFrame:
    """Compute each device's mean count per active window, after sigma clipping to convergence.

    Clipping only removes the highest values, so what remains is always a prefix of the device's
    histogram. Prefix sums are computed once, and a single descending pass over the histogram then
    performs all clipping iterations.
    """
    histogram = count_by_device(messages, limits.window_seconds).groupBy(
        "device_token", "accumulate"
    )
    value = F.col("accumulate")
    frequency = F.col("count")
    prefix_window = Window.partitionBy("device_token").orderBy(value)
    prefix_count = F.sum(frequency).over(prefix_window)
    prefix_sum = F.sum(value * frequency).over(prefix_window)
    prefix_sum_sq = F.sum(_widen_count(value) * value * frequency).over(prefix_window)
    prefix = F.struct(
        value.alias("top"),
        prefix_count.alias("kept"),
        prefix_sum.alias("total"),
        (prefix_sum_sq * prefix_count - _widen_count(prefix_sum) * prefix_sum).alias(
            "scatter"
        ),
    )
    prefixes_df = (
        histogram.count()
        .select("device_token", prefix.alias("prefix"))
        .groupBy("device_token")
        .agg(F.sort_array(F.collect_list("prefix"), asc=False).alias("prefixes"))
    )

    def is_outlier(count: Column, stats: Column) -> Column:
        # count > mean + num_stddevs * stddev, rearranged to use exact integer arithmetic.
        distance = _widen_count(count) * stats["kept"] - stats["total"]
        return (distance > 0) & (
            distance * distance > stats["scatter"] * num_stddevs**2
        )

    def clip(acc: Column, prefix: Column) -> Column:
        current_stats = acc["judge"]
        has_converged = ~is_outlier(current_stats["top"], current_stats)
        next_acc = F.struct(prefix.alias("judge"), (acc["rounds"] + 1).alias("rounds"))
        return F.when(
            has_converged | is_outlier(prefix["top"], current_stats), acc
        ).otherwise(next_acc)

    unclipped_stats = F.col("prefixes")[0]
    initial_acc = F.struct(
        unclipped_stats.alias("judge"), F.lit(0).cast("bigint").alias("rounds")
    )
    clipped_stats = F.col("walk.judge")
    return prefixes_df.withColumn(
        "walk", F.aggregate("prefixes", initial_acc, clip)
    ).select(
        "device_token",
        clipped_stats["kept"].alias("kept_windows"),
        (unclipped_stats["kept"] - clipped_stats["kept"]).alias("removed_windows"),
        "walk.rounds",
        (clipped_stats["total"] / clipped_stats["kept"]).alias("baseline_mean"),
        (F.sqrt(clipped_stats["scatter"]) / clipped_stats["kept"]).alias(
            "baseline_stddev"
        ),
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid overflow in multiplication."""
    return count.cast("decimal(19,0)")
