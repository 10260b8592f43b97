"""Approximate metrics from sketches that use far less space than per-device counters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.analytics.traffic import explode_time_grains
from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import (
    DAY,
    HOUR,
    MICROS,
    fetch_date,
    lag_micros,
    period_begin,
)
from ratebreaker.operators.screening import bloom_semi_join

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}

_DEVICE_WINDOW = ("device_token", "window_begin")
_SKETCH_LOAD_FACTOR = 0.4


def hourly_device_sketches(messages: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build hourly HyperLogLog sketches of devices. At 14 bits, each is 8 kB with ~0.8% error."""
    # Tokens are hashed first because the sketch would skip the empty string, a valid token.
    return messages.groupBy(period_begin("fetched_at", HOUR).alias("hour_begin")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg(F.xxhash64("device_token"), precision_bits).alias("sketch"),
    )


def active_devices(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per hour, per day and overall by merging the hourly sketches."""
    periods = explode_time_grains(F.col("hour_begin"), {"hour": HOUR, "day": DAY})
    return (
        hourly_sketches.select("*", periods)
        .groupBy("grain", "period_begin")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_devices"),
        )
    )


def heavy_devices(messages: DataFrame, share: float = 0.002) -> DataFrame:
    """Find each day's heavy-hitter devices using a fixed-size frequent-items sketch.

    Every device with more than `share` of the day's messages is reported, and none with less than
    `share / 2`. The error in each count is at most `share / 4` times the day's total.
    """
    # The sketch's error bound is 3.5 / capacity, and its load factor is 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / (share / 4))
    top_k = F.call_function(
        "approx_top_k",
        F.col("device_token"),
        F.lit(math.ceil(2 / share)),
        F.lit(max_items_tracked),
    )
    daily_top_k = messages.groupBy(fetch_date()).agg(
        top_k.alias("top"), F.count("*").alias("day_total")
    )
    estimates = daily_top_k.select(
        "fetch_date",
        F.inline("top").alias("device_token", "approx_messages"),
        "day_total",
    )
    return estimates.filter(
        F.col("approx_messages") >= 0.75 * share * F.col("day_total")
    )


def shared_counter_trips(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    num_counters: int | None = None,
) -> DataFrame:
    """Find device trips by hashing all device windows into `num_counters` shared counters.

    A counter is an upper bound on the count of each device window hashed to it, so only counters
    over the threshold can contain trips. A second pass counts just those messages by device and
    window to remove false positives. Raw messages are never materialized or shuffled.

    If `num_counters` is omitted, an initial pass estimates the number of device windows. The table
    is then sized so that one message per device window would fill counters to 40% of the threshold.
    """
    limit = limits.device_threshold
    window_begin = period_begin("fetched_at", limits.window_seconds).alias(
        "window_begin"
    )
    windowed = messages.select("device_token", window_begin)
    key_hash = F.xxhash64(*_DEVICE_WINDOW)
    if num_counters is None:
        distinct_count = windowed.agg(F.approx_count_distinct(key_hash)).first()[0]
        num_counters = 1 + int(distinct_count / max(1, _SKETCH_LOAD_FACTOR * limit))
    hashed = windowed.withColumn("counter", F.pmod(key_hash, num_counters))
    counters_over_limit = (
        hashed.groupBy("counter").count().filter(F.col("count") > limit)
    )
    candidates = bloom_semi_join(hashed, counters_over_limit, ["counter"]).groupBy(
        *_DEVICE_WINDOW
    )
    return candidates.agg(F.count("*").alias("approx_count")).filter(
        F.col("approx_count") > limit
    )


def lag_quantiles(records: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate delivery lag quantiles per shard and day, with rank error at most 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        lag_micros() / MICROS, list(LAG_QUANTILES.values()), accuracy
    )
    estimates = [
        quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)
    ]
    timestamped_records = records.filter(F.col("event_time").isNotNull())
    return timestamped_records.groupBy("shard", fetch_date()).agg(
        F.count("*").alias("records"), *estimates
    )
