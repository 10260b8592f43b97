"""Build breaker records (threshold flag, id and expiry) from message counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import breaker_id, no_token
from ratebreaker.functions.time import period_begin
from ratebreaker.operators.counts import Scope, count_by_breaker, with_window
from ratebreaker.operators.messages import with_token

# Time buckets span 2**15 microseconds, roughly the square root of the microseconds in a window.
_INSTANT_BITS = 15


def get_threshold(limits: Limits, is_global: Column) -> Column:
    """Return the global or per-device threshold, depending on `is_global`."""
    return F.when(is_global, limits.db_threshold).otherwise(limits.device_threshold)


def is_over_threshold(limit: Column | int) -> Column:
    """Flag counts that exceed `limit`. A count equal to the limit does not trip the breaker."""
    return (F.col("accumulate") > limit).alias("is_over_threshold")


def build_breaker_records(
    counts: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build breaker records by applying thresholds to the output of `count_by_breaker`.

    Rows that do not exceed the threshold are kept because they reset the flag.
    """
    return counts.select(
        breaker_id(),
        no_token(),
        "window_begin",
        "window_end",
        "accumulate",
        is_over_threshold(get_threshold(limits, F.col("is_global"))),
        F.col("last_seen").alias("create_timestamp"),
        (F.col("last_seen") + limits.ttl_seconds).alias("expired_at"),
    )


def build_breaker_history(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    scope: Scope = Scope.BOTH,
    time_col: str = "fetched_at",
) -> DataFrame:
    """Build one breaker record per id and window. On a stream, these hold running counts."""
    windowed = with_window(messages, limits.window_seconds, time_col)
    return build_breaker_records(count_by_breaker(windowed, scope, time_col), limits)


def tripped_devices(messages: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the device windows that exceed the threshold, with their excess message counts."""
    tripped = build_breaker_history(messages, limits, Scope.DEVICE).filter(
        "is_over_threshold"
    )
    excess = (F.col("accumulate") - limits.device_threshold).alias("excess")
    return tripped.select(
        "id", "no_token", "window_begin", "window_end", "accumulate", excess
    )


def get_latest_global_record(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the global breaker record for the latest window, or no rows if the input is empty.

    The window start is computed from the timestamp column alone and pushed down to the scan, so
    only payloads in that window are decoded.
    """
    window_begin = period_begin(F.max("fetched_at"), limits.window_seconds)
    cutoff = records.agg(F.timestamp_seconds(window_begin)).scalar()
    latest_messages = with_token(records.filter(F.col("fetched_at") >= cutoff))
    return build_breaker_history(latest_messages, limits, Scope.GLOBAL).drop("no_token")


def trip_moments(
    arrivals: DataFrame, keys: Sequence[str], limit: Column | int
) -> DataFrame:
    """Return each group's keys and the `fetched_at` when its running count first exceeds `limit`.

    `arrivals` must have `fetched_at` and a positive `accumulate`, the row's message count. Rows
    with a null timestamp are counted first; if they alone exceed the limit, the group is omitted.

    To avoid sorting whole groups, counts per 33 ms bucket locate the bucket where the limit is
    crossed, then counts per timestamp locate the exact time within it. A task therefore receives
    at most a few thousand rows per group, regardless of the limit.
    """

    def find_crossing(
        counts: DataFrame, order_col: str, initial_count: Column
    ) -> DataFrame:
        running_count = initial_count + F.sum("_count").over(
            Window.partitionBy(*keys).orderBy(order_col)
        )
        cumulative = counts.withColumn("_before", running_count - F.col("_count"))
        return cumulative.filter(
            (F.col("_before") <= limit) & (F.expr("_before + _count") > limit)
        )

    count = F.sum("accumulate").alias("_count")
    bucketed = arrivals.withColumn(
        "_bucket", F.shiftright(F.unix_micros("fetched_at"), _INSTANT_BITS)
    )
    trip_buckets = find_crossing(
        bucketed.groupBy(*keys, "_bucket").agg(count), "_bucket", F.lit(0)
    )
    timestamp_counts = bucketed.groupBy(*keys, "_bucket", "fetched_at").agg(count)
    candidates = timestamp_counts.join(trip_buckets.drop("_count"), [*keys, "_bucket"])
    return find_crossing(candidates, "fetched_at", F.col("_before")).select(
        *keys, "fetched_at"
    )
