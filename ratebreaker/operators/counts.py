"""Message counts per time window, globally and per device.

All counts use partial aggregation before the shuffle, so a hot device or window sends only
one row per input task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.functions.time import period_begin
from ratebreaker.operators.prefix_sums import with_totals_before
from ratebreaker.storage.scratch import materialize

_WINDOWS_PER_CHUNK = 4096


class Scope(Enum):
    """The breakers to compute counts for."""

    GLOBAL = "global"
    DEVICE = "device"
    BOTH = "both"


def with_window(
    messages: DataFrame,
    window_seconds: int,
    time: str = "fetched_at",
    slide_seconds: int | None = None,
) -> DataFrame:
    """Add an epoch-aligned, half-open `window` column. Rows with a null timestamp are dropped.

    Setting `slide_seconds` creates sliding windows, with one row per message and window.
    """
    slide_duration = f"{slide_seconds or window_seconds} seconds"
    return messages.withColumn(
        "window", F.window(time, f"{window_seconds} seconds", slide_duration)
    )


def window_bounds() -> list[Column]:
    """Return the bounds of `window` as `window_begin` and `window_end` in epoch seconds."""
    return [
        F.unix_seconds("window.start").alias("window_begin"),
        F.unix_seconds("window.end").alias("window_end"),
    ]


def count_by_breaker(
    windowed_df: DataFrame,
    scope: Scope = Scope.BOTH,
    time: str = "fetched_at",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count messages per `window` for the global breaker, the device breakers, or both.

    Messages with a null token are excluded from the global count and form their own group in the
    device counts. Both scopes come from a single aggregation, so a stream is read once and the
    counts are always consistent.

    Returns `is_global`, `device_token`, `window_begin`, `window_end`, `accumulate` and
    `last_seen`, the time of the group's latest message in epoch seconds. Columns in `by` are
    additional grouping keys and are included in the output.
    """
    flagged_df = windowed_df.withColumn("has_token", F.col("device_token").isNotNull())
    global_keys = ["window", *by]
    device_keys = [*global_keys, "device_token"]
    token = F.col("device_token")
    if scope is Scope.GLOBAL:
        grouped = flagged_df.groupBy(*global_keys)
        is_global = F.lit(True)
        token = F.lit(None)
    elif scope is Scope.DEVICE:
        grouped = flagged_df.groupBy(*device_keys)
        is_global = F.lit(False)
    else:
        grouped = flagged_df.groupingSets([global_keys, device_keys], *device_keys)
        is_global = F.grouping("device_token") == 1
    counts = grouped.agg(
        is_global.alias("is_global"),
        F.when(is_global, F.count_if("has_token"))
        .otherwise(F.count("*"))
        .alias("accumulate"),
        F.max(F.unix_seconds(time)).alias("last_seen"),
    )
    return counts.select(
        "is_global",
        token.cast("string").alias("device_token"),
        *window_bounds(),
        "accumulate",
        "last_seen",
        *by,
    )


def count_by_device(
    messages: DataFrame, window_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Return the count (`accumulate`) and any `agg_exprs` per `device_token` and `window_begin`."""
    window_begin = period_begin("fetched_at", window_seconds).alias("window_begin")
    return messages.groupBy("device_token", window_begin).agg(
        F.count("*").alias("accumulate"), *agg_exprs
    )


def collect_window_tokens(windowed_df: DataFrame) -> DataFrame:
    """Collect a sorted `device_token_list` per window, with one element per message with a token.

    Each window must fit in a single row, so use this for inspection only. The breakers use counts,
    and `collect_window_token_chunks` handles windows of any size. Duplicate tokens are counted
    before the shuffle and expanded only in the final row.
    """
    device_counts = windowed_df.groupBy("window", "device_token").agg(
        F.count("*").alias("messages")
    )
    entry = F.when(
        F.col("device_token").isNotNull(), F.struct("device_token", "messages")
    )
    token_lists = device_counts.groupBy("window").agg(
        _build_token_list(entry),
        F.coalesce(F.sum(entry["messages"]), F.lit(0)).alias("accumulate"),
    )
    return token_lists.select(*window_bounds(), "device_token_list", "accumulate")


def collect_window_token_chunks(
    windowed_df: DataFrame, chunk_size: int = 10_000
) -> DataFrame:
    """Return the lists of `collect_window_tokens` in chunks of up to `chunk_size` tokens.

    Each row has a zero-based `chunk` index. Large windows are distributed across tasks, and
    windows with no tokens produce no rows.
    """
    grouped = windowed_df.filter("device_token IS NOT NULL").groupBy(
        *window_bounds(), "device_token"
    )
    device_counts = materialize(grouped.count(), "device-counts")
    device_offsets = with_totals_before(
        device_counts,
        ["device_token"],
        {"first": F.col("count")},
        within=["window_begin"],
    )
    start = F.col("first")
    end = F.expr("first + count")
    chunk_start = F.col("chunk") * chunk_size
    chunk_ids = F.sequence(F.floor(start / chunk_size), F.floor((end - 1) / chunk_size))
    message_count = (
        F.least(end, chunk_start + chunk_size) - F.greatest(start, chunk_start)
    ).alias("messages")
    chunked_df = device_offsets.withColumn("chunk", F.explode(chunk_ids))
    tokens = _build_token_list(F.struct("device_token", message_count))
    return chunked_df.groupBy("window_begin", "window_end", "chunk").agg(tokens)


def _build_token_list(entry: Column) -> Column:
    repeated_tokens = F.transform(
        F.sort_array(F.collect_list(entry)),
        lambda device: F.array_repeat(
            device["device_token"], device["messages"].cast("int")
        ),
    )
    return F.flatten(repeated_tokens).alias("device_token_list")


def build_load_series(messages: DataFrame, window_seconds: int) -> DataFrame:
    """Build a time series of message counts (`window_begin`, `accumulate`), filling gaps with 0.

    Returns one row per window from the first message to the last, regardless of message volume.
    """
    window_begin = period_begin("fetched_at", window_seconds).alias("window_begin")
    totals = messages.groupBy(window_begin).agg(F.count("*").alias("accumulate"))
    totals = materialize(totals, "window-totals")

    # Generate windows in chunks to keep array sizes bounded for long series.
    chunk_seconds = window_seconds * _WINDOWS_PER_CHUNK
    time_range = totals.agg(
        F.min("window_begin").alias("first"), F.max("window_begin").alias("last")
    )
    chunks = time_range.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(chunk_seconds)))
    )
    window_starts = F.sequence(
        "first",
        F.least(F.col("first") + chunk_seconds - 1, "last"),
        F.lit(window_seconds),
    )
    zero_counts = chunks.select(
        F.explode(window_starts).alias("window_begin"), F.lit(0).alias("accumulate")
    )
    return (
        totals.unionByName(zero_counts)
        .groupBy("window_begin")
        .agg(F.sum("accumulate").alias("accumulate"))
    )
