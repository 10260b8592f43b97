"""Reports on overloads that fixed-window rate limiting fails to stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import device_id
from ratebreaker.functions.time import MICROS, floor_to, period_begin
from ratebreaker.operators.counts import count_by_device
from ratebreaker.operators.messages import with_item_count, with_token
from ratebreaker.operators.ordered import with_preceding_max
from ratebreaker.session import get_shuffle_partitions
from ratebreaker.storage.scratch import materialize


def boundary_bursts(messages: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute each device's peak sliding-window message count, exact to the microsecond.

    `escaped` is true if that peak exceeds the threshold but no fixed-window count does.

    A sliding window starts with a fixed window's count. As it advances, that window's messages
    leave and the next window's messages enter, in offset order. The peak is therefore the maximum
    prefix sum, which can be computed in parallel over slices of the offset range.
    """
    window_micros = limits.window_seconds * MICROS
    timestamp_counts = messages.groupBy(
        "device_token", F.unix_micros("fetched_at").alias("micros")
    ).count()
    window_begin = floor_to(F.col("micros"), window_micros)
    message_count = F.col("count")
    is_entering = F.col("enters")
    deltas = timestamp_counts.select(
        "device_token",
        "count",
        (F.col("micros") - window_begin).alias("offset"),
        F.posexplode(F.array(window_begin, window_begin - window_micros)).alias(
            "enters", "window"
        ),
    ).withColumns(
        {
            "own": message_count * (1 - is_entering),
            "change": message_count * (2 * is_entering - 1),
        }
    )

    slice_keys = ["device_token", "window", "slice"]
    slice_micros = max(
        1, window_micros // get_shuffle_partitions(messages.sparkSession)
    )
    sliced = deltas.withColumn("slice", floor_to(F.col("offset"), slice_micros))
    slice_spec = Window.partitionBy(*slice_keys).orderBy("offset")
    prefix_sum = F.sum("change").over(
        slice_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    sliced = sliced.withColumn("gain", F.coalesce(prefix_sum, F.lit(0)))
    candidate_start = F.when(
        F.col("own") > 0, F.struct("gain", (-F.col("offset")).alias("earliness"))
    )
    slice_stats = sliced.groupBy(*slice_keys).agg(
        F.sum("own").alias("own"),
        F.sum("change").alias("change"),
        F.max(candidate_start).alias("best"),
    )

    window_spec = Window.partitionBy("device_token", "window")
    preceding_delta = F.sum("change").over(window_spec.orderBy("slice")) - F.col(
        "change"
    )
    slice_peaks = slice_stats.repartition("device_token").select(
        "device_token",
        F.sum("own").over(window_spec).alias("fixed"),
        (F.sum("own").over(window_spec) + preceding_delta + F.col("best.gain")).alias(
            "rolling"
        ),
        (F.col("best.earliness") - F.col("window")).alias("earliness"),
    )
    peak = F.max(F.struct("rolling", "earliness"))
    device_peaks = slice_peaks.groupBy("device_token").agg(
        peak["rolling"].alias("peak_rolling"),
        F.unix_seconds(F.timestamp_micros(-peak["earliness"])).alias("peak_begin"),
        F.max("fixed").alias("peak_fixed"),
    )
    limit = limits.device_threshold
    is_undetected = (F.col("peak_rolling") > limit) & (F.col("peak_fixed") <= limit)
    return device_peaks.withColumn("escaped", is_undetected)


def item_volume_trips(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS, item_threshold: int = 50
) -> DataFrame:
    """Find device windows over `item_threshold` and flag those the message count missed."""
    item_count = F.coalesce("data_count", F.lit(0)).cast("bigint")
    volumes = count_by_device(
        with_item_count(messages),
        limits.window_seconds,
        F.sum(item_count).alias("data_items"),
        F.max(item_count).alias("largest_message"),
    )
    return volumes.filter(F.col("data_items") > item_threshold).select(
        "device_token",
        "window_begin",
        "data_items",
        "largest_message",
        "accumulate",
        (F.col("accumulate") <= limits.device_threshold).alias("missed_by_count"),
    )


def early_expiry_gaps(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find intervals when a tripped device is served because its state row expired mid-window.

    Writes are bucketed into slots one TTL long. A row cannot expire in the slot it was written
    in, so only each slot's last write needs checking.
    """
    fetched_seconds = F.unix_seconds("fetched_at")
    slots = messages.groupBy(
        "device_token",
        period_begin("fetched_at", limits.window_seconds).alias("window_begin"),
        period_begin("fetched_at", limits.ttl_seconds).alias("slot"),
    ).agg(
        F.count("*").alias("sent"),
        F.min(fetched_seconds).alias("first"),
        F.max(fetched_seconds).alias("last"),
    )
    window_spec = Window.partitionBy("device_token", "window_begin").orderBy("slot")
    window_end = F.col("window_begin") + limits.window_seconds
    gaps = slots.select(
        "device_token",
        "window_begin",
        (F.col("last") + limits.ttl_seconds).alias("gap_begin"),
        F.coalesce(F.lead("first").over(window_spec), window_end).alias("gap_end"),
        F.sum("sent").over(window_spec).alias("accumulate"),
    )
    is_tripped = F.col("accumulate") > limits.device_threshold
    return gaps.filter(is_tripped & (F.col("gap_begin") < F.col("gap_end")))


def tokenless_attribution(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Attribute tokenless messages to devices by forward-filling each sender's last token.

    For each attributed device and window, report the message counts without a token (`tokenless`)
    and with its token (`accumulate`), and whether adding the former pushes it over the threshold.
    Messages whose sender has not yet sent a token are grouped together and flagged `no_owner`.
    """
    token = F.col("device_token")
    window_begin = period_begin("fetched_at", limits.window_seconds)
    timestamp_counts = (
        with_token(records)
        .groupBy("sender_key", "fetched_at", "device_token")
        .agg(F.count("*").alias("messages"), F.max("record_id").alias("record_id"))
    )
    # Use one block per sender and window to spread a skewed sender across many tasks.
    timestamp_counts = materialize(timestamp_counts, "instants").withColumn(
        "block", window_begin
    )
    timestamped_token = F.when(
        token.isNotNull(), F.struct("fetched_at", "record_id", "device_token")
    )
    attributed = with_preceding_max(
        timestamp_counts,
        ["sender_key"],
        ["fetched_at", token.isNull()],
        timestamped_token,
        "named",
    )

    owner = F.coalesce(token, "named.device_token").alias("owner")
    limit = limits.device_threshold
    counts = attributed.groupBy(owner, F.col("block").alias("window_begin")).agg(
        F.sum(F.when(token.isNull(), F.col("messages"))).alias("tokenless"),
        F.sum(F.when(token.isNull(), 0).otherwise(F.col("messages"))).alias(
            "accumulate"
        ),
    )
    no_owner = F.col("owner").isNull()
    count_with_token = F.col("accumulate")
    return counts.filter("tokenless > 0").select(
        device_id("owner").alias("id"),
        no_owner.alias("no_owner"),
        "window_begin",
        "tokenless",
        "accumulate",
        (
            ~no_owner
            & (count_with_token <= limit)
            & (count_with_token + F.col("tokenless") > limit)
        ).alias("hidden_trip"),
    )
