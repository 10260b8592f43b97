"""Exact traffic metrics: volume, device profiles, shard load and payload schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.payload import (
    prevent_inlining,
    is_plain_message,
    json_type,
    literal_map,
    payload_bytes,
)
from ratebreaker.functions.time import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    fetch_date,
    floor_to,
    lag_micros,
    period_begin,
)
from ratebreaker.operators.counts import count_by_device
from ratebreaker.operators.messages import with_item_count, with_token
from ratebreaker.operators.quantiles import median, rank_distinct_values
from ratebreaker.storage.scratch import materialize

DECLARED_FIELDS = {"device_token": "string", "data": "array"}


def explode_time_grains(epoch_seconds: Column, grains: Mapping[str, int]) -> Column:
    """Explode each row into one (`grain`, `period_begin`) row per grain, plus one for 'all'."""
    period_begins = {
        grain: floor_to(epoch_seconds, seconds) for grain, seconds in grains.items()
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), begin.cast("bigint").alias("period_begin")
        )
        for grain, begin in {**period_begins, "all": F.lit(0)}.items()
    ]
    return F.inline(F.array(*periods))


def traffic_rollup(records: DataFrame) -> DataFrame:
    """Count messages, distinct devices, data items and bytes by minute, hour, day and overall."""
    measures = {
        "messages": F.lit(1),
        "data_items": F.coalesce("data_count", F.lit(0)),
        "payload_bytes": payload_bytes(),
    }
    sums = {name: F.sum(name).alias(name) for name in measures}
    minute_totals = (
        with_item_count(with_token(records))
        .withColumns(measures)
        .groupBy("device_token", period_begin("fetched_at", MINUTE).alias("minute"))
        .agg(*sums.values())
    )
    grains = {"minute": MINUTE, "hour": HOUR, "day": DAY}
    device_totals = (
        minute_totals.repartition("device_token")
        .select("*", explode_time_grains(F.col("minute"), grains))
        .groupBy("grain", "period_begin", "device_token")
        .agg(*sums.values())
    )
    count_with_token = F.when(
        F.col("device_token").isNotNull(), F.col("messages")
    ).otherwise(0)
    return device_totals.groupBy("grain", "period_begin").agg(
        sums["messages"],
        F.sum(count_with_token).alias("with_token"),
        F.count("device_token").alias("devices"),
        sums["data_items"],
        sums["payload_bytes"],
    )


def device_profiles(messages: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Summarize each device's activity and trips, with the exact median gap between messages."""
    messages = materialize(
        messages.select("device_token", "sender_key", "fetched_at"), "messages"
    )
    fetched_seconds = F.unix_seconds("fetched_at")
    window_counts = count_by_device(
        messages,
        limits.window_seconds,
        F.min(fetched_seconds).alias("first"),
        F.max(fetched_seconds).alias("last"),
    )
    peak = F.max(F.struct("accumulate", (-F.col("window_begin")).alias("earliness")))
    device_stats = window_counts.groupBy("device_token").agg(
        F.sum("accumulate").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count("*").alias("active_windows"),
        F.count_if(F.col("accumulate") > limits.device_threshold).alias(
            "tripped_windows"
        ),
        peak["accumulate"].alias("peak_count"),
        (-peak["earliness"]).alias("peak_window"),
    )
    sender_counts = messages.groupBy("device_token").agg(
        F.count_distinct("sender_key").alias("senders")
    )
    profiles = device_stats.join(sender_counts, "device_token").join(
        _median_gaps(messages), "device_token", "left"
    )
    return profiles.select(
        *device_stats.columns[:2],
        "senders",
        *device_stats.columns[2:],
        "median_gap_sec",
    )


def _median_gaps(messages: DataFrame) -> DataFrame:
    """Compute each device's median inter-arrival time from gaps within, then between, minutes."""
    timestamp_counts = messages.groupBy(
        "device_token", F.unix_micros("fetched_at").alias("micros")
    ).count()
    minute_spec = Window.partitionBy("device_token", "minute").orderBy("micros")
    timestamp_counts = timestamp_counts.withColumn(
        "minute", floor_to(F.col("micros"), MINUTE * MICROS)
    )
    timestamp_counts = timestamp_counts.withColumns(
        {
            "before": F.lag("micros").over(minute_spec),
            "after": F.lead("micros").over(minute_spec),
        }
    )
    # Move each minute's first and last timestamps to a null partition to get cross-minute gaps.
    is_interior = F.col("before").isNotNull() & F.col("after").isNotNull()
    timestamp_counts = timestamp_counts.withColumn(
        "minute", F.when(is_interior, F.col("minute"))
    )
    gap = F.col("micros") - F.coalesce("before", F.lag("micros").over(minute_spec))
    gaps = timestamp_counts.withColumn("gap", gap).select(
        "device_token",
        F.stack(
            F.lit(2),
            "gap",
            F.lit(1).cast("bigint"),
            F.lit(0).cast("bigint"),
            F.col("count") - 1,
        ).alias("gap", "times"),
    )
    gaps = gaps.filter(F.col("gap").isNotNull() & (F.col("times") > 0))
    ranked = rank_distinct_values(gaps, ["device_token"], "gap", weight=F.col("times"))
    return ranked.groupBy("device_token").agg(
        (median("gap") / MICROS).alias("median_gap_sec")
    )


def shard_lag_and_skew(records: DataFrame) -> DataFrame:
    """Report the load share, top sender and consumer lag for each shard and hour."""
    hour_begin = period_begin("fetched_at", HOUR).alias("hour_begin")
    sender_stats = records.groupBy("shard", hour_begin, "sender_key").agg(
        F.count("*").alias("sent"),
        F.count("event_time").alias("dated"),
        F.sum(lag_micros().cast("double")).alias("lag_sum"),
        F.max(lag_micros()).alias("lag_max"),
    )
    top_sender = F.min(F.struct((-F.col("sent")).alias("lightness"), "sender_key"))
    shard_stats = sender_stats.groupBy("shard", "hour_begin").agg(
        F.sum("sent").alias("records"),
        top_sender["sender_key"].alias("top_sender"),
        F.max("sent").alias("top_sender_records"),
        (F.try_divide(F.sum("lag_sum"), F.sum("dated")) / MICROS).alias("mean_lag_sec"),
        (F.max("lag_max") / MICROS).alias("max_lag_sec"),
    )
    load_share = F.col("records") / F.sum("records").over(
        Window.partitionBy("hour_begin")
    )
    return shard_stats.select(
        *shard_stats.columns[:3],
        load_share.alias("load_share"),
        *shard_stats.columns[3:],
    )


def payload_schema_drift(records: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types observed in each day's payloads."""
    parsed = F.try_parse_json("payload").try_cast("map<string, variant>")
    field_types = F.when(
        is_plain_message(F.col("payload")), literal_map(DECLARED_FIELDS)
    ).otherwise(F.transform_values(parsed, lambda _name, value: json_type(value)))
    schemas = records.select(fetch_date(), prevent_inlining(field_types).alias("types"))
    fields = schemas.filter(F.col("types").isNotNull()).select(
        "fetch_date",
        F.posexplode_outer("types").alias("position", "field_name", "json_type"),
    )
    # Also count each object once, using its first field or, if it is empty, its null position.
    counts = fields.groupBy("fetch_date", "field_name", "json_type").agg(
        F.count("*").alias("records"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("objects"),
    )
    counts = materialize(counts, "field-counts")
    daily_totals = counts.groupBy("fetch_date").agg(
        F.sum("objects").alias("day_objects")
    )

    declared_type = F.try_element_at(literal_map(DECLARED_FIELDS), "field_name")
    first_date = F.min("fetch_date").over(Window.partitionBy("field_name", "json_type"))
    return (
        counts.filter(F.col("field_name").isNotNull())
        .join(daily_totals, "fetch_date")
        .select(
            "fetch_date",
            "field_name",
            "json_type",
            "records",
            (F.col("records") / F.col("day_objects")).alias("record_share"),
            declared_type.eqNullSafe(F.col("json_type")).alias("is_declared"),
            first_date.alias("first_date"),
        )
    )
