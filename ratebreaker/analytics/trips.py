"""Reports on circuit breaker trips and their root causes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import breaker_id
from ratebreaker.functions.time import period_begin
from ratebreaker.operators.breaker import (
    build_breaker_history,
    is_over_threshold,
    get_threshold,
)
from ratebreaker.operators.counts import count_by_device
from ratebreaker.operators.lookup import lookup
from ratebreaker.operators.ordered import (
    estimate_range_bounds,
    top_n_per_key,
    collapse_runs,
    with_blocks,
)
from ratebreaker.operators.quantiles import rank_distinct_values
from ratebreaker.operators.screening import bloom_semi_join
from ratebreaker.operators.state import get_latest_records
from ratebreaker.storage.scratch import materialize

_GREATEST_LOT = 2**63 - 1


def trip_episodes(messages: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Merge each breaker's consecutive tripped windows into episodes (gaps and islands)."""
    tripped = build_breaker_history(messages, limits).filter("is_over_threshold")
    # Each breaker has at most one row per window here, regardless of message volume.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy("window_begin"))
        .cast("bigint")
    )
    episode_key = F.col("window_begin") - row_number * limits.window_seconds
    episodes = tripped.withColumn("episode", episode_key).groupBy("id", "episode")
    return episodes.agg(
        F.min("window_begin").alias("episode_begin"),
        F.max("window_end").alias("episode_end"),
        F.count("*").alias("tripped_windows"),
        F.sum("accumulate").alias("messages"),
        F.max("accumulate").alias("peak_count"),
    ).drop("episode")


def overload_top_devices(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS, top_n: int = 5
) -> DataFrame:
    """Return the top devices and their load share in each window that trips the global breaker."""
    counts = count_by_device(messages, limits.window_seconds)
    totals = counts.groupBy("window_begin").agg(F.sum("accumulate").alias("total"))
    top_devices = top_n_per_key(
        counts, ["window_begin"], [F.desc("accumulate"), "device_token"], top_n
    )
    return top_devices.join(
        totals.filter(F.col("total") > limits.db_threshold), "window_begin"
    ).select(
        "window_begin",
        "place",
        "device_token",
        "accumulate",
        (F.col("accumulate") / F.col("total")).alias("load_share"),
        is_over_threshold(limits.device_threshold),
    )


def fair_share_limits(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    keep_fraction: Fraction = Fraction(3, 4),
) -> DataFrame:
    """Compute the per-device cap that retains `keep_fraction` of each overloaded window's load.

    The admitted load is piecewise linear in the cap, with breakpoints only at the per-device
    counts, so the cap can be solved exactly from a histogram of those counts.
    """
    counts = count_by_device(messages, limits.window_seconds)
    message_count = F.col("accumulate")
    device_count = F.col("occurrences")
    window_spec = Window.partitionBy("window_begin")
    histogram = rank_distinct_values(
        counts, ["window_begin"], "accumulate"
    ).withColumns(
        {
            "total": F.sum(message_count * device_count).over(window_spec),
            "load_below": F.sum(message_count * device_count).over(
                window_spec.orderBy(message_count)
            )
            - message_count * device_count,
            "at_or_above": F.col("observations") - F.col("last_rank") + device_count,
        }
    )
    total = F.col("total")
    load_below = F.col("load_below")
    devices_at_or_above = F.col("at_or_above")
    is_capped = (
        load_below + message_count * devices_at_or_above
    ) * keep_fraction.denominator > total * keep_fraction.numerator
    cap = (total * float(keep_fraction) - load_below) / devices_at_or_above
    return (
        histogram.filter(is_capped & (total > limits.db_threshold))
        .groupBy("window_begin")
        .agg(
            F.max(total).alias("accumulate"),
            F.max("observations").alias("devices"),
            F.min_by(cap, message_count).alias("fair_cap"),
            F.sum(device_count).alias("capped_devices"),
        )
    )


def backlog_false_trips(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare trips by processing time (`fetched_at`) with trips by event time.

    `verdict` is 'real' if the breaker trips under both, 'false_trip' if catching up on a backlog
    only looked like a burst, and 'hidden' if a consumer stall spread out a real burst.
    """
    timestamps = F.array("fetched_at", F.coalesce("event_time", "fetched_at"))
    exploded = messages.select(
        "device_token", F.posexplode(timestamps).alias("clock", "time")
    )
    exploded = exploded.withColumn(
        "window_begin", period_begin("time", limits.window_seconds)
    )
    group_keys = ["window_begin", "device_token"]
    counts = exploded.groupingSets([group_keys[:1], group_keys], *group_keys).agg(
        (F.grouping("device_token") == 1).alias("is_global"),
        F.count_if(F.col("clock") == 0).alias("fetched_count"),
        F.count_if(F.col("clock") == 1).alias("event_count"),
    )
    limit = get_threshold(limits, F.col("is_global"))
    is_fetch_trip = F.col("fetched_count") > limit
    is_event_trip = F.col("event_count") > limit
    verdict = (
        F.when(~is_fetch_trip, "hidden")
        .when(is_event_trip, "real")
        .otherwise("false_trip")
    )
    return counts.filter(is_fetch_trip | is_event_trip).select(
        breaker_id(),
        "window_begin",
        "fetched_count",
        "event_count",
        verdict.alias("verdict"),
    )


def retry_loops(records: DataFrame, min_records: int = 5) -> DataFrame:
    """Find runs in which a sender repeatedly sent the same payload under new record ids.

    Stream redeliveries share a record id and are deduplicated first.
    """
    # Payloads are only compared for equality, so shuffle their SHA-256 digests instead.
    digests = records.select(
        "record_id",
        "sender_key",
        F.unix_micros("fetched_at").alias("micros"),
        F.unhex(F.sha2("payload", 256)).alias("digest"),
    )
    first_deliveries = get_latest_records(digests, ["record_id"], [-F.col("micros")])
    fetched_seconds = F.unix_seconds(F.timestamp_micros("micros"))
    timestamped_records = first_deliveries.withColumns(
        {"first_fetched": fetched_seconds, "last_fetched": fetched_seconds}
    )
    retry_runs = collapse_runs(
        with_blocks(
            timestamped_records,
            "record_id",
            estimate_range_bounds(records, "record_id"),
        ),
        keys=["sender_key"],
        order="record_id",
        value="digest",
        measures={"first_fetched": F.min, "last_fetched": F.max},
        min_length=min_records,
    )
    return retry_runs.select(
        "sender_key",
        F.col("run_first").alias("first_record_id"),
        F.col("run_last").alias("last_record_id"),
        F.col("run_length").alias("records"),
        "first_fetched",
        "last_fetched",
    )


def trip_evidence(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    sample_size: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of up to `sample_size` raw records for each device trip.

    Records are sampled by a hash of their id, so the result is deterministic regardless of row
    order. Sampling uses only the key columns, and only the sampled payloads are shuffled.
    """
    group_keys = ["device_token", "window_begin"]
    window_begin = period_begin("fetched_at", limits.window_seconds)
    record_hash = F.col("lot")
    messages = messages.withColumn("window_begin", window_begin)
    record_keys = materialize(messages.select(*group_keys, "record_id"), "keys")
    hashed = record_keys.withColumn(
        "lot", F.xxhash64(F.lit(seed), "window_begin", "record_id")
    )
    # The minimum hashes of `sample_size` disjoint buckets belong to that many distinct records, so
    # no hash above the largest of them can be sampled. This prunes most rows before the sort.
    bucket_conditions = [
        F.pmod(record_hash, sample_size) == bucket for bucket in range(sample_size)
    ]
    min_hashes = [
        F.min(F.when(in_bucket, record_hash).otherwise(_GREATEST_LOT))
        for in_bucket in bucket_conditions
    ]
    cutoff = F.array_max(F.array(*min_hashes)).alias("cutoff")
    counts = hashed.groupBy(*group_keys).agg(F.count("*").alias("accumulate"), cutoff)
    trips = materialize(
        counts.filter(F.col("accumulate") > limits.device_threshold), "trips"
    )
    candidates = lookup(
        bloom_semi_join(hashed, trips, group_keys), trips, group_keys, size="accumulate"
    )
    sampled = top_n_per_key(
        candidates.filter(record_hash <= F.col("cutoff")).distinct(),
        group_keys,
        ["lot"],
        sample_size,
    )
    sampled = materialize(sampled, "drawn")

    deliveries_by_record = bloom_semi_join(
        messages, sampled, record_keys.columns
    ).groupBy(*record_keys.columns)
    payloads = deliveries_by_record.agg(
        F.min_by("payload", "fetched_at").alias("payload")
    )
    return sampled.join(payloads, record_keys.columns).select(
        *record_keys.columns, "payload", "accumulate"
    )
