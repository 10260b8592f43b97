"""Backtests of alternative thresholds, windows, triggers and watermarks on recorded traffic."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import DAY, MICROS, MINUTE, floor_to, period_begin
from ratebreaker.operators.breaker import is_over_threshold, trip_moments
from ratebreaker.operators.counts import count_by_device
from ratebreaker.operators.lookup import lookup
from ratebreaker.operators.messages import with_token
from ratebreaker.operators.ordered import as_of
from ratebreaker.operators.quantiles import quantile, rank_distinct_values
from ratebreaker.operators.settings import filter_valid_settings
from ratebreaker.operators.verdicts import get_latest_verdicts
from ratebreaker.session import estimate_task_count
from ratebreaker.storage.scratch import materialize

PERCENTILES = {
    "p50": Fraction(50, 100),
    "p95": Fraction(95, 100),
    "p99": Fraction(99, 100),
    "p999": Fraction(999, 1000),
}

# Caps task size, because each task holds all the counts it aggregates in memory.
_COUNTS_PER_TASK = 500_000


def threshold_calibration(
    messages: DataFrame, window_minutes: Sequence[int] = (1, 5, 10, 60)
) -> DataFrame:
    """Compute exact percentiles of the global and per-device counts for each window size."""
    global_counts, device_counts = _counts_by_window_size(
        messages, F.lit(sorted(set(window_minutes)))
    )
    counts = global_counts.withColumn("scope", F.lit("db")).unionByName(
        device_counts.withColumn("scope", F.lit("device")).drop("device_token")
    )
    group_keys = ["window_minutes", "scope"]
    percentiles = [
        quantile("accumulate", fraction).alias(name)
        for name, fraction in PERCENTILES.items()
    ]
    return (
        rank_distinct_values(counts, group_keys, "accumulate")
        .groupBy(*group_keys, "observations")
        .agg(*percentiles, F.max("accumulate").alias("max_count"))
    )


def threshold_tradeoff(
    messages: DataFrame,
    reviews: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    thresholds: Sequence[int] = (5, 10, 20, 50, 100),
) -> DataFrame:
    """Compute a confusion matrix of faulty and healthy devices for each device threshold.

    A device is caught if it would trip at least once. Its latest verdict is the ground truth.
    """
    counts = count_by_device(messages, limits.window_seconds)
    peaks = counts.groupBy("device_token").agg(F.max("accumulate").alias("peak"))
    devices = peaks.join(get_latest_verdicts(reviews), "device_token", "left")

    def build_metrics(threshold: int) -> Column:
        is_tripped = F.col("peak") > threshold
        is_faulty = F.col("is_faulty")
        return F.struct(
            F.lit(threshold).alias("device_threshold"),
            F.count_if(is_tripped).alias("tripped_devices"),
            F.count_if(is_faulty & is_tripped).alias("faulty_caught"),
            F.count_if(is_faulty & ~is_tripped).alias("faulty_missed"),
            F.count_if(~is_faulty & is_tripped).alias("healthy_tripped"),
            F.count_if(~is_faulty & ~is_tripped).alias("healthy_spared"),
        )

    return _aggregate_to_rows(
        devices, [build_metrics(threshold) for threshold in thresholds]
    )


def settings_backtest(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the trips that each valid settings version would have caused.

    Traffic is counted once per distinct window size and reduced to three histograms: window
    totals, device counts and device peaks. Versions are joined only to these histograms.
    """
    valid_settings = filter_valid_settings(versions).withColumnRenamed(
        "window_size_minute", "window_minutes"
    )
    window_sizes = valid_settings.agg(F.collect_set("window_minutes")).scalar()
    global_counts, device_counts = _counts_by_window_size(messages, window_sizes)
    value = F.col("accumulate").alias("value")
    device_keys = ["window_minutes", "device_token"]
    is_peak = F.col("value") == F.max("value").over(Window.partitionBy(*device_keys))
    device_histograms = (
        device_counts.groupBy(*device_keys, value)
        .count()
        .withColumn("is_peak", is_peak)
        .groupBy("window_minutes", "value")
        .agg(F.sum("count").alias("count"), F.count_if("is_peak").alias("peak"))
    )
    global_histogram = global_counts.groupBy("window_minutes", value).agg(
        F.count("*").alias("total")
    )
    histograms = global_histogram.unionByName(
        device_histograms, allowMissingColumns=True
    )

    excess = F.col("value") - F.col("device_threshold")
    return (
        valid_settings.join(histograms, "window_minutes", "left")
        .groupBy("settings_version")
        .agg(
            _sum_or_zero(F.col("total")).alias("active_windows"),
            _sum_or_zero(F.col("total"), F.col("value") > F.col("db_threshold")).alias(
                "global_trips"
            ),
            _sum_or_zero(F.col("count"), excess > 0).alias("device_trips"),
            _sum_or_zero(F.col("peak"), excess > 0).alias("tripped_devices"),
            _sum_or_zero(F.col("count") * excess, excess > 0).alias("excess_messages"),
        )
    )


def evaluate_with_effective_settings(
    messages: DataFrame, versions: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate each window against the highest valid settings version saved as of its start.

    The window size always comes from `limits`. Windows before the first valid version are not evaluated.
    """
    counts = count_by_device(messages, limits.window_seconds)
    histogram = counts.groupBy("window_begin", "accumulate").agg(
        F.count("*").alias("devices")
    )
    histogram = materialize(histogram, "count-histogram")
    histogram = histogram.withColumn("saved_at", F.timestamp_seconds("window_begin"))

    version = F.struct("settings_version", "db_threshold", "device_threshold")
    valid_settings = filter_valid_settings(versions).withColumn("version", version)
    effective_settings = as_of(
        histogram,
        valid_settings,
        [],
        "saved_at",
        "version",
        period_begin("saved_at", DAY),
    )

    is_tripped = F.col("accumulate") > F.col("version.device_threshold")
    windows = (
        histogram.join(effective_settings, "saved_at")
        .groupBy("window_begin", "version")
        .agg(
            F.sum(F.col("devices") * is_tripped.cast("int")).alias("tripped_devices"),
            F.sum(F.col("devices") * F.col("accumulate")).alias("accumulate"),
        )
    )
    threshold_flag = is_over_threshold(F.col("version.db_threshold"))
    return windows.select(
        "window_begin",
        "accumulate",
        "version.settings_version",
        threshold_flag,
        "tripped_devices",
    )


def trigger_interval_study(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    intervals: Sequence[int] = (5, 15, 30, 60, 300),
) -> DataFrame:
    """Measure device trip detection latency and the resulting leaked messages per trigger interval."""
    group_keys = ["device_token", "window_begin"]
    threshold = limits.device_threshold
    window_begin = period_begin("fetched_at", limits.window_seconds).alias(
        "window_begin"
    )
    arrivals = materialize(
        messages.select("device_token", window_begin, "fetched_at"), "arrivals"
    )
    trips = trip_moments(
        arrivals.withColumn("accumulate", F.lit(1)), group_keys, threshold
    )
    trips = trips.select(*group_keys, F.unix_micros("fetched_at").alias("tripped"))

    # Detection times are multiples of the intervals' GCD, so joining trips to per-tick counts suffices.
    tick = (period_begin("fetched_at", math.gcd(*intervals)) * MICROS).alias("tick")
    tick_counts = (
        arrivals.groupBy(*group_keys, tick)
        .count()
        .join(materialize(trips, "trips"), group_keys)
    )
    tripped_at = F.col("tripped")
    detection_times = {
        interval: floor_to(tripped_at, interval * MICROS) + interval * MICROS
        for interval in intervals
    }
    leaked_counts = [
        (_sum_or_zero(F.col("count"), F.col("tick") < detected_at) - threshold).alias(
            f"leaked_{interval}"
        )
        for interval, detected_at in detection_times.items()
    ]
    per_trip = tick_counts.groupBy(*group_keys, tripped_at).agg(*leaked_counts)
    metrics = [
        F.struct(
            F.lit(interval).alias("trigger_interval_sec"),
            F.count("*").alias("trips"),
            (F.avg(detected_at - tripped_at) / MICROS).alias("mean_delay_sec"),
            _sum_or_zero(F.col(f"leaked_{interval}")).alias("leaked_messages"),
        )
        for interval, detected_at in detection_times.items()
    ]
    return _aggregate_to_rows(per_trip, metrics)


def watermark_delay_study(
    records: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    delays: Sequence[int] = (0, 60, 300, 1800, 21600),
) -> DataFrame:
    """Count the dropped records and missed trips of an event-time breaker per watermark delay.

    A record is late if one fetched earlier had already advanced the watermark to its window's
    end. Only each window's close time is needed, which avoids sorting the stream.
    """
    dated_records = records.filter(F.col("event_time").isNotNull()).withColumn(
        "window_begin", period_begin("event_time", limits.window_seconds)
    )
    close_times = materialize(
        _window_close_times(dated_records, limits.window_seconds, delays), "closings"
    )
    late_cols = {delay: F.col(f"late_{delay}") for delay in delays}
    device_counts = (
        lookup(with_token(dated_records), close_times, ["window_begin"], size="records")
        .groupBy("window_begin", "device_token")
        .agg(
            F.count("device_token").alias("accumulate"),
            *[
                F.count_if(F.col("fetched_at") > F.col(f"closes_{delay}")).alias(
                    f"late_{delay}"
                )
                for delay in late_cols
            ],
        )
    )
    per_delay = device_counts.select(
        "window_begin",
        "accumulate",
        F.explode(
            F.map_from_arrays(F.lit(list(late_cols)), F.array(*late_cols.values()))
        ).alias("delay", "late"),
    ).filter(F.col("late") > 0)

    count = F.col("accumulate")
    threshold = limits.device_threshold
    windows = per_delay.groupBy("delay", "window_begin").agg(
        F.count_if((count > threshold) & (count - F.col("late") <= threshold)).alias(
            "missed"
        ),
        F.sum("late").alias("late"),
    )
    metrics = [
        F.struct(
            F.lit(delay).alias("delay_sec"),
            _sum_or_zero(F.col("late"), F.col("delay") == delay).alias("late_rows"),
            F.count_if(F.col("delay") == delay).alias("affected_windows"),
            _sum_or_zero(F.col("missed"), F.col("delay") == delay).alias(
                "missed_trips"
            ),
        )
        for delay in late_cols
    ]
    return _aggregate_to_rows(windows, metrics)


def redelivery_horizon_study(
    records: DataFrame, horizons: Sequence[int] = (60, 600, 1800, 3600, 7200)
) -> DataFrame:
    """Count the redeliveries `caught` and `missed` for each deduplication horizon.

    Every horizon catches duplicates within a time bucket as long as the shortest horizon, so each
    record id is pre-aggregated to one row per bucket before its deliveries are sorted.
    """
    fetched_micros = F.unix_micros("fetched_at")
    deliveries = records.groupBy(
        "record_id", period_begin("fetched_at", min(horizons))
    ).agg(
        (F.count("*") - 1).alias("repeats"),
        F.min(fetched_micros).alias("first"),
        F.max(fetched_micros).alias("last"),
    )
    previous_fetch = F.lag("last").over(
        Window.partitionBy("record_id").orderBy("first")
    )
    gap = F.col("pause")
    bucket_duplicates = _sum_or_zero(F.col("repeats"))
    metrics = [
        F.struct(
            F.lit(seconds).alias("horizon_sec"),
            (bucket_duplicates + F.count_if(gap <= seconds * MICROS)).alias("caught"),
            F.count_if(gap > seconds * MICROS).alias("missed"),
        )
        for seconds in horizons
    ]
    return _aggregate_to_rows(
        deliveries.withColumn("pause", F.col("first") - previous_fetch), metrics
    )


def _window_close_times(
    dated_records: DataFrame, window_seconds: int, delays: Sequence[int]
) -> DataFrame:
    """Compute `closes_<delay>`, the first fetch of an event at least `delay` past the window's end."""
    event_bucket = period_begin("event_time", math.gcd(window_seconds, *delays))
    # Negate both times to turn the forward search for the earliest fetch into an as-of join.
    first_fetches = dated_records.groupBy(
        "window_begin", (-event_bucket).alias("time")
    ).agg(
        (-F.unix_micros(F.min("fetched_at"))).alias("fetch"),
        F.count("*").alias("records"),
    )
    first_fetches = materialize(first_fetches, "first-fetches")
    cutoffs = (
        first_fetches.groupBy("window_begin")
        .agg(F.sum("records").alias("records"))
        .withColumn("delay", F.explode(F.lit(list(delays))))
        .withColumn("time", -(F.col("window_begin") + window_seconds + F.col("delay")))
    )
    matches = as_of(
        cutoffs, first_fetches, [], "time", "fetch", floor_to(F.col("time"), DAY)
    )
    closes_at = F.timestamp_micros(-F.col("fetch"))
    close_cols = [
        F.max(F.when(F.col("delay") == delay, closes_at)).alias(f"closes_{delay}")
        for delay in dict.fromkeys(delays)
    ]
    return (
        cutoffs.join(matches, "time")
        .groupBy("window_begin", "records")
        .agg(*close_cols)
    )


def _counts_by_window_size(
    messages: DataFrame, window_sizes: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the global and per-device counts for each size in the `window_sizes` array (minutes).

    Both are rolled up from per-device minute counts, which are exploded by window size only after
    their last shuffle. Spark sizes tasks by shuffle bytes and would miss that fan-out, so the task
    count is derived from the exploded row count.
    """
    minute_counts = materialize(count_by_device(messages, MINUTE), "minute-counts")
    (exploded_count,) = (
        minute_counts.groupBy()
        .count()
        .select(F.col("count") * F.size(window_sizes))
        .first()
    )
    num_tasks = max(
        estimate_task_count(minute_counts.sparkSession, exploded_count),
        math.ceil(exploded_count / _COUNTS_PER_TASK),
    )
    window_seconds = F.col("window_minutes").cast("bigint") * MINUTE
    window_begin = floor_to(F.col("window_begin"), window_seconds).alias("window_begin")
    total = F.sum("accumulate").alias("accumulate")

    def roll_up(df: DataFrame, *keys: str) -> DataFrame:
        exploded = df.withColumn("sizes", window_sizes).withColumn(
            "window_minutes", F.explode("sizes")
        )
        return exploded.groupBy("window_minutes", window_begin, *keys).agg(total)

    return (
        roll_up(minute_counts.groupBy("window_begin").agg(total)),
        roll_up(minute_counts.repartition(num_tasks, "device_token"), "device_token"),
    )


def _sum_or_zero(value: Column, condition: Column | None = None) -> Column:
    """Sum `value` over the matching rows, returning 0 instead of null if there are none."""
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def _aggregate_to_rows(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates, even if `df` is empty."""
    return df.agg(F.array(*metrics).alias("outcomes")).select(F.inline("outcomes"))
