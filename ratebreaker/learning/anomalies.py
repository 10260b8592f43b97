"""Unsupervised detection of anomalies that stay below the breaker thresholds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.payload import payload_bytes
from ratebreaker.functions.time import DAY, HOUR, MICROS, period_begin
from ratebreaker.operators.breaker import is_over_threshold
from ratebreaker.operators.counts import count_by_device
from ratebreaker.operators.messages import with_item_count
from ratebreaker.storage.scratch import materialize

SIGNALS = ("volume", "burstiness", "size", "repetition", "missing_data")

# Weight, in windows, of the fleet-average prior added to each device's history.
_PRIOR_WINDOWS = 5
# Prevents tiny fluctuations in a near-constant signal from producing huge z-scores.
_MIN_VARIANCE = 0.01


def device_anomaly_scores(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS, min_score: float = 6.0
) -> DataFrame:
    """Score each device window by how far it deviates from that device's other windows.

    Each of the `SIGNALS` is converted to a z-score against the device's baseline, which is shrunk
    toward the fleet's when the device has little history. `anomaly_score` is the L2 norm of the
    z-scores and `main_signal` is the signal with the largest absolute z-score. `is_anomaly` is
    true when the score is at least `min_score`.
    """
    signals_df = materialize(
        _compute_window_signals(with_item_count(messages), limits), "window-signals"
    )
    fleet_moments = signals_df.agg(
        *[F.array(F.avg(name), F.avg(F.col(name) ** 2)).alias(name) for name in SIGNALS]
    ).first()
    z_scores_df = signals_df.withColumns(
        {name: _z_score(name, *fleet_moments[name]) for name in SIGNALS}
    )

    score = F.sqrt(sum(F.col(name) ** 2 for name in SIGNALS))
    main_signal = F.greatest(
        *[
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    return z_scores_df.select(
        "device_token",
        "window_begin",
        "accumulate",
        is_over_threshold(limits.device_threshold),
        score.alias("anomaly_score"),
        main_signal["name"].alias("main_signal"),
        (score >= min_score).alias("is_anomaly"),
    )


def _compute_window_signals(messages: DataFrame, limits: Limits) -> DataFrame:
    window_begin = period_begin("fetched_at", limits.window_seconds).alias(
        "window_begin"
    )
    # Use event time for the send rate, so that a stalled shard does not look like a burst.
    sent_at = F.unix_micros(F.coalesce("event_time", "fetched_at")) / MICROS
    sent_count = F.when(
        F.min("record_id") < F.max("record_id"), F.count("*")
    ).otherwise(1)
    payload_stats_df = messages.groupBy(
        "device_token", window_begin, F.xxhash64("payload")
    ).agg(
        F.count("*").alias("delivered"),
        sent_count.alias("sent"),
        F.min(sent_at).alias("first"),
        F.max(sent_at).alias("last"),
        F.max(payload_bytes()).alias("bytes"),
        F.bool_or(F.col("data_count").isNull()).alias("lacks_data"),
    )
    send_rate = (F.sum("sent") - 1) / (F.max("last") - F.min("first") + 1)
    return payload_stats_df.groupBy("device_token", "window_begin").agg(
        F.sum("delivered").alias("accumulate"),
        F.ln(F.sum("sent")).alias("volume"),
        F.log1p(send_rate).alias("burstiness"),
        F.ln(F.max("bytes")).alias("size"),
        F.log1p(F.sum("sent") - F.count("*")).alias("repetition"),
        F.log1p(F.count_if("lacks_data")).alias("missing_data"),
    )


def _z_score(
    signal: str, fleet_mean: float | None, fleet_mean_sq: float | None
) -> Column:
    """Compute a window's z-score against the device's other windows and the fleet prior."""
    value = F.col(signal)
    device_window = Window.partitionBy("device_token")
    sample_size = F.count("*").over(device_window) - 1 + _PRIOR_WINDOWS

    def leave_one_out_mean(column: Column, prior: float | None) -> Column:
        return (
            F.sum(column).over(device_window) - column + F.lit(prior) * _PRIOR_WINDOWS
        ) / sample_size

    mean = leave_one_out_mean(value, fleet_mean)
    mean_sq = leave_one_out_mean(value**2, fleet_mean_sq)
    return (value - mean) / F.sqrt(
        F.greatest(mean_sq - mean**2, F.lit(0.0)) + _MIN_VARIANCE
    )


def rate_change_points(
    messages: DataFrame, factor: float = 1.5, days: int = 3, min_evidence: float = 14.0
) -> DataFrame:
    """Detect the hours at which a device's send rate shows a sustained change.

    Compares two to `days` full days before and after each hour, which cancels daily seasonality.
    Hourly counts are capped at twice the device's second-highest daily peak to limit the effect of
    short bursts. The rate must change by at least `factor`, and every daily count on one side must
    exceed every daily count on the other. `evidence` is twice the log likelihood ratio of two
    Poisson rates against one, divided by the device's dispersion factor. Among neighbouring
    candidates, only the one with the highest likelihood ratio is kept.

    Returns `device_token`, `change_at` in epoch seconds, `direction`, `rate_before` and
    `rate_after` in messages per hour, their ratio `strength` (infinite if either rate is zero),
    and `evidence`.
    """
    counts_df = materialize(count_by_device(messages, HOUR), "hourly-counts")
    data_start, data_end = counts_df.agg(
        F.min("window_begin"), F.max("window_begin") + HOUR
    ).first()

    # Both the start and the end of an active hour are candidate change points.
    hour_end = F.col("window_begin") + HOUR
    hour_ends_df = counts_df.withColumns(
        {"window_begin": hour_end, "accumulate": F.lit(0)}
    )
    hourly_df = counts_df.unionByName(hour_ends_df).repartition("device_token")
    hourly_df = hourly_df.groupBy(
        "device_token", F.col("window_begin").alias("change_at")
    ).agg(F.sum("accumulate").alias("sent"))
    hourly_df = _clip_bursts(hourly_df)
    device_window = Window.partitionBy("device_token").orderBy("change_at")
    change_at = F.col("change_at")
    sent_count = F.col("sent")

    def sum_over_range(value: Column, start: int, end: int) -> Column:
        return F.zeroifnull(
            F.sum(value).over(device_window.rangeBetween(start, end - 1))
        )

    def sum_per_full_day(first_day: int, value: Column) -> Column:
        offsets = range(first_day * DAY, (first_day + days) * DAY, DAY)
        is_full_day = [
            (change_at + offset).between(F.lit(data_start), F.lit(data_end) - DAY)
            for offset in offsets
        ]
        totals = [
            sum_over_range(value, offset, offset + DAY).cast("double")
            for offset in offsets
        ]
        return F.array_compact(F.array(*map(F.when, is_full_day, totals)))

    span = days * DAY
    ranking_statistic = _poisson_lr_statistic(
        [sum_over_range(sent_count, -span, 0), sum_over_range(sent_count, 0, span)],
        [
            F.least(change_at - F.lit(data_start), F.lit(span)),
            F.least(F.lit(data_end) - change_at, F.lit(span)),
        ],
    )
    candidates_df = hourly_df.withColumns(
        {
            "before": sum_per_full_day(-days, sent_count),
            "after": sum_per_full_day(0, sent_count),
            "before_squares": sum_per_full_day(-days, sent_count**2),
            "after_squares": sum_per_full_day(0, sent_count**2),
            "sharpness": ranking_statistic,
        }
    )
    segments = ("before", "after")
    is_increase = F.array_min("after") > F.array_max("before")
    is_decrease = F.array_min("before") > F.array_max("after")
    sustained_df = candidates_df.filter(
        (F.least(*map(F.size, segments)) >= 2) & (is_increase | is_decrease)
    )

    rates = [
        F.try_divide(_array_sum(segment), 24 * F.size(segment)) for segment in segments
    ]
    lr_statistic = _poisson_lr_statistic(
        list(map(_array_sum, segments)), list(map(F.size, segments))
    )
    rate_ratio = F.coalesce(
        F.try_divide(F.greatest(*rates), F.least(*rates)), F.lit(math.inf)
    )
    neighbour_window = device_window.rangeBetween(-(days - 1) * DAY, (days - 1) * DAY)
    sort_key = F.struct("sharpness", "change_at")
    change_points_df = sustained_df.select(
        "device_token",
        "change_at",
        F.when(is_increase, "up").otherwise("down").alias("direction"),
        *(rate.alias(f"rate_{segment}") for segment, rate in zip(segments, rates)),
        rate_ratio.alias("strength"),
        (lr_statistic / _dispersion(segments)).alias("evidence"),
        (sort_key == F.max(sort_key).over(neighbour_window)).alias("is_sharpest"),
    )
    is_significant = (F.col("strength") >= factor) & (F.col("evidence") >= min_evidence)
    return change_points_df.filter(F.col("is_sharpest") & is_significant).drop(
        "is_sharpest"
    )


def _clip_bursts(hourly_df: DataFrame) -> DataFrame:
    """Cap `sent` at twice each device's second-highest daily peak, with a minimum cap of 2."""
    device_window = Window.partitionBy("device_token")
    day = F.floor(F.col("change_at") / DAY)
    with_peak_df = hourly_df.withColumn(
        "busiest", F.max(F.struct("sent", day.alias("day"))).over(device_window)
    )
    second_peak = F.max(F.when(day != F.col("busiest.day"), F.col("sent"))).over(
        device_window
    )
    clipped_count = F.least("sent", 2 * F.greatest(second_peak, F.lit(1)))
    return with_peak_df.withColumn("sent", clipped_count).drop("busiest")


def _poisson_lr_statistic(counts: list[Column], durations: list[Column]) -> Column:
    """Compute twice the log likelihood ratio of per-segment Poisson rates against a pooled rate."""
    pooled_rate = F.try_divide(sum(counts), sum(durations))
    terms = [
        n * F.log(F.try_divide(n, pooled_rate * duration))
        for n, duration in zip(counts, durations)
    ]
    return 2 * sum(map(F.zeroifnull, terms))


def _dispersion(segments: tuple[str, str]) -> Column:
    """Estimate the within-segment variance of the counts relative to Poisson variance.

    Hourly counts provide more samples, but include daily seasonality, which is not noise. The
    hourly estimate is therefore clamped to between 1 and 50 times the daily one. The result is
    floored at 0.5, which allows for underdispersion in devices that send on a fixed schedule.
    """

    def estimate_dispersion(
        sums_of_squares: list[Column], periods_per_day: int
    ) -> Column:
        period_counts = [periods_per_day * F.size(segment) for segment in segments]
        chi_squares = [
            F.zeroifnull(
                F.try_divide(sum_sq * count, _array_sum(segment)) - _array_sum(segment)
            )
            for segment, sum_sq, count in zip(segments, sums_of_squares, period_counts)
        ]
        degrees_of_freedom = [
            F.when(_array_sum(segment) > 0, count - 1).otherwise(0)
            for segment, count in zip(segments, period_counts)
        ]
        return F.try_divide(sum(chi_squares), sum(degrees_of_freedom))

    hourly = estimate_dispersion(
        [_array_sum(f"{segment}_squares") for segment in segments], 24
    )
    daily = estimate_dispersion(
        [
            _array_sum(F.transform(segment, lambda count: count**2))
            for segment in segments
        ],
        1,
    )
    return F.greatest(F.least(hourly, 50 * daily), daily, F.lit(0.5))


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
