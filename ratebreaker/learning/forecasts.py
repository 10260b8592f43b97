"""Early warnings for circuit breaker trips. All features are point-in-time correct."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import DAY, MICROS
from ratebreaker.learning.models import with_prediction, with_probability
from ratebreaker.operators.counts import count_by_device, build_load_series
from ratebreaker.storage.scratch import materialize

_LAGS = 3
_SEASON_DAYS = 14
_MAX_LOG_COUNT = 43.0


def load_forecast(
    messages_df: DataFrame, train_until: datetime, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Forecast each window's global count from `train_until` on, one window ahead.

    Fits a regression on lagged counts and the average for the same time on previous days. Counts
    are log-transformed so that outages and the spikes after them do not dominate the fit.
    """
    window_seconds = limits.window_seconds
    series_df = build_load_series(messages_df, window_seconds)
    # Build lag features by exploding each count into the following windows, avoiding a global sort.
    lag = F.col("lag")
    log_count = F.log1p("accumulate")
    lagged_df = series_df.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(_LAGS)))
    )
    windows_df = lagged_df.groupBy(
        (F.col("window_begin") + lag * window_seconds).alias("window_begin")
    ).agg(
        F.array(
            *[F.max(F.when(lag == k, log_count)) for k in range(1, _LAGS + 1)]
        ).alias("recent"),
        F.max(F.when(lag == 0, F.col("accumulate"))).alias("accumulate"),
    )

    seasonal_window = Window.partitionBy(F.pmod("window_begin", F.lit(DAY))).orderBy(
        "window_begin"
    )
    seasonal_avg = F.avg(log_count).over(seasonal_window.rowsBetween(-_SEASON_DAYS, -1))
    last_log_count = F.coalesce(F.col("recent")[0], F.lit(0.0))
    raw_features = F.array_append("recent", F.col("usual"))
    features = F.transform(
        raw_features, lambda value: F.coalesce(value, last_log_count)
    )
    examples_df = windows_df.filter("accumulate IS NOT NULL").withColumn(
        "usual", seasonal_avg
    )
    examples_df = materialize(
        examples_df.withColumn("features", features), "load-features"
    )

    cutoff = train_until.timestamp()
    is_training = F.col("window_begin") + window_seconds <= cutoff
    scored_df = with_prediction(
        examples_df, log_count, is_training, "estimate", fallback=last_log_count
    )
    forecast = F.expm1(
        F.least(F.greatest("estimate", F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
    )
    return scored_df.filter(F.col("window_begin") >= cutoff).select(
        "window_begin",
        "accumulate",
        forecast.alias("forecast"),
        (forecast > limits.db_threshold).alias("trip_expected"),
    )


def next_window_trip_risk(
    messages_df: DataFrame, train_until: datetime, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Score each active device window from `train_until` on with the `risk` that the next trips.

    Fits a logistic regression on the window's count, the device's activity at the end of the
    window, and the device's history.
    """
    window_seconds = limits.window_seconds
    threshold = limits.device_threshold
    remaining = 1 - F.pmod(
        F.unix_micros("fetched_at"), F.lit(window_seconds * MICROS)
    ) / (window_seconds * MICROS)
    counts_df = count_by_device(
        messages_df,
        window_seconds,
        F.count_if(remaining <= 0.2).alias("closing_count"),
        (F.min(remaining) * window_seconds).alias("idle_seconds"),
    )

    begin = F.col("window_begin")
    count = F.col("accumulate")
    by_device = Window.partitionBy("device_token").orderBy(begin)
    prev_count = F.when(
        F.lag(begin).over(by_device) == begin - window_seconds,
        F.lag(count).over(by_device),
    )
    next_count = F.when(
        F.lead(begin).over(by_device) == begin + window_seconds,
        F.lead(count).over(by_device),
    )
    running_avg = F.avg(count).over(by_device)
    raw_features = [
        count,
        "closing_count",
        "idle_seconds",
        prev_count.otherwise(0),
        running_avg,
    ]
    trip_rate = F.avg((count > threshold).cast("int")).over(by_device)
    examples_df = counts_df.select(
        "device_token",
        begin,
        count,
        (next_count.otherwise(0) > threshold).alias("trips_next"),
        F.array(*map(F.log1p, raw_features), trip_rate).alias("features"),
    )

    # An example's label is only known once the following window has ended.
    cutoff = train_until.timestamp()
    is_training = begin + 2 * window_seconds <= cutoff
    examples_df = materialize(examples_df, "risk-features")
    scored_df = with_probability(
        examples_df, "trips_next", is_training, "risk", penalty=0.001
    )
    return scored_df.filter(begin >= cutoff).drop("features")
