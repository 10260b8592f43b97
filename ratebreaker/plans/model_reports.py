"""Baselines, forecasts and scores from models fitted to the recorded traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.learning import anomalies, baselines, device_classes, forecasts
from ratebreaker.plans.common import (
    HISTORY_END,
    REVIEWS_HELD_OUT_FROM,
    WITH_MESSAGES,
    read_messages,
)
from ratebreaker.sources.tables import read_table

_WITH_SERIES = f"""{WITH_MESSAGES}, series AS MATERIALIZED (
    SELECT window_begin, coalesce(sum(accumulate), 0)::BIGINT AS accumulate
    FROM (SELECT unnest(generate_series(min(window_begin), max(window_begin), 600)) AS window_begin
          FROM counts)
    LEFT JOIN counts USING (window_begin) GROUP BY window_begin
)"""


def adaptive_global_breaker(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect surges in the global count relative to its exponential moving average."""
    return baselines.adaptive_global_breaker(read_messages(spark, data_dir), limits)


ADAPTIVE_GLOBAL_BREAKER_SQL = f"""{_WITH_SERIES}, averaged AS (
    SELECT *, accumulate::DOUBLE AS baseline
    FROM series WHERE window_begin = (SELECT min(window_begin) FROM series)
    UNION ALL
    SELECT series.*, 0.75 * baseline + 0.25 * averaged.accumulate
    FROM averaged JOIN series ON series.window_begin = averaged.window_begin + 600
)
SELECT *, accumulate > 10 AND accumulate > 2 * baseline AS is_surge FROM averaged
"""


def seasonal_load_anomalies(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Flag windows whose load is an outlier for their time of day."""
    return baselines.seasonal_load_anomalies(read_messages(spark, data_dir), limits)


SEASONAL_LOAD_ANOMALIES_SQL = f"""{_WITH_SERIES}
SELECT *, CASE WHEN abs(accumulate - usual_count) <= 3 * greatest(spread, 1) THEN 'normal'
               WHEN accumulate > usual_count THEN 'flood' ELSE 'drop' END AS verdict
FROM (SELECT *, median(accumulate::DOUBLE) OVER peers AS usual_count,
             mad(accumulate::DOUBLE) OVER peers AS spread
      FROM series WINDOW peers AS (PARTITION BY window_begin % 86400))
"""


def clipped_device_baselines(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each device's baseline count per window, excluding past traffic spikes."""
    return baselines.clipped_device_baselines(read_messages(spark, data_dir), limits)


def load_forecast(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = HISTORY_END,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the forecast and actual global count for each window after the training period."""
    return forecasts.load_forecast(read_messages(spark, data_dir), train_until, limits)


def next_window_trip_risk(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = HISTORY_END,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Predict each active device's risk of tripping in the next window, with the actual outcome."""
    return forecasts.next_window_trip_risk(
        read_messages(spark, data_dir), train_until, limits
    )


def faulty_device_classifier(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = REVIEWS_HELD_OUT_FROM,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Score every device for faults with a classifier trained on operator-labelled devices."""
    reviews_df = read_table(spark, data_dir, "device_reviews")
    messages_df = read_messages(spark, data_dir)
    return device_classes.score_faulty_devices(
        messages_df, reviews_df, train_until, limits
    )


def device_behaviour_clusters(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Group devices into five clusters by traffic pattern."""
    return device_classes.behaviour_clusters(read_messages(spark, data_dir), limits)


def device_anomaly_scores(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute anomaly scores per device and window from message timing, size and content."""
    return anomalies.device_anomaly_scores(read_messages(spark, data_dir), limits)


def device_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points that mark a sustained shift in a device's message rate."""
    return anomalies.rate_change_points(read_messages(spark, data_dir))
