"""Reports for tuning the thresholds, window size, trigger interval and watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.analytics import tuning
from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.plans.common import PARSED_SETTINGS, WITH_MESSAGES, read_messages
from ratebreaker.sources.tables import read_records, read_table

_WITH_VALID_SETTINGS = f"""{WITH_MESSAGES}, valid AS (
    SELECT * FROM {PARSED_SETTINGS} WHERE problem IS NULL
)"""


def settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips each valid settings version would produce on the recorded traffic."""
    versions = read_table(spark, data_dir, "job_settings")
    return tuning.settings_backtest(read_messages(spark, data_dir), versions)


SETTINGS_BACKTEST_SQL = f"""{_WITH_VALID_SETTINGS}, judged AS (
    SELECT settings_version, second // (60::BIGINT * window_size_minute) AS window_no,
           device_token, count(*) AS sent
    FROM messages, valid GROUP BY ALL
)
SELECT settings_version, count(DISTINCT window_no) AS active_windows,
       count(DISTINCT window_no) FILTER (total > db_threshold) AS global_trips,
       count(*) FILTER (sent > device_threshold) AS device_trips,
       count(DISTINCT device_token) FILTER (sent > device_threshold) AS tripped_devices,
       sum(greatest(sent - device_threshold, 0))::BIGINT AS excess_messages
FROM valid
LEFT JOIN (SELECT *, sum(sent) OVER (PARTITION BY settings_version, window_no) AS total
           FROM judged) USING (settings_version)
GROUP BY settings_version
"""


def settings_in_force_breaker(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate each historical window against the thresholds in effect at its start."""
    versions = read_table(spark, data_dir, "job_settings")
    return tuning.evaluate_with_effective_settings(
        read_messages(spark, data_dir), versions, limits
    )


SETTINGS_IN_FORCE_BREAKER_SQL = f"""{_WITH_VALID_SETTINGS}
SELECT window_begin, sum(sent)::BIGINT AS accumulate, settings_version,
       sum(sent) > db_threshold AS is_over_threshold,
       sum((sent > device_threshold)::INTEGER)::BIGINT AS tripped_devices
FROM (SELECT window_begin, accumulate AS sent,
             (SELECT max(settings_version) FROM valid
              WHERE epoch_us(saved_at) <= window_begin * 1000000) AS settings_version
      FROM counts)
LEFT JOIN valid USING (settings_version)
GROUP BY window_begin, settings_version, db_threshold
"""


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the global and per-device counts for four window sizes."""
    return tuning.threshold_calibration(read_messages(spark, data_dir))


THRESHOLD_CALIBRATION_SQL = f"""{WITH_MESSAGES}, sized AS (
    SELECT device_token, second, unnest([1, 5, 10, 60]) AS window_minutes FROM messages
), observed AS (
    SELECT window_minutes, 'db' AS scope, count(*) AS sent
    FROM sized GROUP BY window_minutes, second // (60 * window_minutes)
    UNION ALL
    SELECT window_minutes, 'device', count(*)
    FROM sized GROUP BY window_minutes, second // (60 * window_minutes), device_token
)
SELECT window_minutes, scope, n AS observations,
       sorted[(500 * n + 999) // 1000] AS p50, sorted[(950 * n + 999) // 1000] AS p95,
       sorted[(990 * n + 999) // 1000] AS p99, sorted[(999 * n + 999) // 1000] AS p999,
       sorted[n] AS max_count
FROM (SELECT window_minutes, scope, count(*) AS n, list(sent ORDER BY sent) AS sorted
      FROM observed GROUP BY window_minutes, scope)
"""


def threshold_tradeoff(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute a confusion matrix of faulty and healthy devices for five device thresholds."""
    reviews = read_table(spark, data_dir, "device_reviews")
    return tuning.threshold_tradeoff(read_messages(spark, data_dir), reviews, limits)


THRESHOLD_TRADEOFF_SQL = f"""{WITH_MESSAGES}, devices AS (
    SELECT device_token, max(accumulate) AS peak,
           (SELECT first(is_faulty ORDER BY reviewed_at DESC, review_id DESC) FROM device_reviews
            WHERE device_token = counts.device_token AND is_faulty IS NOT NULL) AS is_faulty
    FROM counts GROUP BY device_token
)
SELECT device_threshold, count(*) FILTER (peak > device_threshold) AS tripped_devices,
       count(*) FILTER (is_faulty AND peak > device_threshold) AS faulty_caught,
       count(*) FILTER (is_faulty) - faulty_caught AS faulty_missed,
       count(*) FILTER (NOT is_faulty AND peak > device_threshold) AS healthy_tripped,
       count(*) FILTER (NOT is_faulty) - healthy_tripped AS healthy_spared
FROM (SELECT unnest([5, 10, 20, 50, 100]) AS device_threshold) LEFT JOIN devices ON true
GROUP BY device_threshold
"""


def trigger_interval_study(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare device trip detection latency and leaked messages across five trigger intervals."""
    return tuning.trigger_interval_study(read_messages(spark, data_dir), limits)


TRIGGER_INTERVAL_STUDY_SQL = f"""{WITH_MESSAGES}, trips AS (
    SELECT list(micros ORDER BY micros) AS times
    FROM messages GROUP BY device_token, window_begin HAVING count(*) > 10
), noticed AS (
    SELECT step, times, (times[11] // (step * 1000000) + 1) * step * 1000000 AS notice
    FROM (SELECT unnest([5, 15, 30, 60, 300]) AS step) LEFT JOIN trips ON true
)
SELECT step AS trigger_interval_sec, count(times) AS trips,
       avg(notice - times[11]) / 1000000 AS mean_delay_sec,
       coalesce(sum(len([t FOR t IN times IF t < notice]) - 10), 0)::BIGINT AS leaked_messages
FROM noticed GROUP BY step
"""


def watermark_delay_study(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare dropped late rows and missed trips across five watermark delays."""
    return tuning.watermark_delay_study(read_records(spark, data_dir), limits)


WATERMARK_DELAY_STUDY_SQL = f"""{WITH_MESSAGES}, marked AS (
    SELECT device_token, event_window,
           max(epoch_us(event_time)) OVER (
               ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM records WHERE event_time IS NOT NULL
), judged AS (
    SELECT delay_sec, event_window, count(device_token) AS sent,
           count(*) FILTER ((event_window + 600 + delay_sec) * 1000000 <= mark) AS late
    FROM (SELECT unnest([0, 60, 300, 1800, 21600]) AS delay_sec) LEFT JOIN marked ON true
    GROUP BY delay_sec, event_window, device_token
)
SELECT delay_sec, sum(late)::BIGINT AS late_rows,
       count(DISTINCT event_window) FILTER (late > 0) AS affected_windows,
       count(*) FILTER (sent > 10 AND sent - late <= 10) AS missed_trips
FROM judged GROUP BY delay_sec
"""


def redelivery_horizon_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected and missed redeliveries for several deduplication retention periods."""
    return tuning.redelivery_horizon_study(read_records(spark, data_dir))


REDELIVERY_HORIZON_STUDY_SQL = f"""{WITH_MESSAGES}, sightings AS (
    SELECT micros - lag(micros) OVER (PARTITION BY record_id ORDER BY micros) AS pause FROM records
)
SELECT horizon_sec, count(*) FILTER (pause <= horizon_sec * 1000000::BIGINT) AS caught,
       count(pause) - caught AS missed
FROM (SELECT unnest([60, 600, 1800, 3600, 7200]) AS horizon_sec) LEFT JOIN sightings ON true
GROUP BY horizon_sec
"""
