"""Alternative streaming rate-limit and monitoring policies, run against the recorded traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.plans.common import (
    HISTORY_END,
    WITH_MESSAGES,
    new_output_path,
    read_traffic,
    run_replay_job,
)
from ratebreaker.sources.tables import read_records
from ratebreaker.streaming.backlog import BacklogRelease
from ratebreaker.streaming.deduplicated import DeduplicatedBreaker
from ratebreaker.streaming.drills import replay_records
from ratebreaker.streaming.enforcement import Enforcer
from ratebreaker.streaming.half_open import HalfOpenBreaker
from ratebreaker.streaming.overload_causes import OverloadCauses
from ratebreaker.streaming.own_limits import PerDeviceLimitBreaker
from ratebreaker.streaming.sessions import DeviceSessions
from ratebreaker.streaming.silence_alerts import SilenceAlerts
from ratebreaker.streaming.sliding import SlidingBreaker
from ratebreaker.streaming.token_bucket import TokenBucket
from ratebreaker.streaming.trip_alerts import TripAlerts

_HISTORY_END_SECOND = int(HISTORY_END.timestamp())


def trip_alert_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Emit exactly one alert per breaker and window when the breaker trips."""
    job = TripAlerts(spark, new_output_path(spark, "trip-alerts"), limits)
    return run_replay_job(read_traffic(spark, data_dir), job)


TRIP_ALERT_STREAM_SQL = f"""{WITH_MESSAGES}
SELECT 'db' AS id, window_begin, second AS tripped_at
FROM messages QUALIFY row_number() OVER (PARTITION BY window_begin ORDER BY micros) = 101
UNION ALL
SELECT 'device#' || device_token, window_begin, second
FROM messages
QUALIFY row_number() OVER (PARTITION BY window_begin, device_token ORDER BY micros) = 11
"""


def silence_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect device inactivity longer than a day and report when traffic resumed."""
    job = SilenceAlerts(spark, new_output_path(spark, "silence-alerts"))
    return run_replay_job(read_traffic(spark, data_dir), job)


SILENCE_ALERT_STREAM_SQL = f"""{WITH_MESSAGES}
SELECT device_token, second AS last_seen, lead(second) OVER in_time AS resumed_at
FROM messages WINDOW in_time AS (PARTITION BY device_token ORDER BY micros)
QUALIFY coalesce(lead(micros) OVER in_time, (SELECT max(micros) FROM records)) - micros
        > 86400000000
"""


def breaker_enforcement_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Block tripped devices and count passed and held messages per device and window."""
    job = Enforcer(spark, new_output_path(spark, "enforcement"), limits)
    return run_replay_job(read_records(spark, data_dir), job)


BREAKER_ENFORCEMENT_STREAM_SQL = f"""{WITH_MESSAGES}, instants AS (
    SELECT device_token, window_begin, micros, count(*) AS sent,
           sum(count(*)) OVER (PARTITION BY device_token, window_begin ORDER BY micros) AS so_far
    FROM messages GROUP BY device_token, window_begin, micros
), judged AS (
    SELECT *, lag(so_far) OVER in_time > 10 AND micros - lag(micros) OVER in_time < 300000000
                  AS is_held
    FROM instants WINDOW in_time AS (PARTITION BY device_token ORDER BY micros)
)
SELECT device_token, window_begin,
       sum(CASE WHEN is_held THEN 0 ELSE sent END)::BIGINT AS passed,
       sum(CASE WHEN is_held THEN sent ELSE 0 END)::BIGINT AS held
FROM judged GROUP BY device_token, window_begin
"""


def deduplicated_breaker_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the device breaker on deduplicated records and flag false trips from redeliveries."""
    job = DeduplicatedBreaker(spark, new_output_path(spark, "deduplicated"), limits)
    return run_replay_job(read_traffic(spark, data_dir, "record_id"), job)


DEDUPLICATED_BREAKER_STREAM_SQL = f"""{WITH_MESSAGES}, sightings AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY record_id ORDER BY micros) AS pause
    FROM records
)
SELECT device_token, window_begin, count(*) AS delivered,
       count(*) FILTER (pause IS NULL OR pause > 3600000000) AS accumulate,
       accumulate > 10 AS is_over_threshold, delivered > 10 AND accumulate <= 10 AS false_trip
FROM sightings WHERE device_token IS NOT NULL GROUP BY device_token, window_begin
"""


def sliding_breaker_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect global and device trips over sliding windows with a two-minute slide interval."""
    job = SlidingBreaker(spark, new_output_path(spark, "sliding"), limits)
    return run_replay_job(read_traffic(spark, data_dir), job)


SLIDING_BREAKER_STREAM_SQL = f"""{WITH_MESSAGES}, overlapping AS (
    SELECT device_token, second // 120 * 120 - unnest(range(0, 600, 120)) AS window_begin
    FROM messages
)
SELECT 'db' AS id, window_begin, window_begin + 600 AS window_end, count(*) AS accumulate
FROM overlapping GROUP BY window_begin HAVING count(*) > 100
UNION ALL
SELECT 'device#' || device_token, window_begin, window_begin + 600, count(*)
FROM overlapping GROUP BY window_begin, device_token HAVING count(*) > 10
"""


def half_open_breaker_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the breaker phase per device and window, with a cooldown and a half-open window."""
    job = HalfOpenBreaker(spark, new_output_path(spark, "half-open"), limits)
    return run_replay_job(read_traffic(spark, data_dir), job)


def token_bucket_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages a token bucket admits and rejects per device and day."""
    job = TokenBucket(spark, new_output_path(spark, "token-bucket"))
    return run_replay_job(read_traffic(spark, data_dir), job)


def overload_causes_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Classify each window's overload, if any, as device-specific or fleet-wide."""
    job = OverloadCauses(spark, new_output_path(spark, "overload-causes"), limits)
    return run_replay_job(read_traffic(spark, data_dir), job)


OVERLOAD_CAUSES_STREAM_SQL = f"""{WITH_MESSAGES}
SELECT *, CASE WHEN accumulate <= 100 THEN 'none'
               WHEN accumulate - excess <= 100 THEN 'devices' ELSE 'fleet' END AS cause
FROM (SELECT window_begin, sum(accumulate)::BIGINT AS accumulate, count(*) AS devices,
             count(*) FILTER (accumulate > 10) AS tripped_devices,
             sum(greatest(accumulate - 10, 0))::BIGINT AS excess
      FROM counts GROUP BY window_begin)
"""


def per_device_limit_stream(
    spark: SparkSession,
    data_dir: str,
    history_end: datetime = HISTORY_END,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Learn per-device limits from traffic before `history_end` and apply them to the rest."""
    traffic = read_traffic(spark, data_dir)
    job = PerDeviceLimitBreaker(spark, new_output_path(spark, "own-limits"), limits)
    job.learn_limits(
        read_records(spark, data_dir).filter(F.col("fetched_at") < history_end)
    )
    return run_replay_job(traffic.filter(F.col("fetched_at") >= history_end), job)


PER_DEVICE_LIMIT_STREAM_SQL = f"""{WITH_MESSAGES}, habits AS (
    SELECT device_token, list(accumulate ORDER BY accumulate)[(9 * count(*) + 9) // 10] AS usual
    FROM counts WHERE window_begin < {_HISTORY_END_SECOND} GROUP BY device_token
)
SELECT device_token, window_begin, accumulate, greatest(usual, 10) AS device_limit,
       accumulate > device_limit AS is_over_threshold
FROM counts LEFT JOIN habits USING (device_token) WHERE window_begin >= {_HISTORY_END_SECOND}
"""


def device_sessions_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Sessionize each device's traffic and flag sessions over the message threshold."""
    job = DeviceSessions(spark, new_output_path(spark, "sessions"), limits)
    return run_replay_job(read_traffic(spark, data_dir), job)


DEVICE_SESSIONS_STREAM_SQL = f"""{WITH_MESSAGES}, paused AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY device_token ORDER BY micros) AS pause
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000)
                  OVER (PARTITION BY device_token ORDER BY micros) AS session
    FROM paused
)
SELECT device_token, min(second) AS first_seen, max(second) AS last_seen, count(*) AS messages,
       count(*) > 10 AS is_over_threshold
FROM numbered GROUP BY device_token, session
"""


def backlog_release_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Queue messages over the device limit and return each message's release window."""
    job = BacklogRelease(spark, new_output_path(spark, "backlog"), limits)
    replay_records(
        read_records(spark, data_dir).select("record_id", "fetched_at", "payload"), job
    )
    job.finish()
    return job.result()


BACKLOG_RELEASE_STREAM_SQL = f"""{WITH_MESSAGES}, ranked AS (
    SELECT record_id, device_token, window_begin,
           row_number() OVER (PARTITION BY device_token ORDER BY micros, record_id) AS rank
    FROM messages
), placed AS (
    SELECT *, (rank + max(window_begin // 600 * 10 - rank) OVER queue) // 10 * 600 AS due
    FROM ranked WINDOW queue AS (PARTITION BY device_token ORDER BY rank)
)
SELECT record_id, device_token, window_begin,
       CASE WHEN due <= (SELECT max(second) FROM records) THEN due END AS release_begin
FROM placed
"""
