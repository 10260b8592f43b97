"""Exact and approximate traffic reports for monitoring and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.analytics import sketches, traffic
from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.plans.common import WITH_MESSAGES, new_output_path, read_messages
from ratebreaker.sources.tables import read_records
from ratebreaker.storage.tables import Snapshots


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, devices, data items and bytes by minute, hour, day and overall."""
    return traffic.traffic_rollup(read_records(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""{WITH_MESSAGES}
SELECT grain, period_begin, count(*) AS messages, count(device_token) AS with_token,
       count(DISTINCT device_token) AS devices,
       coalesce(sum(data_count), 0)::BIGINT AS data_items,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT *, unnest(['minute', 'hour', 'day', 'all']) AS grain,
             unnest([second // 60 * 60, second // 3600 * 3600, second // 86400 * 86400, 0])
                 AS period_begin
      FROM records)
GROUP BY grain, period_begin
"""


def device_profiles(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Summarize each device's traffic pattern and trip history."""
    return traffic.device_profiles(read_messages(spark, data_dir), limits)


DEVICE_PROFILES_SQL = f"""{WITH_MESSAGES}, habits AS (
    SELECT device_token, count(*) AS messages, count(DISTINCT sender_key) AS senders,
           min(second) AS first_seen, max(second) AS last_seen,
           median(gap) / 1000000 AS median_gap_sec
    FROM (SELECT *, micros - lag(micros) OVER (PARTITION BY device_token ORDER BY micros) AS gap
          FROM messages)
    GROUP BY device_token
), windows AS (
    SELECT device_token, count(*) AS active_windows,
           count(*) FILTER (accumulate > 10) AS tripped_windows, max(accumulate) AS peak_count,
           first(window_begin ORDER BY accumulate DESC, window_begin) AS peak_window
    FROM counts GROUP BY device_token
)
SELECT * EXCLUDE (median_gap_sec), median_gap_sec FROM habits JOIN windows USING (device_token)
"""


def shard_lag_and_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load, top sender and delivery lag per shard and hour."""
    return traffic.shard_lag_and_skew(read_records(spark, data_dir))


SHARD_LAG_AND_SKEW_SQL = """
WITH deliveries AS (
    SELECT shard, sender_key, epoch_us(fetched_at) // 3600000000 * 3600 AS hour_begin,
           epoch_us(fetched_at) - epoch_us(event_time) AS lag,
           count(*) OVER (PARTITION BY shard, sender_key, hour_begin) AS sent
    FROM stream_records
)
SELECT shard, hour_begin, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_begin) AS load_share,
       first(sender_key ORDER BY sent DESC, sender_key) AS top_sender,
       max(sent) AS top_sender_records,
       avg(lag) / 1000000 AS mean_lag_sec, max(lag) / 1000000 AS max_lag_sec
FROM deliveries GROUP BY shard, hour_begin
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's payload fields and types with the declared schema."""
    return traffic.payload_schema_drift(read_records(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""{WITH_MESSAGES}, fields AS (
    SELECT fetch_date, count(*) OVER (PARTITION BY fetch_date) AS objects,
           unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM records WHERE body IS NOT NULL
), typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM fields
)
SELECT fetch_date, field_name, json_type, count(*) AS records, count(*) / objects AS record_share,
       (field_name, json_type) IN (('device_token', 'string'), ('data', 'array')) AS is_declared,
       min(fetch_date) OVER (PARTITION BY field_name, json_type) AS first_date
FROM typed GROUP BY fetch_date, field_name, json_type, objects
"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per hour and estimate active device counts by hour, day and overall."""
    hourly_sketches = sketches.hourly_device_sketches(read_messages(spark, data_dir))
    return sketches.active_devices(
        Snapshots(spark, new_output_path(spark, "sketches")).publish(hourly_sketches)
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that send more than about 0.2% of a day's messages."""
    return sketches.heavy_devices(read_messages(spark, data_dir))


def approx_device_breaker(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect all device trips using shared counters instead of one counter per device."""
    return sketches.shared_counter_trips(read_messages(spark, data_dir), limits)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of delivery lag per shard and day."""
    return sketches.lag_quantiles(read_records(spark, data_dir))
