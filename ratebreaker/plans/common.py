"""Input readers, default timestamps and SQL fragments shared by the plans."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.functions.payload import parse_token
from ratebreaker.operators.messages import filter_device_messages
from ratebreaker.sources.tables import read_records
from ratebreaker.storage.scratch import create_scratch_folder
from ratebreaker.streaming.drills import replay_records
from ratebreaker.streaming.job import StreamJob

# Default timestamps for the recorded week. Each plan that uses one exposes it as a parameter.
EXPORTED_AT = datetime(2025, 3, 2, 12, 0, tzinfo=UTC)
RESTART_AT = datetime(2025, 3, 6, 12, 5, tzinfo=UTC)
HISTORY_END = datetime(2025, 3, 8, tzinfo=UTC)
REVIEWS_HELD_OUT_FROM = datetime(2025, 3, 14, tzinfo=UTC)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stream records that have a device token, with the token as a column."""
    return filter_device_messages(read_records(spark, data_dir))


def read_traffic(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the recorded stream with only the columns most replays need, plus `extra_columns`."""
    token_col = parse_token(F.col("payload")).alias("device_token")
    return read_records(spark, data_dir).select("fetched_at", token_col, *extra_columns)


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path for a plan's output."""
    return create_scratch_folder(spark, label).path


def run_replay_job(records_df: DataFrame, job: StreamJob) -> DataFrame:
    """Replay the records through a streaming job and return its result."""
    replay_records(records_df, job)
    return job.result()


# records: all decoded rows. messages: records with a token. counts: messages per token and window.
# breaker_counts: device and global counts per window, each with its threshold.
WITH_MESSAGES = """
WITH RECURSIVE objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM stream_records
), records AS (
    SELECT *,
           body ->> '$.device_token' AS device_token,
           CASE WHEN json_type(body, '$.data') = 'ARRAY'
                THEN json_array_length(body, '$.data')::INTEGER END AS data_count,
           epoch_us(fetched_at) AS micros,
           epoch_us(fetched_at) // 1000000 AS second,
           epoch_us(fetched_at) // 600000000 * 600 AS window_begin,
           epoch_us(event_time) // 600000000 * 600 AS event_window,
           make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date
    FROM objects
), messages AS (
    SELECT * FROM records WHERE device_token IS NOT NULL
), counts AS (
    SELECT device_token, window_begin, count(*) AS accumulate FROM messages GROUP BY ALL
), breaker_counts AS (
    SELECT 'device#' || device_token AS id, window_begin, accumulate, 10 AS threshold FROM counts
    UNION ALL
    SELECT 'db', window_begin, count(*), 100 FROM messages GROUP BY window_begin
)"""


def with_breakers(
    source_sql: str = "SELECT device_token, second FROM records",
    length: str = "600",
    db_threshold: str = "100",
    device_threshold: str = "10",
    prefix: str = f"{WITH_MESSAGES},",
) -> str:
    """Build the `breakers` CTE over `source_sql`, with the final record per breaker and window."""
    return f"""{prefix} timed AS (
    SELECT device_token, second, second // {length} * {length} AS window_begin FROM ({source_sql})
), tallies AS (
    SELECT 'db' AS id, false AS no_token, window_begin, count(device_token) AS accumulate,
           {db_threshold} AS threshold, max(second) AS stamp
    FROM timed GROUP BY window_begin
    UNION ALL
    SELECT 'device#' || coalesce(device_token, 'None'), device_token IS NULL, window_begin,
           count(*), {device_threshold}, max(second)
    FROM timed GROUP BY window_begin, device_token
), breakers AS (
    SELECT id, no_token, window_begin, window_begin + {length} AS window_end, accumulate,
           accumulate > threshold AS is_over_threshold,
           stamp AS create_timestamp, stamp + 300 AS expired_at
    FROM tallies
)"""


WITH_BREAKERS = with_breakers()

# Stored state with its timestamp strings cast to BIGINT.
TYPED_STATE = """(
    SELECT id,
           try_cast(regexp_extract(window_begin, '^[0-9]{1,18}$') AS BIGINT) AS window_begin,
           try_cast(regexp_extract(window_end, '^[0-9]{1,18}$') AS BIGINT) AS window_end,
           accumulate,
           is_over_threshold,
           try_cast(regexp_extract(create_timestamp, '^[0-9]{1,18}$') AS BIGINT)
               AS create_timestamp,
           try_cast(regexp_extract(expired_at, '^[0-9]{1,18}$') AS BIGINT) AS expired_at
    FROM breaker_state
)"""

# Write log with its timestamps converted to epoch seconds.
TYPED_WRITES = """(
    SELECT write_id, run_id, batch_no, id,
           epoch_us(window_begin) // 1000000 AS window_begin,
           epoch_us(window_end) // 1000000 AS window_end,
           accumulate,
           is_over_threshold,
           epoch_us(create_timestamp) // 1000000 AS stamp
    FROM state_writes
)"""


def _parse_setting_sql(name: str) -> str:
    raw_value_sql = f"(saved -> '$.{name}')::VARCHAR"
    return f"try_cast(regexp_extract({raw_value_sql}, '^[1-9][0-9]*$') AS INTEGER) AS {name}"


# Saved settings with their four parsed values and first validation error, if any.
PARSED_SETTINGS = f"""(
    SELECT settings_version, saved_at,
           {_parse_setting_sql("trigger_interval_sec")},
           {_parse_setting_sql("window_size_minute")},
           {_parse_setting_sql("db_threshold")},
           {_parse_setting_sql("device_threshold")},
           CASE WHEN json_type(saved) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN trigger_interval_sec IS NULL THEN 'trigger_interval_sec'
                WHEN window_size_minute IS NULL THEN 'window_size_minute'
                WHEN db_threshold IS NULL THEN 'db_threshold'
                WHEN device_threshold IS NULL THEN 'device_threshold' END AS problem
    FROM (SELECT *, try_cast(settings_json AS JSON) AS saved FROM job_settings)
)"""
