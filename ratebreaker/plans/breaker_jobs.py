"""Streaming circuit breaker plans covering normal operation, restarts and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import DEVICE_PREFIX
from ratebreaker.functions.time import DAY
from ratebreaker.operators.counts import Scope
from ratebreaker.operators.settings import get_current_settings
from ratebreaker.operators.state import (
    VERSION_BY_TIMESTAMP,
    STATE_COLUMNS,
    get_latest_records,
    to_stored_state,
    to_typed_state,
)
from ratebreaker.plans.common import (
    RESTART_AT,
    TYPED_STATE,
    WITH_BREAKERS,
    WITH_MESSAGES,
    new_output_path,
    read_traffic,
    run_replay_job,
    with_breakers,
)
from ratebreaker.session import estimate_task_count
from ratebreaker.sinks import folders
from ratebreaker.sinks.external import ExternalSink
from ratebreaker.sources.replay import Replay
from ratebreaker.sources.streams import FileSource
from ratebreaker.sources.tables import SCHEMAS, read_records, read_table, table_path
from ratebreaker.storage.scratch import create_scratch_folder
from ratebreaker.streaming.archive import RawArchive
from ratebreaker.streaming.breaker import BreakerJob, open_state, run_circuit_breaker
from ratebreaker.streaming.drills import (
    feed_replay,
    replay_options,
    replay_records,
    replay_with_failed_write,
)
from ratebreaker.streaming.event_time import EventTimeBreaker
from ratebreaker.streaming.job import DRAIN_ALL
from ratebreaker.streaming.notifier import WindowNotifier
from ratebreaker.streaming.running_updates import RunningUpdates
from ratebreaker.streaming.start_position import EARLIEST, StartPosition

WALL_CLOCK_LIMITS = Limits(window_seconds=60)

_RESTART_SECOND = int(RESTART_AT.timestamp())


def circuit_breaker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on all traffic with the current settings and return the stored state."""
    settings = get_current_settings(read_table(spark, data_dir, "job_settings"))
    output_path = new_output_path(spark, "circuit-breaker")
    state_path = f"{output_path}/state"
    open_state(spark, state_path).upsert(
        to_typed_state(read_table(spark, data_dir, "breaker_state"))
    )
    with Replay(read_traffic(spark, data_dir)) as replay:
        run_circuit_breaker(
            spark,
            job_name="circuit-breaker",
            source=replay,
            settings=settings,
            state_path=state_path,
            checkpoint_root=output_path,
            live=False,
            options=replay_options(replay),
        )
    return open_state(spark, state_path).read()


def _current(setting_name: str) -> str:
    latest_settings_sql = "max_by(settings_json, settings_version)"
    return f"(SELECT ({latest_settings_sql} ->> '{setting_name}')::BIGINT FROM job_settings)"


_WITH_CURRENT_BREAKERS = with_breakers(
    length=f"(60 * {_current('window_size_minute')})",
    db_threshold=_current("db_threshold"),
    device_threshold=_current("device_threshold"),
)

CIRCUIT_BREAKER_JOB_SQL = f"""{_WITH_CURRENT_BREAKERS}
SELECT * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM {TYPED_STATE}
      UNION ALL
      SELECT * EXCLUDE (no_token), false FROM breakers)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY create_timestamp DESC NULLS LAST, accumulate DESC NULLS LAST, is_stored DESC) = 1
"""


def outside_delivery_job(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the breakers and summarize their deliveries to a key-value store and a subscriber."""
    output_dir = create_scratch_folder(spark, "delivery")
    store_dir = output_dir / "store"
    subscriber_dir = output_dir / "subscriber"
    mirror, subscriber = (
        ExternalSink.named(folders.CONNECT, sink_dir.uri)
        for sink_dir in (store_dir, subscriber_dir)
    )
    job = BreakerJob(
        spark, (output_dir / "job").path, limits, mirror=mirror, subscriber=subscriber
    )
    replay_records(read_traffic(spark, data_dir), job)

    delivered_df = to_typed_state(
        folders.read_delivered_rows(store_dir, SCHEMAS["breaker_state"])
    )
    message_col = F.from_json("message", "begin STRING, count BIGINT")
    notification_totals_df = (
        folders.read_delivered_rows(subscriber_dir, "id STRING, message STRING")
        .groupBy("id", message_col["begin"])
        .agg(F.max(message_col["count"]).alias("count"))
        .groupBy("id")
        .agg(
            F.count("*").alias("notified_windows"),
            F.sum("count").alias("notified_messages"),
        )
    )
    latest_state_df = to_stored_state(
        get_latest_records(delivered_df, ["id"], VERSION_BY_TIMESTAMP)
    )
    return latest_state_df.join(notification_totals_df, "id", "left").fillna(
        0, notification_totals_df.columns[1:]
    )


OUTSIDE_DELIVERY_JOB_SQL = f"""{WITH_BREAKERS}, notified AS (
    SELECT id, count(*) AS windows, sum(greatest_count)::BIGINT AS messages
    FROM (SELECT id, max(accumulate) AS greatest_count FROM breakers GROUP BY id, window_begin)
    WHERE id <> 'db' GROUP BY id
)
SELECT id, window_begin::VARCHAR AS window_begin, window_end::VARCHAR AS window_end, accumulate,
       is_over_threshold, create_timestamp::VARCHAR AS create_timestamp,
       expired_at::VARCHAR AS expired_at,
       coalesce(windows, 0) AS notified_windows, coalesce(messages, 0) AS notified_messages
FROM breakers LEFT JOIN notified USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY breakers.create_timestamp DESC, accumulate DESC) = 1
"""


def global_breaker_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run only the global breaker and return the latest record for each window."""
    job = BreakerJob(
        spark, new_output_path(spark, "global-breaker"), limits, scope=Scope.GLOBAL
    )
    return run_replay_job(read_traffic(spark, data_dir), job).select(*STATE_COLUMNS)


GLOBAL_BREAKER_STREAM_SQL = f"""{WITH_BREAKERS}
SELECT * EXCLUDE (no_token) FROM breakers WHERE id = 'db'
"""


def device_breaker_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run only the device breakers and return the latest record for each device and window."""
    job = BreakerJob(
        spark, new_output_path(spark, "device-breaker"), limits, scope=Scope.DEVICE
    )
    return run_replay_job(read_traffic(spark, data_dir), job).drop("threshold_used")


DEVICE_BREAKER_STREAM_SQL = f"{WITH_BREAKERS} SELECT * FROM breakers WHERE id <> 'db'"


def batch_sink(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Replay one micro-batch per non-empty UTC day and return the breaker's changelog."""
    job = BreakerJob(spark, new_output_path(spark, "changelog"), limits)
    with Replay(read_traffic(spark, data_dir), stretch_seconds=DAY) as replay:
        feed_replay(replay, job)
    return job.changelog.read()


BATCH_SINK_SQL = f"""{WITH_BREAKERS}
SELECT dense_rank() OVER (ORDER BY window_begin // 86400) - 1 AS batch_id, *,
       if(id = 'db', 100, 10)::BIGINT AS threshold_used
FROM breakers
"""


def wall_clock_breaker_stream(
    spark: SparkSession, data_dir: str, limits: Limits = WALL_CLOCK_LIMITS
) -> DataFrame:
    """Run both breakers on wall-clock windows (1 minute by default) and return totals per id."""
    job = BreakerJob(
        spark, new_output_path(spark, "wall-clock"), limits, wall_clock=True
    )
    num_partitions = estimate_task_count(spark, read_records(spark, data_dir).count())
    source = FileSource(table_path(data_dir, "stream_records"))
    job.run(source, replace(DRAIN_ALL, state_partitions=num_partitions))
    return job.totals()


def checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = RESTART_AT,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Restart both breakers mid-window and return the counts at the stop and at the end."""
    output_path = new_output_path(spark, "resume")
    first_run = BreakerJob(spark, output_path, limits)
    second_run = BreakerJob(spark, output_path, limits)
    with Replay(read_traffic(spark, data_dir), pauses=[stop_at]) as replay:
        feed_replay(replay, first_run, until=stop_at)
        counts_at_stop_df = first_run.result().select(
            *first_run.keys, F.col("accumulate").alias("at_stop")
        )
        # The first restart has no new records and must be a no-op.
        feed_replay(replay, second_run, until=stop_at)
        feed_replay(replay, second_run)
    return (
        second_run.result()
        .join(counts_at_stop_df, list(second_run.keys), "left")
        .select(
            *second_run.keys,
            F.coalesce("at_stop", F.lit(0)).alias("count_at_stop"),
            "accumulate",
            "is_over_threshold",
        )
    )


CHECKPOINT_RESUME_SQL = f"""{WITH_MESSAGES}
SELECT 'db' AS id, false AS no_token, window_begin,
       count(device_token) FILTER (second < {_RESTART_SECOND}) AS count_at_stop,
       count(device_token) AS accumulate, count(device_token) > 100 AS is_over_threshold
FROM records GROUP BY window_begin
UNION ALL
SELECT 'device#' || coalesce(device_token, 'None'), device_token IS NULL, window_begin,
       count(*) FILTER (second < {_RESTART_SECOND}), count(*), count(*) > 10
FROM records GROUP BY window_begin, device_token
"""


def threshold_change_restart(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = RESTART_AT,
    new_threshold: int = 5,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Restart the device breaker with a new threshold, preserving counts in open windows."""
    first_run = BreakerJob(
        spark, new_output_path(spark, "new-threshold"), limits, scope=Scope.DEVICE
    )
    second_run = replace(
        first_run, limits=replace(limits, device_threshold=new_threshold)
    )
    with Replay(read_traffic(spark, data_dir), pauses=[restart_at]) as replay:
        feed_replay(replay, first_run, until=restart_at)
        feed_replay(replay, second_run)
    token_col = F.substr("id", F.lit(len(DEVICE_PREFIX) + 1)).alias("device_token")
    columns = [
        token_col,
        "window_begin",
        "accumulate",
        "threshold_used",
        "is_over_threshold",
    ]
    return second_run.result().filter(~F.col("no_token")).select(*columns)


THRESHOLD_CHANGE_RESTART_SQL = f"""{WITH_MESSAGES}
SELECT device_token, window_begin, count(*) AS accumulate,
       (CASE WHEN max(second) >= {_RESTART_SECOND} THEN 5 ELSE 10 END)::BIGINT AS threshold_used,
       accumulate > threshold_used AS is_over_threshold
FROM messages GROUP BY device_token, window_begin
"""


def failed_write_recovery(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Restart the job after a partial write failure and return the state with totals per id."""
    job = BreakerJob(spark, new_output_path(spark, "failed-write"), limits)
    replay_with_failed_write(read_traffic(spark, data_dir), job)
    totals_df = job.totals().select("id", F.col("messages").alias("total_messages"))
    return job.state.read().join(totals_df, "id")


FAILED_WRITE_RECOVERY_SQL = f"""{WITH_BREAKERS}
SELECT * EXCLUDE (no_token), (sum(accumulate) OVER (PARTITION BY id))::BIGINT AS total_messages
FROM breakers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY create_timestamp DESC, accumulate DESC) = 1
"""


def stream_start_position(
    spark: SparkSession,
    data_dir: str,
    launch: datetime = RESTART_AT,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare global counts when starting at `launch`, a minute earlier or the earliest record."""
    positions = [
        StartPosition("latest", launch),
        StartPosition("timestamp", launch - timedelta(minutes=1)),
        EARLIEST,
    ]
    jobs = {
        position: BreakerJob(
            spark, new_output_path(spark, position.kind), limits, scope=Scope.GLOBAL
        )
        for position in positions
    }
    with Replay(read_traffic(spark, data_dir, "event_time")) as replay:
        replay.feed(
            lambda: (
                job.start(replay, replay_options(replay, position))
                for position, job in jobs.items()
            )
        )
    columns = ["window_begin", "accumulate", "is_over_threshold"]
    result_dfs = [
        job.result().select(F.lit(position.kind).alias("start_position"), *columns)
        for position, job in jobs.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)


STREAM_START_POSITION_SQL = f"""{WITH_MESSAGES}
SELECT start_position, window_begin, count(device_token) AS accumulate,
       count(device_token) > 100 AS is_over_threshold
FROM (SELECT *, unnest(['latest', 'timestamp', 'earliest']) AS start_position FROM records)
WHERE CASE start_position
          WHEN 'latest' THEN epoch_us(event_time) // 1000000 >= {_RESTART_SECOND}
          WHEN 'timestamp' THEN epoch_us(event_time) // 1000000 >= {_RESTART_SECOND} - 60
          ELSE true END
GROUP BY start_position, window_begin
"""


def running_updates(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the running count of each updated breaker at 30-second intervals."""
    job = RunningUpdates(spark, new_output_path(spark, "running-updates"), limits)
    return run_replay_job(read_traffic(spark, data_dir), job)


RUNNING_UPDATES_SQL = f"""{WITH_MESSAGES}, ticks AS (
    SELECT 'db' AS id, false AS no_token, second // 30 * 30 + 30 AS tick_end, window_begin,
           100 AS threshold, count(device_token) AS added
    FROM records GROUP BY ALL
    UNION ALL
    SELECT 'device#' || coalesce(device_token, 'None'), device_token IS NULL,
           second // 30 * 30 + 30, window_begin, 10, count(*)
    FROM records GROUP BY ALL
)
SELECT id, no_token, tick_end, window_begin,
       (sum(added) OVER so_far)::BIGINT AS accumulate,
       sum(added) OVER so_far > threshold AS is_over_threshold
FROM ticks WINDOW so_far AS (PARTITION BY id, no_token, window_begin ORDER BY tick_end)
"""


def window_notifications(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the latest outbox notification for each device and window."""
    job = WindowNotifier(spark, new_output_path(spark, "notifications"), limits)
    return run_replay_job(read_traffic(spark, data_dir), job)


WINDOW_NOTIFICATIONS_SQL = f"""{WITH_BREAKERS}
SELECT id, no_token, window_begin,
       json_object('type', 'window_count',
                   'begin', strftime(make_timestamp(window_begin * 1000000), '%Y-%m-%dT%H:%M:%S'),
                   'end', strftime(make_timestamp(window_end * 1000000), '%Y-%m-%dT%H:%M:%S'),
                   'count', accumulate)::VARCHAR AS message
FROM breakers WHERE id <> 'db'
"""


def event_time_breaker_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run both breakers on event time, excluding late records."""
    job = EventTimeBreaker(spark, new_output_path(spark, "event-time"), limits)
    return run_replay_job(read_records(spark, data_dir), job)


_ON_TIME = """
    SELECT device_token, event_window AS second
    FROM records WHERE records.second < event_window + 600 + 300"""

EVENT_TIME_BREAKER_STREAM_SQL = f"""{with_breakers(_ON_TIME)}
SELECT id, no_token, window_begin, accumulate, is_over_threshold FROM breakers
"""


def late_records(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return records the event-time breaker rejects for a closed window or missing event time."""
    job = EventTimeBreaker(spark, new_output_path(spark, "late-records"), limits)
    replay_records(read_records(spark, data_dir), job)
    processing_time_col = F.unix_seconds("fetched_at").alias("processing_time")
    return job.diverted().select("record_id", processing_time_col, "reason")


LATE_RECORDS_SQL = f"""{WITH_MESSAGES}
SELECT record_id, second AS processing_time,
       CASE WHEN event_time IS NULL THEN 'undated' ELSE 'late' END AS reason
FROM records WHERE event_time IS NULL OR second >= event_window + 600 + 300
"""


def watermark(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Replay all traffic and return the windows not evicted from state, with their group counts."""
    job = BreakerJob(spark, new_output_path(spark, "watermark"), limits)
    with Replay(read_traffic(spark, data_dir)) as replay:
        job.run(replay, replace(replay_options(replay), idle_batches=True))
    return job.remembered_windows()


WATERMARK_SQL = f"""{WITH_BREAKERS}
SELECT window_begin, window_end, count(*) AS groups
FROM breakers WHERE window_end + 300 > (SELECT max(second) FROM records) GROUP BY ALL
"""


def _run_archive_job(spark: SparkSession, data_dir: str) -> RawArchive:
    job = RawArchive(spark, new_output_path(spark, "archive"))
    job.run(FileSource(table_path(data_dir, "stream_records")), DRAIN_ALL)
    return job


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from the stream source, with event time in epoch microseconds."""
    event_micros_col = F.unix_micros("event_time").alias("event_micros")
    return (
        _run_archive_job(spark, data_dir)
        .records()
        .select("record_id", event_micros_col, "payload")
    )


STREAM_SOURCE_SQL = """
SELECT record_id, epoch_us(event_time) AS event_micros, payload FROM stream_records
"""


def raw_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream by day and return statistics per day and shard."""
    return _run_archive_job(spark, data_dir).result()


RAW_STREAM_ARCHIVE_SQL = f"""{WITH_MESSAGES}
SELECT fetch_date, shard, count(*) AS records, count(*) - count(payload) AS null_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM records GROUP BY fetch_date, shard
"""
