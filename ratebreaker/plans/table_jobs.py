"""Jobs that build and maintain tables and validate the saved settings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.batch import intake, state_upkeep
from ratebreaker.batch.backfill import HISTORY, backfill
from ratebreaker.batch.daily_counts import DailyCounts
from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.operators.settings import validate_settings
from ratebreaker.operators.state import to_typed_writes
from ratebreaker.plans.common import (
    EXPORTED_AT,
    PARSED_SETTINGS,
    TYPED_STATE,
    TYPED_WRITES,
    WITH_MESSAGES,
    new_output_path,
    with_breakers,
)
from ratebreaker.sources.streams import WriteLogSource
from ratebreaker.sources.tables import read_records, read_table, table_path
from ratebreaker.streaming.job import DRAIN_ALL
from ratebreaker.streaming.state_merge import StateMerger

_SWEEP_SECOND = int(EXPORTED_AT.timestamp())


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate every saved settings version."""
    return validate_settings(read_table(spark, data_dir, "job_settings"))


SETTINGS_VALIDATION_SQL = f"""
SELECT settings_version, trigger_interval_sec, window_size_minute,
       db_threshold::BIGINT AS db_threshold, device_threshold::BIGINT AS device_threshold,
       problem, problem IS NULL AS is_valid,
       settings_version = max(settings_version) OVER () AS is_current
FROM {PARSED_SETTINGS}
"""


def breaker_backfill(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Backfill the global and device breaker history by event time, partitioned by day."""
    source_path = table_path(data_dir, "stream_records")
    return backfill(
        spark, source_path, new_output_path(spark, "backfill"), limits
    ).read(HISTORY)


_DATED = """
    SELECT device_token, epoch_us(event_time) // 1000000 AS second
    FROM records WHERE event_time IS NOT NULL"""

BREAKER_BACKFILL_SQL = f"{with_breakers(_DATED)} SELECT * FROM breakers"


def daily_count_merge(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the event-time count table with one incremental run per recorded day."""
    table = DailyCounts(spark, new_output_path(spark, "count-table"), limits)
    table.catch_up(read_records(spark, data_dir), before=date.max)
    return table.read()


DAILY_COUNT_MERGE_SQL = f"""{WITH_MESSAGES}
SELECT device_token, event_window AS window_begin, sum(added)::BIGINT AS accumulate,
       sum(added) > 10 AS is_over_threshold, min_by(added, fetch_date) AS first_count,
       count(*) - 1 AS revisions
FROM (SELECT device_token, event_window, fetch_date, count(*) AS added
      FROM messages WHERE event_time IS NOT NULL GROUP BY ALL)
GROUP BY device_token, event_window
"""


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into valid and quarantine tables and return the quarantined records."""
    tables = intake.quarantine_payloads(
        read_records(spark, data_dir), new_output_path(spark, "intake")
    )
    return tables.read(intake.QUARANTINE).select(
        "record_id", "sender_key", "reason", "payload"
    )


PAYLOAD_QUARANTINE_SQL = rf"""{WITH_MESSAGES}
SELECT record_id, sender_key,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN body IS NULL THEN 'not_object'
            WHEN device_token IS NULL THEN 'no_token'
            WHEN json_type(body, '$.device_token') <> 'VARCHAR' THEN 'token_type'
            WHEN device_token = '' THEN 'empty_token'
            WHEN json_type(body, '$.data') NOT IN ('NULL', 'ARRAY')
                 OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.data[*]'))
                THEN 'data_type' END AS reason,
       payload
FROM records WHERE reason IS NOT NULL
"""


def two_level_admission(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Enforce both thresholds as quotas and count the outcomes per device and window."""
    tables = intake.admit(
        read_records(spark, data_dir), new_output_path(spark, "admission"), limits
    )
    return intake.admission_summary(tables, limits)


TWO_LEVEL_ADMISSION_SQL = f"""{WITH_MESSAGES}, by_device AS (
    SELECT *, row_number() OVER (PARTITION BY window_begin, device_token
                                 ORDER BY micros, record_id) <= 10 AS passes
    FROM messages
), by_window AS (
    SELECT *, row_number() OVER (PARTITION BY window_begin, passes
                                 ORDER BY micros, record_id) <= 100 AS fits
    FROM by_device
)
SELECT device_token, window_begin, count(*) FILTER (passes AND fits) AS admitted,
       count(*) FILTER (NOT passes) AS shed_by_device,
       count(*) FILTER (passes AND NOT fits) AS shed_by_global
FROM by_window GROUP BY device_token, window_begin
"""


def state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged writes into the state table, updating a row only if the timestamp is newer."""
    stored_state = read_table(spark, data_dir, "breaker_state")
    writes = read_table(spark, data_dir, "state_writes")
    return state_upkeep.upsert_writes(
        stored_state, writes, new_output_path(spark, "stored-state")
    )


STATE_UPSERT_SQL = f"""
SELECT * EXCLUDE (write_id)
FROM (SELECT *, NULL AS write_id FROM breaker_state
      UNION ALL
      SELECT id, window_begin::VARCHAR, window_end::VARCHAR, accumulate, is_over_threshold,
             stamp::VARCHAR, (stamp + 300)::VARCHAR, write_id
      FROM {TYPED_WRITES})
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY create_timestamp DESC NULLS LAST, write_id NULLS FIRST) = 1
"""


def state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logged writes into the typed state table, keeping the latest window per breaker."""
    job = StateMerger(spark, new_output_path(spark, "state-merge"))
    job.seed(read_table(spark, data_dir, "breaker_state"))
    job.run(WriteLogSource(table_path(data_dir, "state_writes")), DRAIN_ALL)
    return job.result()


STATE_UPSERT_STREAM_SQL = f"""
SELECT *
FROM (SELECT *, NULL::BIGINT AS write_id FROM {TYPED_STATE}
      UNION ALL
      SELECT id, window_begin, window_end, accumulate, is_over_threshold, stamp, stamp + 300,
             write_id
      FROM {TYPED_WRITES})
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY window_begin DESC NULLS LAST, accumulate DESC NULLS LAST,
             create_timestamp DESC NULLS LAST, write_id NULLS FIRST) = 1
"""


def state_expiry(
    spark: SparkSession, data_dir: str, sweep_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Purge expired state rows and return every row's status as of `sweep_at`."""
    stored_state = read_table(spark, data_dir, "breaker_state")
    return state_upkeep.purge_expired(
        stored_state, new_output_path(spark, "sweep"), int(sweep_at.timestamp())
    )


STATE_EXPIRY_SQL = f"""
SELECT id, expired_at,
       CASE WHEN expired_at IS NULL THEN 'undated'
            WHEN expired_at > {_SWEEP_SECOND} THEN 'live' ELSE 'expired' END AS status,
       CASE WHEN status = 'live' THEN expired_at - {_SWEEP_SECOND} END AS seconds_left,
       status = 'live' AND is_over_threshold IS TRUE AS is_blocking
FROM {TYPED_STATE}
"""


def legacy_state_migration(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Migrate the string-typed state table, repairing or quarantining malformed rows."""
    stored_state = read_table(spark, data_dir, "breaker_state")
    return state_upkeep.migrate_state(
        stored_state, new_output_path(spark, "migration"), limits
    )


LEGACY_STATE_MIGRATION_SQL = f"""
SELECT id, window_begin,
       CASE WHEN bad_end THEN window_begin + 600 ELSE window_end END AS window_end,
       accumulate, is_over_threshold, create_timestamp,
       CASE WHEN bad_expiry THEN create_timestamp + 300 ELSE expired_at END AS expired_at,
       CASE WHEN NOT usable THEN 'rejected'
            WHEN bad_end OR bad_expiry THEN 'repaired' ELSE 'ok' END AS status
FROM (SELECT *,
             window_begin IS NOT NULL AND create_timestamp IS NOT NULL
                 AND accumulate IS NOT NULL AND is_over_threshold IS NOT NULL
                 AND (id = 'db' OR starts_with(id, 'device#')) AS usable,
             usable AND (window_end > window_begin) IS NOT TRUE AS bad_end,
             usable AND expired_at IS NULL AS bad_expiry
      FROM {TYPED_STATE})
"""


def changelog_compaction(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compact the write log to the latest record per run, breaker and window."""
    writes = read_table(spark, data_dir, "state_writes")
    compacted = state_upkeep.compact_log(writes, new_output_path(spark, "compaction"))
    return to_typed_writes(compacted, limits).select(
        "run_id",
        "id",
        "window_begin",
        "write_id",
        "batch_no",
        "accumulate",
        "is_over_threshold",
        "create_timestamp",
        "superseded",
    )


CHANGELOG_COMPACTION_SQL = f"""
SELECT run_id, id, window_begin, write_id, batch_no, accumulate, is_over_threshold,
       stamp AS create_timestamp, count(*) OVER same_record - 1 AS superseded
FROM {TYPED_WRITES} WINDOW same_record AS (PARTITION BY run_id, id, window_begin)
QUALIFY row_number() OVER (same_record ORDER BY batch_no DESC, write_id DESC) = 1
"""
