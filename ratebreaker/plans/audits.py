"""State store audits based on the write log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.analytics import write_audit
from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.plans.common import EXPORTED_AT, TYPED_STATE, TYPED_WRITES
from ratebreaker.sources.tables import read_table

_WITH_WRITES = f"""
WITH writes AS {TYPED_WRITES}, effective AS (
    SELECT * FROM writes QUALIFY write_id = min(write_id) OVER (PARTITION BY id, stamp)
)"""


def rejected_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return writes rejected because their timestamp is not newer, and flag any lost trips."""
    return write_audit.rejected_writes(read_table(spark, data_dir, "state_writes"))


REJECTED_WRITES_SQL = f"""{_WITH_WRITES}, guarded AS (
    SELECT *, stamp <= max(stamp) OVER (PARTITION BY id ORDER BY write_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS refused
    FROM writes
)
SELECT lost.write_id, lost.id, kept.write_id AS blocked_by,
       kept.stamp - lost.stamp AS seconds_behind,
       CASE WHEN kept.stamp = lost.stamp THEN 'same_second' ELSE 'stale' END AS reason,
       lost.is_over_threshold AND NOT kept.is_over_threshold AS lost_trip
FROM (SELECT * FROM guarded WHERE refused) AS lost
ASOF JOIN (SELECT * FROM guarded WHERE refused IS NOT TRUE) AS kept
    ON lost.id = kept.id AND lost.write_id > kept.write_id
"""


def breaker_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each breaker's `is_over_threshold` was unchanged."""
    return write_audit.breaker_transitions(read_table(spark, data_dir, "state_writes"))


BREAKER_TRANSITIONS_SQL = f"""{_WITH_WRITES}
SELECT id, min(stamp) AS valid_from,
       lead(min(stamp)) OVER (PARTITION BY id ORDER BY min(stamp)) AS valid_to,
       is_over_threshold, count(*) AS writes, max(accumulate) AS peak_accumulate
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY stamp)
                - row_number() OVER (PARTITION BY id, is_over_threshold ORDER BY stamp) AS period
      FROM effective)
GROUP BY id, is_over_threshold, period
"""


def breaker_open_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each breaker was open (blocking traffic) per day."""
    return write_audit.breaker_open_time(read_table(spark, data_dir, "state_writes"))


BREAKER_OPEN_TIME_SQL = f"""{_WITH_WRITES}, open_seconds AS (
    SELECT id, unnest(range(stamp, least(next_stamp, stamp + 300))) AS second
    FROM (SELECT *, lead(stamp) OVER (PARTITION BY id ORDER BY stamp) AS next_stamp FROM effective)
    WHERE is_over_threshold
), stretches AS (
    SELECT id, make_timestamp(second * 1000000)::DATE AS open_date, stretch, count(*) AS seconds
    FROM (SELECT *, second - row_number() OVER (PARTITION BY id ORDER BY second) AS stretch
          FROM open_seconds)
    GROUP BY ALL
)
SELECT id, open_date, sum(seconds)::BIGINT AS open_seconds, max(seconds) AS longest_open_seconds
FROM stretches GROUP BY id, open_date
"""


def gate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each downstream check against the breaker state as of its request time."""
    checks_df = read_table(spark, data_dir, "gate_checks")
    return write_audit.gate_decisions(
        checks_df, read_table(spark, data_dir, "state_writes")
    )


GATE_DECISIONS_SQL = f"""{_WITH_WRITES}, checks AS (
    SELECT DISTINCT check_id, 'db' AS global_id,
           'device#' || coalesce(device_token, 'None') AS device_id,
           epoch_us(asked_at) // 1000000 AS asked
    FROM gate_checks
)
SELECT check_id,
       (overall.is_over_threshold AND asked < overall.stamp + 300) IS TRUE AS global_open,
       (device.is_over_threshold AND asked < device.stamp + 300) IS TRUE AS device_open,
       device.write_id AS device_write_id,
       NOT (global_open OR device_open) AS allowed
FROM checks
ASOF LEFT JOIN effective AS overall ON overall.id = global_id AND overall.stamp <= asked
ASOF LEFT JOIN effective AS device ON device.id = device_id AND device.stamp <= asked
"""


def global_device_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the global count with the sum of device counts for each run and window."""
    return write_audit.reconcile_counts(read_table(spark, data_dir, "state_writes"))


GLOBAL_DEVICE_RECONCILIATION_SQL = f"""{_WITH_WRITES}, finals AS (
    SELECT run_id, window_begin, id, max(accumulate) AS total,
           starts_with(id, 'device#') AND id <> 'device#None' AS is_device
    FROM writes GROUP BY ALL
)
SELECT run_id, window_begin, max(total) FILTER (id = 'db') AS db_count,
       coalesce(sum(total) FILTER (is_device), 0)::BIGINT AS device_sum,
       count(*) FILTER (is_device) AS devices, db_count - device_sum AS difference,
       CASE WHEN db_count IS NULL THEN 'no_global'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM finals GROUP BY run_id, window_begin
"""


def state_export_audit(
    spark: SparkSession, data_dir: str, exported_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Validate each exported state row against the write log."""
    state_df = read_table(spark, data_dir, "breaker_state")
    writes_df = read_table(spark, data_dir, "state_writes")
    return write_audit.audit_export(state_df, writes_df, int(exported_at.timestamp()))


STATE_EXPORT_AUDIT_SQL = f"""{_WITH_WRITES}, logged AS (
    SELECT * FROM effective WHERE stamp <= {int(EXPORTED_AT.timestamp())}
    QUALIFY stamp = max(stamp) OVER (PARTITION BY id)
)
SELECT id, create_timestamp AS stored_stamp, stamp AS logged_stamp,
       CASE WHEN exported.id IS NULL THEN 'missing'
            WHEN logged.id IS NULL THEN 'unlogged'
            WHEN create_timestamp IS NULL THEN 'unreadable'
            WHEN create_timestamp < stamp THEN 'behind'
            WHEN create_timestamp > stamp THEN 'ahead'
            WHEN exported.accumulate = logged.accumulate
                 AND exported.is_over_threshold = logged.is_over_threshold THEN 'ok'
            ELSE 'altered' END AS status
FROM {TYPED_STATE} AS exported FULL JOIN logged USING (id)
"""


def state_store_load(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count state store writes and unexpired rows per minute."""
    return write_audit.state_store_load(
        read_table(spark, data_dir, "state_writes"), limits
    )


STATE_STORE_LOAD_SQL = f"""{_WITH_WRITES}, written AS (
    SELECT stamp // 60 * 60 AS minute_begin, count(*) AS writes, count(DISTINCT id) AS ids,
           max(same_second) AS peak
    FROM (SELECT *, count(*) OVER (PARTITION BY stamp) AS same_second FROM writes) GROUP BY ALL
), live AS (
    SELECT minute_begin, count(DISTINCT id) AS ids
    FROM (SELECT id, stamp, stamp // 60 * 60 + unnest(range(0, 360, 60)) AS minute_begin
          FROM writes)
    WHERE stamp > minute_begin + 60 - 300 GROUP BY minute_begin
)
SELECT minute_begin, coalesce(writes, 0) AS writes, coalesce(written.ids, 0) AS written_ids,
       coalesce(peak, 0) AS peak_second_writes, live.ids AS live_ids
FROM live LEFT JOIN written USING (minute_begin)
"""


def run_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's missing and replayed batches, pauses, and breakers that stopped early."""
    return write_audit.run_health(read_table(spark, data_dir, "state_writes"))


RUN_HEALTH_AUDIT_SQL = """
WITH batches AS (
    SELECT run_id, if(id = 'db', 'db', 'device') AS scope, batch_no, count(*) AS written,
           count(DISTINCT create_timestamp) AS stamps,
           epoch_us(min(create_timestamp)) // 1000000 AS began
    FROM state_writes GROUP BY ALL
), paused AS (
    SELECT *, began - lag(began) OVER (PARTITION BY run_id, scope ORDER BY began) AS pause
    FROM batches
)
SELECT run_id, scope, coalesce(sum(written), 0)::BIGINT AS writes, count(batch_no) AS batches,
       coalesce(max(batch_no) FILTER (batch_no >= 0) + 1 - count(*) FILTER (batch_no >= 0), 0)
           AS missing_batches,
       count(*) FILTER (stamps > 1) AS replayed_batches, max(pause) AS longest_pause_sec,
       max(began) AS last_batch_at,
       max(max(began)) OVER (PARTITION BY run_id) - max(began) AS stopped_early_sec
FROM (SELECT DISTINCT run_id, unnest(['db', 'device']) AS scope FROM batches)
LEFT JOIN paused USING (run_id, scope)
GROUP BY run_id, scope
"""
