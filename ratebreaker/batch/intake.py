"""Validation and admission control jobs. Each routes every record to exactly one output table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import period_begin
from ratebreaker.operators.messages import validate_records, with_token
from ratebreaker.operators.prefix_sums import with_totals_before
from ratebreaker.storage.scratch import materialize
from ratebreaker.storage.tables import Snapshots

MESSAGES = "messages"
QUARANTINE = "quarantine"
ADMITTED = "admitted"
SHED = "shed"
NO_TOKEN = "no_token"

_CANDIDATES = "candidates"
_GROUP = ["device_token", "window_begin"]
_POSITION = ["_file", "_row"]
_ARRIVAL = ["fetched_at", "record_id", *_POSITION]

# Resolution of a window's quota cutoff time. Affects performance only, never results.
_STEPS_PER_WINDOW = 100


def quarantine_payloads(records: DataFrame, output: str) -> Snapshots:
    """Write decoded valid records to `MESSAGES`, and invalid ones with a reason to `QUARANTINE`."""
    envelope_cols = [name for name in records.columns if name != "payload"]
    columns = {
        MESSAGES: [*envelope_cols, "device_token", "data"],
        QUARANTINE: [*envelope_cols, "reason", "payload"],
    }
    is_invalid = F.col("reason").isNotNull()
    validated = validate_records(records).withColumn(
        "payload", F.when(is_invalid, F.col("payload"))
    )
    tables = Snapshots(records.sparkSession, output)
    with tables.transaction() as txn:
        txn.split(
            validated, F.when(is_invalid, QUARANTINE).otherwise(MESSAGES), columns
        )
    return tables


def admit(
    records: DataFrame, output: str, limits: Limits = DEFAULT_LIMITS
) -> Snapshots:
    """Enforce both thresholds as quotas, and write the records to `ADMITTED` or `SHED`.

    Within each window, the device quota and then the global quota are applied in arrival order.
    Records without a device token count toward neither and go to `NO_TOKEN`. Aggregate counts give
    a cutoff by which a window's quota is guaranteed to be exhausted, and later records are shed on
    read. Only the remaining *candidates* are ranked and shuffled.

    `records` must be read from Parquet, because file path and row index distinguish duplicates.
    """
    position_cols = {
        "_file": F.xxhash64("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    window_begin = period_begin("fetched_at", limits.window_seconds)
    messages = with_token(
        records.withColumns({**position_cols, "window_begin": window_begin})
    )
    has_token = F.col("device_token").isNotNull()

    cutoffs = materialize(
        _find_over_quota_windows(messages.filter(has_token), limits), "full-windows"
    )
    is_past_cutoff = F.unix_seconds("fetched_at") >= F.col("_full_by")
    destination = (
        F.when(~has_token, NO_TOKEN).when(is_past_cutoff, SHED).otherwise(_CANDIDATES)
    )
    # Split outputs share a schema, so populate the row index only for candidates to save space.
    row_index = F.when(destination == _CANDIDATES, F.col("_row"))
    columns = [*records.columns, *_GROUP]
    tables = Snapshots(records.sparkSession, output)
    with tables.transaction() as txn:
        txn.split(
            messages.join(cutoffs, "window_begin", "left").withColumn(
                "_row", row_index
            ),
            destination,
            {
                NO_TOKEN: columns,
                SHED: columns,
                _CANDIDATES: [*columns, *_POSITION, "_full_by"],
            },
        )
        candidates = txn.read(_CANDIDATES)
        txn.split(
            candidates.join(
                _select_admitted_positions(candidates, limits), _POSITION, "left"
            ),
            F.when(F.col("place").isNotNull(), ADMITTED).otherwise(SHED),
            {ADMITTED: columns, SHED: columns},
        )
        txn.drop(_CANDIDATES)
    return tables


def _find_over_quota_windows(messages: DataFrame, limits: Limits) -> DataFrame:
    """Return windows over the global quota, with an epoch second `_full_by` by which it is exhausted.

    The cutoff is conservative: a device's first message always passes its limit, and all its other
    passing messages have arrived by the time of its last one.
    """
    step_seconds = math.ceil(limits.window_seconds / _STEPS_PER_WINDOW)
    step_end = period_begin("fetched_at", step_seconds) + step_seconds
    devices = messages.groupBy(*_GROUP).agg(
        F.min(step_end).alias("first"),
        F.max(step_end).alias("last"),
        F.least(F.count("*"), F.lit(limits.device_threshold)).alias("passed"),
    )
    guaranteed_counts = devices.selectExpr(
        "window_begin", "stack(2, first, 1L, last, passed - 1) AS (time, n)"
    )
    running_total = F.sum(F.sum("n")).over(
        Window.partitionBy("window_begin").orderBy("time")
    )
    step_totals = guaranteed_counts.groupBy("window_begin", "time").agg(
        running_total.alias("so_far")
    )
    over_quota = step_totals.filter(F.col("so_far") > limits.db_threshold)
    return over_quota.groupBy("window_begin").agg(F.min("time").alias("_full_by"))


def _select_admitted_positions(candidates: DataFrame, limits: Limits) -> DataFrame:
    """Return the file position and rank (`place`) of each candidate within both quotas.

    Only key columns are ranked, in evenly sized blocks, so tasks stay balanced regardless of the
    thresholds.
    """

    def apply_quota(keys: DataFrame, group_keys: list[str], quota: int) -> DataFrame:
        ranked = with_totals_before(
            keys, _ARRIVAL, {"place": F.lit(1)}, within=group_keys
        )
        return materialize(ranked.filter(F.col("place") < quota), "keys")

    keys = candidates.select(*_GROUP, *_ARRIVAL, "_full_by")
    within_device_quota = apply_quota(keys, _GROUP, limits.device_threshold)
    # Records with a null fetch time share one window, which has no `_full_by` even when over quota.
    may_overflow = F.col("_full_by").isNotNull() | F.col("window_begin").isNull()
    within_global_quota = apply_quota(
        within_device_quota.filter(may_overflow), ["window_begin"], limits.db_threshold
    )
    return within_global_quota.unionByName(
        within_device_quota.filter(~may_overflow)
    ).select(*_POSITION, "place")


def admission_summary(tables: Snapshots, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count the records admitted, and those shed by each quota, per device and window."""
    admitted = tables.read(ADMITTED).withColumn("is_admitted", F.lit(True))
    combined = admitted.unionByName(tables.read(SHED), allowMissingColumns=True)
    passed_device_limit = F.least(F.count("*"), F.lit(limits.device_threshold))
    return combined.groupBy(*_GROUP).agg(
        F.count("is_admitted").alias("admitted"),
        (F.count("*") - passed_device_limit).alias("shed_by_device"),
        (passed_device_limit - F.count("is_admitted")).alias("shed_by_global"),
    )
