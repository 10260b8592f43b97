"""Maintenance jobs for the state table and its write log.

Each job atomically publishes a new snapshot under `output` without modifying its input. Readers
see either the previous snapshot or the new one, even if a job is interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.operators import state
from ratebreaker.storage.tables import Snapshots

TYPED_STATE = "state"
QUARANTINE = "quarantine"


def upsert_writes(
    stored: DataFrame, writes: DataFrame, output: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Upsert logged writes into stored state, skipping stale ones. Returns the published table."""
    merged = state.apply_writes(stored, writes, limits)
    return Snapshots(stored.sparkSession, output).publish(merged)


def purge_expired(stored: DataFrame, output: str, as_of: int) -> DataFrame:
    """Publish the state without the rows that have expired by the epoch second `as_of`.

    Rows without a parseable expiry are kept. Returns the status of every row, including purged ones.
    """
    Snapshots(stored.sparkSession, output).publish(
        state.filter_unexpired(stored, as_of)
    )
    return state.get_expiry_status(stored, as_of)


def compact_log(writes: DataFrame, output: str) -> DataFrame:
    """Compact the log to the last write per run, breaker and window. Returns the published log."""
    return Snapshots(writes.sparkSession, output).publish(state.compact_writes(writes))


def migrate_state(
    stored: DataFrame, output: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Write usable rows to `TYPED_STATE`, and rejected rows with their raw values to `QUARANTINE`.

    Returns all written rows in the typed schema, with their `status`.
    """
    columns = [*state.STATE_COLUMNS, "status"]
    tables = Snapshots(stored.sparkSession, output)
    with tables.transaction() as txn:
        txn.split(
            state.migrate(stored, limits),
            F.when(F.col("status") == "rejected", QUARANTINE).otherwise(TYPED_STATE),
            {TYPED_STATE: columns, QUARANTINE: [*columns, "stored"]},
        )
    return txn.read(TYPED_STATE).unionByName(txn.read(QUARANTINE).select(*columns))
