"""Event-time device counts, kept up to date with one incremental run per day."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import fetch_date, is_on_days, period_begin, utc_date
from ratebreaker.operators.breaker import is_over_threshold
from ratebreaker.operators.messages import filter_device_messages
from ratebreaker.storage.commits import ConcurrentWriteError
from ratebreaker.storage.scratch import materialize
from ratebreaker.storage.tables import ROWS, DayPartitionedTables

_DAY = DayPartitionedTables.DAY_COLUMN
_GROUP_KEYS = ("device_token", "window_begin")
_FINISHED_DAYS = "finished_days"


class DailyCounts:
    """A count table partitioned by event day and merged incrementally, one fetch day at a time.

    Late records update earlier windows and their flags. A run rewrites only the affected
    partitions. The counts and the fetch day's completion marker are committed atomically, so no
    day is counted twice. The window size and threshold are fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        limits: Limits = DEFAULT_LIMITS,
    ) -> None:
        properties = {
            "window_seconds": limits.window_seconds,
            "threshold": limits.device_threshold,
        }
        self.table = DayPartitionedTables(spark, path, properties)
        self.limits = limits

    def finished_days(self) -> list[date]:
        """Return the fetch days that have been merged, oldest first."""
        return sorted(
            map(date.fromisoformat, self.table.notes().get(_FINISHED_DAYS, []))
        )

    def read(self) -> DataFrame:
        """Return the count, flag, `first_count` and number of `revisions` per device and window."""
        return self.table.read()

    def catch_up(self, records: DataFrame, before: date | None = None) -> list[date]:
        """Merge the pending fetch days, oldest first, and return them.

        Includes days missed by earlier runs. Days on or after `before` are deferred. It defaults
        to today in UTC, for which records are still arriving.
        """
        is_before_cutoff = F.col("fetched_at") < _utc_midnight(
            before or datetime.now(UTC).date()
        )
        records = records.filter(
            is_before_cutoff & ~is_on_days("fetched_at", self.finished_days())
        )

        # Count all pending days in a single scan of the records.
        pending_counts = materialize(self._count(records), "daily-counts", "fetch_date")
        if not self.table.numbers():
            with self.table.update() as txn:
                self.table.replace_days(
                    txn, ROWS, self._merged(pending_counts.limit(0))
                )
        # Collect only one row per fetch day, listing the event days it affects.
        event_days = F.collect_set(utc_date(F.col("window_begin")))
        batches = sorted(pending_counts.groupBy("fetch_date").agg(event_days).collect())
        for fetch_day, affected_days in batches:
            new_counts = pending_counts.filter(F.col("fetch_date") == fetch_day)
            with self.table.update() as txn:
                finished_days = txn.notes.get(_FINISHED_DAYS, [])
                if fetch_day.isoformat() in finished_days:
                    raise ConcurrentWriteError(
                        f"another run has merged {fetch_day} meanwhile"
                    )
                txn.notes[_FINISHED_DAYS] = [*finished_days, fetch_day.isoformat()]
                combined = new_counts.unionByName(
                    self.table.read(days=affected_days), allowMissingColumns=True
                )
                self.table.replace_days(txn, ROWS, self._merged(combined))
        return [fetch_day for fetch_day, _ in batches]

    def _count(self, records: DataFrame) -> DataFrame:
        messages = filter_device_messages(
            records.filter(F.col("event_time").isNotNull())
        )
        window_begin = period_begin("event_time", self.limits.window_seconds).alias(
            "window_begin"
        )
        null_bigint = F.lit(None).cast("bigint")
        return messages.groupBy(fetch_date(), "device_token", window_begin).agg(
            F.count("*").alias("accumulate"),
            null_bigint.alias("first_count"),
            null_bigint.alias("revisions"),
        )

    def _merged(self, counts: DataFrame) -> DataFrame:
        """Sum the stored and new counts per device and window. Either may be missing."""
        revisions = F.coalesce(F.max("revisions"), F.lit(0)) + F.count("*") - 1
        merged = counts.groupBy(*_GROUP_KEYS).agg(
            F.coalesce(F.max("first_count"), F.sum("accumulate")).alias("first_count"),
            F.sum("accumulate").alias("accumulate"),
            revisions.alias("revisions"),
        )
        threshold_flag = is_over_threshold(self.limits.device_threshold)
        day = utc_date(F.col("window_begin")).alias(_DAY)
        return merged.select(
            *_GROUP_KEYS, "accumulate", threshold_flag, "first_count", "revisions", day
        )


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
