"""Inactivity alerts for devices that have stopped sending messages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import require_positive
from ratebreaker.functions.time import DAY, MICROS, period_begin
from ratebreaker.operators.screening import bloom_semi_join
from ratebreaker.storage.commits import Commit, Transaction, read_commits
from ratebreaker.streaming.carried import Batch, StatefulBatchJob


@dataclass(kw_only=True)
class SilenceAlerts(StatefulBatchJob):
    """Emits an alert when event time is more than `silence_seconds` past a device's last
    message, and emits it again with `resumed_at` when the device resumes sending.

    The breaker cannot detect inactivity, because it only writes when messages arrive.

    Each batch writes state only for the devices it contains, and evaluates only those devices and
    any that time out. A full state snapshot is written every `snapshot_batches` batches.
    """

    silence_seconds: int = DAY
    snapshot_batches: int = 100

    carried_schemas = {"devices": "device_token STRING, last TIMESTAMP"}

    def __post_init__(self) -> None:
        require_positive(
            silence_seconds=self.silence_seconds, snapshot_batches=self.snapshot_batches
        )

    def result(self) -> DataFrame:
        """Return one row per inactivity gap. `resumed_at` is null until the device resumes."""
        by_gap = self.log.read("alerts").groupBy("device_token", "last_seen")
        return by_gap.agg(F.max("resumed_at").alias("resumed_at"))

    def _advance(self, batch: Batch, transaction: Transaction) -> None:
        # No gap within a period can exceed the timeout, so only its first and last messages matter.
        periods_df = batch.messages.groupBy(
            "device_token",
            period_begin("fetched_at", self.silence_seconds).alias("period"),
        ).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        state_df = batch.carried["devices"]
        if batch.earlier:
            state_df = read_commits(batch.earlier, "devices")
        updates_df = periods_df.select(*state_df.columns)
        if transaction.number % self.snapshot_batches == 0:
            updates_df = updates_df.union(state_df)
        transaction.write("devices", _get_last_seen(updates_df))

        batch_bounds = (batch.earlier_clock_micros, batch.clock_micros)
        previous_cutoff, cutoff = (
            F.timestamp_micros(F.lit(t - self.silence_seconds * MICROS))
            for t in batch_bounds
        )
        timed_out = (F.col("last") >= previous_cutoff) & (F.col("last") < cutoff)
        affected_df = batch.messages.unionByName(
            state_df.filter(timed_out), allowMissingColumns=True
        )
        last_seen_df = _get_last_seen(
            bloom_semi_join(state_df, affected_df, ["device_token"])
        )
        periods_df = periods_df.unionByName(last_seen_df, allowMissingColumns=True)

        window_spec = Window.partitionBy("device_token").orderBy("period")
        gaps_df = periods_df.withColumn("next", F.lead("first").over(window_spec))
        has_resumed = (
            F.unix_micros("next") - F.unix_micros("last")
            > self.silence_seconds * MICROS
        )
        alerts_df = gaps_df.filter(
            F.col("next").isNull() & timed_out | has_resumed
        ).select(
            "device_token",
            F.unix_seconds("last").alias("last_seen"),
            F.unix_seconds("next").alias("resumed_at"),
        )
        transaction.write("alerts", alerts_df)

    def _memory(
        self, latest_commit: Commit, older_commits: Iterator[Commit]
    ) -> Iterator[Commit]:
        return islice(older_commits, latest_commit.number % self.snapshot_batches)

    def _state_shape(self) -> dict[str, object]:
        return {
            "silence_seconds": self.silence_seconds,
            "snapshot_batches": self.snapshot_batches,
        }


def _get_last_seen(activity_df: DataFrame) -> DataFrame:
    return activity_df.groupBy("device_token").agg(F.max("last").alias("last"))
