"""Streaming circuit breaker that counts messages, flags breaches and updates the state table."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.config import Settings
from ratebreaker.functions.keys import GLOBAL_ID
from ratebreaker.operators.breaker import build_breaker_history, get_threshold
from ratebreaker.operators.counts import Scope
from ratebreaker.operators.messages import with_fetched_at
from ratebreaker.operators.notifications import build_notifications
from ratebreaker.operators.state import (
    VERSION_BY_TIMESTAMP,
    STATE_COLUMNS,
    get_latest_records,
    to_stored_state,
)
from ratebreaker.sinks.external import ExternalSink
from ratebreaker.sources.streams import RecordSource
from ratebreaker.storage.state_table import StateTable
from ratebreaker.streaming.job import RunOptions
from ratebreaker.streaming.windowed import WindowedJob


def open_state(spark: SparkSession, path: str | os.PathLike) -> StateTable:
    """Open the state table that breaker jobs write and downstream services read."""
    return StateTable(spark, path, VERSION_BY_TIMESTAMP)


@dataclass(kw_only=True)
class BreakerJob(WindowedJob):
    """Counts messages per window and upserts each breaker's latest record into a state table.

    Records under the threshold are also written, so that a flag resets in the next window.
    Thresholds are applied after aggregation, so they can change on restart without losing open
    windows. The changelog stores the `threshold_used` for each record.

    Attributes:
        scope: the breakers to run.
        state_path: the path of a state table shared with other jobs; defaults to a per-job table.
        wall_clock: whether to count by processing time, even if records have a `fetched_at`.
        mirror: a key-value store that also receives each changed breaker's latest record, in
            storage format. It should only accept a record with a greater (timestamp, count).
        subscriber: a sink that receives the `id` and a JSON `message` per changed device count.
    """

    scope: Scope = Scope.BOTH
    state_path: str | os.PathLike | None = None
    wall_clock: bool = False
    mirror: ExternalSink | None = None
    subscriber: ExternalSink | None = None

    @cached_property
    def state(self) -> StateTable:
        """The state table holding the latest record for each breaker."""
        return open_state(self.spark, self.state_path or self.path("state"))

    def totals(self) -> DataFrame:
        """Return the total `messages`, `active_windows` and `tripped_windows` for each id."""
        grouped = self.result().groupBy("id", "window_begin")
        windows = grouped.agg(
            F.sum("accumulate").alias("messages"),
            F.max("is_over_threshold").alias("tripped"),
        )
        return windows.groupBy("id").agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("active_windows"),
            F.count_if("tripped").alias("tripped_windows"),
        )

    def _follows_recorded_time(self, source: RecordSource) -> bool:
        return not self.wall_clock and super()._follows_recorded_time(source)

    def _clocked(self, records: DataFrame) -> DataFrame:
        return with_fetched_at(records) if self.wall_clock else records

    def _running_rows(self, records: DataFrame) -> DataFrame:
        history = build_breaker_history(records, self.limits, self.scope)
        threshold = get_threshold(self.limits, is_global=F.col("id") == GLOBAL_ID)
        return history.withColumn("threshold_used", threshold.cast("bigint"))

    def _write_batch(self, updates: DataFrame, batch_id: int) -> None:
        committed = self.changelog.append(updates, batch_id)
        records = committed.select(*STATE_COLUMNS)
        self.state.upsert(records)
        if self.mirror:
            self.mirror.deliver(
                to_stored_state(
                    get_latest_records(records, ["id"], VERSION_BY_TIMESTAMP)
                )
            )
        if self.subscriber:
            self.subscriber.deliver(
                build_notifications(committed.filter(F.col("id") != GLOBAL_ID))
            )

    def _state_shape(self) -> dict[str, object]:
        return {
            **super()._state_shape(),
            "scope": self.scope.value,
            "wall_clock": self.wall_clock,
        }


def run_circuit_breaker(
    spark: SparkSession,
    job_name: str,
    source: RecordSource,
    settings: Settings,
    state_path: str,
    checkpoint_root: str,
    *,
    live: bool = True,
    options: RunOptions = RunOptions(),
    wall_clock: bool = False,
    mirror: ExternalSink | None = None,
    subscriber: ExternalSink | None = None,
) -> BreakerJob:
    """Run the device and global breakers on `source`, updating the state table at `state_path`.

    The source specifies the JSON payload column. A live job runs at the configured trigger
    interval until stopped; otherwise it drains the source and returns. Rerunning with the same
    `job_name` and `checkpoint_root` resumes from the checkpoint.
    """
    job_dir = f"{checkpoint_root}/{job_name}"
    job = BreakerJob(
        spark,
        job_dir,
        settings.limits,
        state_path=state_path,
        wall_clock=wall_clock,
        mirror=mirror,
        subscriber=subscriber,
    )
    trigger_seconds = settings.trigger_interval_sec if live else None
    job.run(source, replace(options, trigger_seconds=trigger_seconds))
    return job
