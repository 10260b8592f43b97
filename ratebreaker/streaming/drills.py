"""Replay recorded traffic through a job to exercise normal runs, restarts and write failures."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.functions.keys import GLOBAL_ID
from ratebreaker.sources.replay import Replay
from ratebreaker.storage.tables import ROWS
from ratebreaker.streaming.breaker import BreakerJob
from ratebreaker.streaming.job import RunOptions, StreamJob
from ratebreaker.streaming.start_position import EARLIEST, StartPosition

_log = logging.getLogger(__name__)


def replay_options(
    replay: Replay, start_position: StartPosition = EARLIEST
) -> RunOptions:
    """Return options that drain the replay, with state partitions matching its parallelism."""
    return RunOptions(start_position, state_partitions=replay.tasks, idle_batches=False)


def feed_replay(replay: Replay, job: StreamJob, until: datetime | None = None) -> None:
    """Run a job on the replay's remaining batches, optionally up to the pause point `until`."""
    job.run(replay.until(until), replay_options(replay))


def replay_records(records: DataFrame, job: StreamJob) -> None:
    """Stream stored records through a job in fetch order."""
    with Replay(records) as replay:
        feed_replay(replay, job)


def replay_with_failed_write(records: DataFrame, job: BreakerJob) -> None:
    """Replay records, inject a partial write failure in the middle batch, then restart the job."""
    with Replay(records) as replay:
        job_kwargs = {
            field.name: getattr(job, field.name) for field in fields(BreakerJob)
        }
        try:
            feed_replay(
                replay,
                _FailingBreakerJob(**job_kwargs, failing_batch=replay.batches // 2),
            )
        except StreamingQueryException as exc:
            if SimulatedOutage.__name__ not in str(exc):
                raise
            _log.warning(
                "the job in %s stopped on a failed write; restarting it", job.folder
            )
        else:
            raise RuntimeError("the job went on although a write had failed")
        feed_replay(replay, job)


class SimulatedOutage(OSError):
    """A storage failure injected to test recovery."""


@dataclass(kw_only=True)
class _FailingBreakerJob(BreakerJob):
    """Writes the device records of `failing_batch`, then fails before committing."""

    failing_batch: int

    def _write_batch(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id == self.failing_batch:
            with self.changelog.transaction(batch_id) as transaction:
                transaction.write(ROWS, updates.filter(F.col("id") != GLOBAL_ID))
                raise SimulatedOutage(f"the write of batch {batch_id} was cut off")
        super()._write_batch(updates, batch_id)
