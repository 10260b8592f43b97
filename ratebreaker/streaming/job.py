"""Base class for streaming jobs: directory layout, checkpointing and query lifecycle."""

from __future__ import annotations

import json
import logging
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratebreaker.config import DEFAULT_LIMITS, InvalidSettings, Limits, require_positive
from ratebreaker.session import (
    SHUFFLE_PARTITIONS,
    PARQUET_TIMESTAMP_CONF,
    session_settings,
)
from ratebreaker.sources.replay import Replay
from ratebreaker.sources.streams import FileSource, RecordSource
from ratebreaker.storage.files import Location
from ratebreaker.streaming.start_position import EARLIEST, LATEST, StartPosition

_log = logging.getLogger(__name__)

NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_JOB_METADATA_FILE = "job.json"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class RunOptions:
    """Start position, trigger and state options for a single job run.

    Attributes:
        start_position: where a new job starts reading. Ignored when the job resumes from a
            checkpoint.
        trigger_seconds: processing-time trigger interval for a job that runs indefinitely. If
            unset, the job processes all available records and stops (`availableNow`).
        state_partitions: number of state partitions. It is fixed by the first run and
            defaults to the session's shuffle partitions.
        idle_batches: run no-data micro-batches to evict closed windows when no records arrive.
            Repeated `availableNow` runs can skip this, as each evicts the previous run's windows.
    """

    start_position: StartPosition = LATEST
    trigger_seconds: int | None = None
    state_partitions: int | None = None
    idle_batches: bool = True

    def __post_init__(self) -> None:
        if self.trigger_seconds is not None:
            require_positive(trigger_seconds=self.trigger_seconds)
        if self.state_partitions is not None:
            require_positive(state_partitions=self.state_partitions)


DRAIN_ALL = RunOptions(EARLIEST, idle_batches=False)


@dataclass(frozen=True)
class StreamInput:
    """Input for a single job run.

    Attributes:
        records: the streaming DataFrame.
        disorder_seconds: maximum known event-time lateness across batches.
        reread: re-reads the given source files. Only available if the source stores event time.
    """

    records: DataFrame
    disorder_seconds: int = 0
    reread: Callable[[Sequence[str]], DataFrame] | None = None


@dataclass
class StreamJob(ABC):
    """A restartable job over a stream of raw records.

    The checkpoint and output tables share one folder, because batch IDs are only meaningful for
    the checkpoint that assigned them. To resume, create the job with the same folder and run it
    again; to start from scratch, use a new folder.

    Out-of-order files cause no data loss. An `availableNow` run gives the same result as reading
    its files in event-time order. Late records in a subsequent or continuous run are written to
    the `out_of_order` side table, and a warning is logged.
    """

    spark: SparkSession
    folder: str | os.PathLike
    limits: Limits = DEFAULT_LIMITS

    keeps_time: ClassVar[bool] = True

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, where Spark stores the job's offsets and state."""
        return self.path("checkpoint")

    def run(self, source: RecordSource, options: RunOptions) -> None:
        """Run until the input is exhausted or the job is stopped. Write failures propagate."""
        if isinstance(source, Replay):
            source.feed(lambda: [self.start(source, options)])
        elif options.trigger_seconds or not self._follows_recorded_time(source):
            await_all([self.start(source, options)])
        else:
            marker_dir = Location(self.spark, self.path("drains"))
            high_water_mark = max(map(int, marker_dir.names("[0-9]*")), default=-1)
            disorder_seconds, new_high_water_mark = source.disorder(
                self.spark, high_water_mark
            )
            await_all([self.start(source, options, disorder_seconds)])
            if new_high_water_mark > high_water_mark:
                (marker_dir / str(new_high_water_mark)).create_text("")

    def start(
        self, source: RecordSource, options: RunOptions, disorder_seconds: int = 0
    ) -> StreamingQuery:
        """Start the job from its checkpoint and return the query without blocking."""
        saved_position = self._recorded_start()
        start_position = saved_position or options.start_position.pinned()
        reread = None
        if self._follows_recorded_time(source):
            reread = partial(
                source.read_stored, self.spark, since=start_position.since()
            )
        writer = self._writer(
            StreamInput(
                source.read(self.spark, start_position.since()),
                disorder_seconds,
                reread,
            )
        )
        if not saved_position:
            self._record_start(start_position)
        _log.info(
            "%s in %s reads from %s", type(self).__name__, self.folder, start_position
        )
        trigger_seconds = 0 if isinstance(source, Replay) else options.trigger_seconds
        periodic_trigger = {"processingTime": f"{trigger_seconds} seconds"}
        trigger = (
            {"availableNow": True} if trigger_seconds is None else periodic_trigger
        )
        with session_settings(self.spark, self._spark_settings(options)):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def path(self, name: str) -> str:
        """Return the path of `name` within the job's folder."""
        return f"{os.fspath(self.folder)}/{name}"

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    @abstractmethod
    def _writer(self, stream_input: StreamInput) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and checkpoint location."""

    def _follows_recorded_time(self, source: RecordSource) -> bool:
        """Return whether the job uses event time from files, which may arrive out of order."""
        return (
            self.keeps_time and isinstance(source, FileSource) and source.records_time()
        )

    def _state_shape(self) -> dict[str, object]:
        """Return the parameters that must not change for checkpointed state to stay compatible."""
        return {"window_seconds": self.limits.window_seconds}

    def _spark_settings(self, options: RunOptions) -> dict[str, str]:
        """Return config overrides for this query, which copies the session config at startup."""
        settings = {
            **PARQUET_TIMESTAMP_CONF,
            NO_DATA_BATCHES_KEY: str(options.idle_batches).lower(),
        }
        if options.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(options.state_partitions)
        # On a local filesystem, the default file manager spawns several processes per rename.
        if Location(self.spark, self.folder).is_local():
            settings[_FILE_MANAGER_KEY] = self.spark.conf.get(
                _FILE_MANAGER_KEY, _LOCAL_FILE_MANAGER
            )
        return settings

    def _record_start(self, start_position: StartPosition) -> None:
        metadata = {
            "state_shape": self._state_shape(),
            "start_position": str(start_position),
        }
        Location(self.spark, self.path(_JOB_METADATA_FILE)).create_text(
            json.dumps(metadata)
        )

    def _recorded_start(self) -> StartPosition | None:
        """Return the first run's start position, if any. Raise if its state is incompatible."""
        metadata_file = Location(self.spark, self.path(_JOB_METADATA_FILE))
        if not metadata_file.exists():
            return None
        metadata = json.loads(metadata_file.read_text())
        if metadata["state_shape"] != self._state_shape():
            raise InvalidSettings(
                f"{self.folder} was started with {metadata['state_shape']} and cannot go on "
                f"with {self._state_shape()}; use a new folder"
            )
        return StartPosition.parse(metadata["start_position"])


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries and log their progress. On the first failure, stop them and re-raise."""
    last_logged_ids: dict[StreamingQuery, int] = {}
    try:
        for query in queries:
            last_logged_ids[query] = -1
        while last_logged_ids:
            for query in list(last_logged_ids):
                is_terminated = query.awaitTermination(_POLL_SECONDS)
                last_logged_ids[query] = _log_progress(query, last_logged_ids[query])
                if is_terminated:
                    del last_logged_ids[query]
    finally:
        for query in last_logged_ids:
            query.stop()


def _log_progress(query: StreamingQuery, last_logged_id: int) -> int:
    """Log progress for new non-empty batches and return the last logged batch ID."""
    latest_progress = query.lastProgress
    if not latest_progress or latest_progress.batchId <= last_logged_id:
        return last_logged_id
    for progress in query.recentProgress:
        if progress.batchId <= last_logged_id or not progress.numInputRows:
            continue
        last_logged_id, operators = progress.batchId, progress.stateOperators
        _log.info(
            "batch %d: %d records in %d ms, %d groups in state",
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsTotal for operator in operators),
        )
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ):
            _log.warning(
                "batch %d: records of %d groups came too late",
                progress.batchId,
                dropped_count,
            )
    return last_logged_id
