"""Base class for streaming jobs whose state cannot be expressed as an aggregation.

Spark's arbitrary stateful operators cannot follow an aggregation, so they would send every message
for a hot device key to a single Python task. These jobs instead pre-aggregate each micro-batch like
a regular batch job, and persist the state needed by the next batch in a small table.
"""

from __future__ import annotations

import logging
import math
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratebreaker.functions.time import DAY, MICROS, period_begin
from ratebreaker.operators.messages import with_token
from ratebreaker.sources.streams import RecordSource
from ratebreaker.storage.commits import Commit, Transaction
from ratebreaker.storage.scratch import cached
from ratebreaker.storage.tables import ROWS, BatchLog
from ratebreaker.streaming.job import StreamInput, RunOptions, StreamJob

_log = logging.getLogger(__name__)

# Commit metadata keys: the stream clock, the last fully processed batch, progress through the
# staged batches after it, and the oldest commit whose state is still needed.
_CLOCK = "clock_micros"
_BATCH = "batch_id"
_SORTING = "sorting"
_OLDEST_NEEDED = "oldest_needed"
_MIN_CLOCK_MICROS = -(2**62)
_OUT_OF_ORDER = "out_of_order"


@dataclass(frozen=True)
class Batch:
    """A micro-batch and the state from previous batches.

    Attributes:
        rows: the batch's records, with their `device_token`.
        clock_micros: the stream clock, i.e. the maximum `fetched_at` seen so far.
        carried: the state tables written by the previous batch.
        earlier: the previous batch's commit and any older retained commits, newest first.
    """

    rows: DataFrame
    clock_micros: int
    carried: Mapping[str, DataFrame]
    earlier: Sequence[Commit]

    @property
    def clock(self) -> int:
        """The stream clock in epoch seconds."""
        return self.clock_micros // MICROS

    @property
    def earlier_clock_micros(self) -> int:
        """The stream clock before this batch."""
        return self.earlier[0].notes[_CLOCK] if self.earlier else _MIN_CLOCK_MICROS

    @property
    def messages(self) -> DataFrame:
        """The records with a non-null `device_token`."""
        return self.rows.filter(F.col("device_token").isNotNull())


class StatefulBatchJob(StreamJob):
    """Atomically commits each batch's output, updated state and batch id.

    A replayed batch is skipped if already committed, and otherwise reprocessed from the previous
    batch's state, so each record is counted exactly once.

    These jobs depend on record order. When draining out-of-order files, the job first stages the
    records partitioned by day, then processes the days in order. At any other time, records older
    than the stream clock are written to a side table in the batch's commit.
    """

    carried_schemas: ClassVar[Mapping[str, str]]
    _newest: Commit | None = None

    @cached_property
    def log(self) -> BatchLog:
        """The commit log for the job's tables, with one commit per step."""
        return BatchLog(self.spark, self.path("batches"))

    def run(self, source: RecordSource, options: RunOptions) -> None:
        """Run until the input is drained or the job is stopped. Write failures propagate."""
        super().run(source, options)
        self._take_up_waiting()

    def out_of_order(self) -> DataFrame | None:
        """Return the rows stored for out-of-order records, or None if there were none."""
        return self.log.read_if_any(_OUT_OF_ORDER)

    def leftovers(self) -> list[str]:
        """Return the obsolete state directories written by previous runs."""
        metadata = self.log.latest().notes
        return [
            *self.log.paths(
                list(self.carried_schemas), before=metadata[_OLDEST_NEEDED]
            ),
            *self._waiting.paths([ROWS], before=metadata[_BATCH] + 1),
        ]

    @abstractmethod
    def _advance(self, batch: Batch, output: Transaction) -> None:
        """Write the batch's results and every state table, evicting obsolete state rows."""

    def _prepare(self, records: DataFrame) -> DataFrame:
        """Select the columns that `_advance` needs."""
        return with_token(records).select("device_token", "fetched_at")

    def _reduce(self, rows: DataFrame) -> DataFrame:
        """Reduce a batch before caching it for `_advance`. The result must include `fetched_at`."""
        return rows

    def _is_behind(self, clock_micros: int) -> Column:
        """Return whether a row is too late to be processed as if it had arrived in order."""
        return F.unix_micros("fetched_at") < clock_micros

    def _memory_seconds(self) -> int:
        """Return the retention period of older state tables, for state too large to rewrite."""
        return 0

    def _memory(
        self, latest_commit: Commit, older_commits: Iterator[Commit]
    ) -> Iterator[Commit]:
        """Return the older commits whose state tables are still needed, newest first."""
        cutoff_micros = latest_commit.notes[_CLOCK] - self._memory_seconds() * MICROS
        retained = takewhile(
            lambda commit: commit.notes[_CLOCK] >= cutoff_micros, older_commits
        )
        return retained if self._memory_seconds() else iter(())

    def _window_is_open(self, batch: Batch) -> Column:
        """Return whether the grace period of the window at `window_begin` has yet to expire."""
        return ~self._is_forgotten(F.col("window_begin"), batch.clock_micros)

    def _is_forgotten(self, window_begin: Column, clock_micros: int) -> Column:
        retention_seconds = self.limits.window_seconds + self.limits.grace_seconds
        return window_begin <= clock_micros // MICROS - retention_seconds

    def _state_shape(self) -> dict[str, object]:
        return {**super()._state_shape(), "grace_seconds": self.limits.grace_seconds}

    def _writer(self, stream_input: StreamInput) -> DataStreamWriter:
        self._newest = self.log.latest() if self.log.numbers() else None
        if self._note(_SORTING) or not stream_input.disorder_seconds:
            self._take_up_waiting()
        batch_handler = (
            self._put_by if stream_input.disorder_seconds else self._write_batch
        )
        return self._prepare(stream_input.records).writeStream.foreachBatch(
            batch_handler
        )

    def _spark_settings(self, options: RunOptions) -> dict[str, str]:
        # A batch is only cached for seconds, and compressing it would cost as much as decoding it.
        cache_conf = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
        return {**super()._spark_settings(options), **cache_conf}

    def _write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id > self._note(_BATCH):
            self._step(rows, {_BATCH: batch_id})

    def _step(self, rows: DataFrame, metadata: Mapping[str, object]) -> None:
        clock_micros = self._note(_CLOCK)
        fetched_micros = F.unix_micros("fetched_at")
        is_late = self._is_behind(clock_micros).eqNullSafe(True)
        with cached(self._reduce(rows)) as rows:
            late_count, max_micros = rows.agg(
                F.count_if(is_late), F.max(fetched_micros)
            ).first()
            # Skip empty batches, unless this is the first batch, which must create the tables.
            if max_micros is None and self._newest:
                return
            batch = self._batch(
                rows.filter(~is_late) if late_count else rows, max_micros
            )
            with self._commit({**metadata, _CLOCK: batch.clock_micros}) as output:
                if late_count:
                    output.write(_OUT_OF_ORDER, rows.filter(is_late))
                    _log.warning(
                        "step %d: %d rows out of order are set aside",
                        output.number,
                        late_count,
                    )
                self._advance(batch, output)

    @contextmanager
    def _commit(self, metadata: Mapping[str, object]) -> Iterator[Transaction]:
        """Open the next transaction and delete the superseded state once it commits."""
        with self.log.transaction(
            self._newest.number + 1 if self._newest else 0
        ) as output:
            output.notes.update(metadata)
            yield output
            output.notes[_OLDEST_NEEDED] = self._remembered_commits(output)[-1].number
        self._newest = output
        self.log.discard(
            list(self.carried_schemas), before=output.notes[_OLDEST_NEEDED]
        )

    def _batch(self, rows: DataFrame, max_micros: int | None = None) -> Batch:
        clock_micros = (
            self._note(_CLOCK)
            if max_micros is None
            else max(self._note(_CLOCK), max_micros)
        )
        prev_commits = self._remembered_commits(self._newest) if self._newest else []
        return Batch(rows, clock_micros, self._carried(prev_commits), prev_commits)

    def _note(self, key: str) -> Any:
        metadata = (
            self._newest.notes
            if self._newest
            else {_CLOCK: _MIN_CLOCK_MICROS, _BATCH: -1}
        )
        return metadata.get(key)

    @cached_property
    def _waiting(self) -> BatchLog:
        return BatchLog(self.spark, self.path("waiting"))

    def _put_by(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id > self._note(_BATCH) and not self._waiting.find(batch_id):
            with self._waiting.transaction(batch_id) as transaction:
                transaction.write(
                    ROWS,
                    rows.withColumn("_day", period_begin("fetched_at", DAY)),
                    "_day",
                )

    def _take_up_waiting(self) -> None:
        """Process the staged batches one day at a time, resuming after the last committed day."""
        last_batch_id = self._note(_BATCH)
        saved_progress = self._note(_SORTING) or {}
        batch_ids = [
            n
            for n in self._waiting.numbers()
            if last_batch_id < n <= saved_progress.get("last_batch", n)
        ]
        if not batch_ids:
            return
        paths_by_day = defaultdict(list)
        for batch_id in batch_ids:
            table_dir = self._waiting.find(batch_id).location(ROWS)
            for name in table_dir.names("_day=*"):
                paths_by_day[int(name.partition("=")[2])].append(
                    (table_dir / name).path
                )
        days = sorted(
            day for day in paths_by_day if day > saved_progress.get("day", -math.inf)
        ) or [0]
        schema = self._waiting.find(batch_ids[0]).schemas[ROWS][:-1]
        for day in days:
            progress = {
                _BATCH: last_batch_id,
                _SORTING: {"last_batch": batch_ids[-1], "day": day},
            }
            rows = self.spark.read.schema(schema).parquet(*paths_by_day[day])
            self._step(rows, {_BATCH: batch_ids[-1]} if day == days[-1] else progress)
        self._waiting.discard([ROWS], before=batch_ids[-1] + 1)

    def _remembered_commits(self, latest_commit: Commit) -> list[Commit]:
        """Return the commits whose state the next batch needs, newest first."""
        return [
            latest_commit,
            *self._memory(
                latest_commit, map(self.log.find, reversed(range(latest_commit.number)))
            ),
        ]

    def _carried(self, prev_commits: Sequence[Commit]) -> dict[str, DataFrame]:
        if prev_commits:
            return {
                table: prev_commits[0].read(table) for table in self.carried_schemas
            }
        return {
            table: self.spark.createDataFrame([], schema).limit(0)
            for table, schema in self.carried_schemas.items()
        }
