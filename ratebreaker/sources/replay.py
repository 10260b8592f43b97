"""Replay stored records as a stream, in fetch order."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebreaker.functions.time import MINUTE, WEEK, period_begin
from ratebreaker.operators.ordered import with_blocks
from ratebreaker.session import MIN_ROWS_PER_TASK, estimate_task_count
from ratebreaker.sources.streams import read_file_stream, filter_ingested_since
from ratebreaker.storage.scratch import create_scratch_folder

# Oversized batches are split further at multiples of this interval.
_MIN_SLOT_SECONDS = 10 * MINUTE

# Records are only shuffled if a task would otherwise write more files than this, on average.
_MAX_FILES_PER_TASK = 4


class Replay:
    """A streaming source whose micro-batches are ordered by `fetched_at`.

    Records are partitioned into time ranges in a single pass, without a sort. A job reading the
    replay consumes one range per micro-batch. Batch boundaries depend only on the records and the
    arguments, not on the cluster. The staged files are deleted when the `with` block exits.

    Attributes:
        batches: the number of batches.
        tasks: the estimated number of parallel tasks per batch.
    """

    def __init__(
        self,
        records: DataFrame,
        pauses: Sequence[datetime] = (),
        stretch_seconds: int = WEEK,
        max_rows: int = 2_000_000_000,
    ) -> None:
        """Set batch boundaries at epoch-aligned multiples of `stretch_seconds` and at `pauses`.

        To limit the input per trigger, a batch also ends before the ten-minute slot that would
        push it over `max_rows`. Periods without records do not get their own batch.
        """
        spark = records.sparkSession
        self._schema = records.schema
        self._timed = records.withColumn("_second", F.col("fetched_at").cast("double"))
        self._folder = create_scratch_folder(spark, "replay")

        slots = records.groupBy(
            period_begin("fetched_at", math.gcd(_MIN_SLOT_SECONDS, stretch_seconds))
        )
        slot_counts = sorted(slots.count().collect())
        boundaries = _compute_batch_boundaries(slot_counts, stretch_seconds, max_rows)
        self._bounds = sorted(
            {*map(float, boundaries), *(pause.timestamp() for pause in pauses)}
        )
        self.batches = len(self._bounds) + 1
        self._released, self._due = 0, self.batches

        rows_per_batch = sum(row_count for _, row_count in slot_counts) / self.batches
        self.tasks = estimate_task_count(spark, rows_per_batch)
        self._rows_per_file = max(
            MIN_ROWS_PER_TASK, math.ceil(rows_per_batch / self.tasks)
        )

    def __enter__(self) -> Replay:
        batched_df = with_blocks(self._timed, "_second", self._bounds).drop("_second")
        if (
            self.batches > _MAX_FILES_PER_TASK
            and _files_per_task(batched_df) > _MAX_FILES_PER_TASK
        ):
            batched_df = batched_df.hint("rebalance", "block")
        # Timestamps and payloads are high-cardinality, so dictionary encoding only adds overhead.
        options = {
            "maxRecordsPerFile": self._rows_per_file,
            "parquet.enable.dictionary": False,
        }
        staging_dir = self._folder / "staged"
        staging_dir.write_parquet(batched_df, "block", **options)
        self._most_files = max(
            1, *(staging_dir.count(f"block={n}/part-*") for n in range(self.batches))
        )
        (self._folder / "stream").make_folder()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    @property
    def path(self) -> str:
        """The stream's input directory, into which batches are released."""
        return (self._folder / "stream").path

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream the records released so far. A batch is never split across triggers."""
        schema = self._schema.toDDL()
        stream_df = read_file_stream(
            spark, self.path, schema, self._most_files, recursiveFileLookup="true"
        )
        return filter_ingested_since(stream_df, since)

    def until(self, pause: datetime | None) -> Replay:
        """Stop the next run at one of the configured pauses, or at the last record if None."""
        self._due = (
            bisect_right(self._bounds, pause.timestamp()) if pause else self.batches
        )
        return self

    def feed(self, start_queries: Callable[[], Iterable[StreamingQuery]]) -> None:
        """Run the queries from `start_queries` while releasing pending batches one at a time.

        On an object store, a query could see a partial batch, so the queries are stopped before
        each release and restarted afterwards.
        """
        while True:
            self.release()
            with ExitStack() as stack:
                queries = []
                for query in start_queries():
                    stack.callback(query.stop)
                    queries.append(query)
                _process_all_available(queries)
                while self._folder.moves_atomically() and self.release():
                    _process_all_available(queries)
            if self._released >= self._due:
                return

    def release(self) -> bool:
        """Move the next batch into the input directory. Return False if none is due in this run."""
        if self._released >= self._due:
            return False
        staged_path = f"staged/block={self._released}"
        stream_path = f"stream/{self._released}"
        if not (self._folder / staged_path).exists():
            (self._folder / staged_path).write_parquet(
                self._timed.drop("_second").limit(0)
            )
        self._folder.move(staged_path, stream_path)
        self._released += 1
        return True


def _compute_batch_boundaries(
    slot_counts: Sequence[tuple[int, int]], stretch_seconds: int, max_rows: int
) -> list[int]:
    """Return the start time of each batch after the first, given (slot start, row count) pairs."""
    batch_starts, batch_rows = [], 0
    for slot_start, row_count in slot_counts:
        is_new_period = (
            not batch_starts
            or slot_start // stretch_seconds > batch_starts[-1] // stretch_seconds
        )
        if is_new_period or batch_rows + row_count > max_rows:
            batch_starts.append(slot_start)
            batch_rows = 0
        batch_rows += row_count
    return batch_starts[1:]


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    # Wait twice: a trigger that listed the directory before the release may end the first wait.
    for query in [*queries, *queries]:
        query.processAllAvailable()


def _files_per_task(batched_df: DataFrame) -> float:
    """Return the mean output files per task: about 1 for input in arrival order, otherwise more."""
    counts_df = batched_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("block").alias("files")
    )
    return counts_df.agg(F.avg("files")).first()[0] or 0.0
