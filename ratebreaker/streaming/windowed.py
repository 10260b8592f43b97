"""Base class for windowed aggregation jobs backed by Spark's state store."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratebreaker.operators.counts import window_bounds
from ratebreaker.operators.messages import with_token
from ratebreaker.operators.state import get_latest_totals
from ratebreaker.storage.files import Location
from ratebreaker.storage.tables import BatchLog
from ratebreaker.streaming.checkpoints import get_late_event_watermark, get_batch_files
from ratebreaker.streaming.job import StreamInput, StreamJob

_log = logging.getLogger(__name__)


class WindowedJob(StreamJob):
    """Writes the running aggregate of every updated group to a changelog on each trigger.

    A breaker can therefore trip mid-window, without waiting for the window to close.

    The aggregation is order-independent as long as the window is still open. An `availableNow`
    run over out-of-order files therefore extends the watermark delay by their maximum lateness,
    without copying any data. Late records that Spark still drops are saved to a side table.
    """

    keys: ClassVar[Sequence[str]] = ("id", "no_token", "window_begin")
    output_mode: ClassVar[str] = "update"

    @cached_property
    def changelog(self) -> BatchLog:
        """The log of all rows emitted by the job, each with its `batch_id`."""
        return BatchLog(self.spark, self.path("changelog"))

    def result(self) -> DataFrame:
        """Return the latest row for each group."""
        return get_latest_totals(self.changelog.read(), self.keys, "batch_id").drop(
            "batch_id"
        )

    def out_of_order(self) -> DataFrame | None:
        """Return the full records that arrived after one of their windows was evicted, if any."""
        return self._set_aside.read_if_any()

    def remembered_windows(self) -> DataFrame:
        """Return the windows still in the state store, with the number of `groups` in each."""
        state_df = (
            self.spark.read.format("statestore")
            .load(self.checkpoint)
            .select("key.window")
        )
        return state_df.groupBy(*window_bounds()).agg(F.count("*").alias("groups"))

    @abstractmethod
    def _running_rows(self, records_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over watermarked records with a `device_token` column."""

    def _clocked(self, records_df: DataFrame) -> DataFrame:
        """Return the records with the `fetched_at` column that the job uses as event time."""
        return records_df

    def _grace_seconds(self) -> int:
        """Return the watermark delay in seconds."""
        return self.limits.grace_seconds

    def _is_dropped(self, watermark_millis: int) -> Column:
        """Return a predicate for records with a window that ends at or before the watermark."""
        window_millis = 1000 * self.limits.window_seconds
        return F.col("fetched_at") < F.timestamp_millis(
            F.lit(watermark_millis // window_millis * window_millis)
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changelog.append(batch_df, batch_id)

    def _writer(self, stream_input: StreamInput) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._set_aside_dropped(stream_input, batch_id)
            self._write_batch(batch_df, batch_id)

        watermark_delay = (
            f"{self._grace_seconds() + stream_input.disorder_seconds} seconds"
        )
        records_df = with_token(self._clocked(stream_input.records)).withWatermark(
            "fetched_at", watermark_delay
        )
        writer = self._running_rows(records_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(process_batch)

    @cached_property
    def _set_aside(self) -> BatchLog:
        return BatchLog(self.spark, self.path("out_of_order"))

    def _set_aside_dropped(self, stream_input: StreamInput, batch_id: int) -> None:
        """Re-read the batch's files to save dropped late records. Statistics prune most files."""
        checkpoint = Location(self.spark, self.checkpoint)
        if not (
            stream_input.reread
            and (watermark := get_late_event_watermark(checkpoint, batch_id))
        ):
            return
        records_df = stream_input.reread(get_batch_files(checkpoint, batch_id))
        late_df = self._clocked(records_df).filter(self._is_dropped(watermark))
        if late_count := late_df.count():
            self._set_aside.append(late_df, batch_id)
            _log.warning(
                "batch %d: %d records out of order are set aside", batch_id, late_count
            )
