"""Streaming upsert of breaker records into a state table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratebreaker.operators.state import (
    VERSION_BY_WINDOW,
    STATE_COLUMNS,
    earliest_write_version,
    to_typed_state,
    to_typed_writes,
)
from ratebreaker.storage.state_table import StateTable
from ratebreaker.streaming.job import StreamInput, StreamJob


class StateMerger(StreamJob):
    """Upserts logged writes into a typed state table, tolerating duplicates and out-of-order input.

    Conflicts are resolved by latest window, then highest count, then latest timestamp. This keeps
    the latest count if an old window is replayed with a new timestamp or two writes share a second.
    """

    keeps_time = False

    @cached_property
    def state(self) -> StateTable:
        """The table holding each breaker's current record and the `write_id` that produced it."""
        return StateTable(
            self.spark,
            self.path("state"),
            [*VERSION_BY_WINDOW, earliest_write_version()],
        )

    def seed(self, export_df: DataFrame) -> None:
        """Upsert an export of the key-value store. Its rows win ties and have a null `write_id`."""
        null_write_id = F.lit(None).cast("bigint").alias("write_id")
        self.state.upsert(
            to_typed_state(export_df).select(*STATE_COLUMNS, null_write_id)
        )

    def result(self) -> DataFrame:
        """Return the current state."""
        return self.state.read()

    def _merge_batch(self, writes_df: DataFrame, _batch_id: int) -> None:
        self.state.upsert(writes_df)

    def _writer(self, stream_input: StreamInput) -> DataStreamWriter:
        writes_df = to_typed_writes(stream_input.records, self.limits).select(
            *STATE_COLUMNS, "write_id"
        )
        return writes_df.writeStream.foreachBatch(self._merge_batch)

    def _state_shape(self) -> dict[str, object]:
        return {}
