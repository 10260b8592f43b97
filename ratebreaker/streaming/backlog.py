"""Per-device rate limiting that queues excess records instead of dropping them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.functions.time import MICROS, period_begin
from ratebreaker.operators.lookup import lookup
from ratebreaker.operators.messages import with_token
from ratebreaker.operators.prefix_sums import with_totals_before
from ratebreaker.session import get_shuffle_partitions
from ratebreaker.storage.commits import Transaction
from ratebreaker.storage.scratch import materialize, scratch_scope
from ratebreaker.streaming.carried import Batch, StatefulBatchJob

_RECORD = ["record_id", "device_token", "fetched_at", "payload"]
_GROUP = ["device_token", "window_begin"]
_ORDER = ["fetched_at", "record_id", "row"]

# Handling this many of the largest device windows per task separately limits skew: each remaining
# window has less than an eighth of a task's rows.
_LARGE_WINDOWS_PER_TASK = 8


class BacklogRelease(StatefulBatchJob):
    """Queues records per device and releases up to the device threshold in each window.

    Queue positions (`place`) are numbered consecutively across windows. Each record takes its
    device's first free position in or after its own window. The queue is FIFO, so the release
    window is known on arrival. A queued record is therefore written to `backlog` once and only
    reread when the stream clock enters a new window. Per-device state is just the next free
    position.

    Records with the same timestamp are ordered by `record_id` and may span batches. Records at
    the current stream clock are therefore assigned positions in the next batch, or by `finish`.
    """

    carried_schemas = {
        "queues": "device_token STRING, free_place BIGINT",
        "newest": "record_id BIGINT, device_token STRING, fetched_at TIMESTAMP, payload STRING",
    }

    def released(self) -> DataFrame:
        """Return each released record once, with its release window in `release_begin`."""
        return self.log.read("released")

    def waiting(self) -> DataFrame:
        """Return the records that have not been released yet."""
        latest_commit = self.log.latest()
        queued = self.log.read("backlog").filter(
            F.col("release_begin") > latest_commit.notes["window"]
        )
        return queued.select(*_RECORD).unionByName(latest_commit.read("newest"))

    def result(self) -> DataFrame:
        """Return every record that has a token, with its release window (null if still queued)."""
        rows = self.released().unionByName(self.waiting(), allowMissingColumns=True)
        return rows.select(
            "record_id", "device_token", self._window_begin(), "release_begin"
        )

    def finish(self) -> None:
        """Assign positions to the records at the final timestamp. Call at the end of the stream."""
        empty_df = self._newest.read("newest").limit(0)
        with self._commit(self._newest.notes) as output:
            self._release(self._batch(empty_df), output, may_be_overtaken=F.lit(False))

    def _prepare(self, records: DataFrame) -> DataFrame:
        return with_token(records).select(*_RECORD)

    def _advance(self, batch: Batch, output: Transaction) -> None:
        self._release(batch, output, F.unix_micros("fetched_at") == batch.clock_micros)

    def _release(
        self, batch: Batch, output: Transaction, may_be_overtaken: Column
    ) -> None:
        window_seconds = self.limits.window_seconds
        capacity = self.limits.device_threshold
        current_window = output.notes["window"] = (
            batch.clock // window_seconds * window_seconds
        )
        incoming = batch.messages.unionByName(batch.carried["newest"])
        output.write("newest", incoming.filter(may_be_overtaken))

        records = incoming.filter(~may_be_overtaken).select("*", self._window_begin())
        with scratch_scope(self.spark):
            windows = materialize(
                self._windows(records, batch.carried["queues"]), "windows"
            )
            assigned = self._with_places(records, windows)
            assigned = assigned.withColumn(
                "release_begin", F.floor(F.col("place") / capacity) * window_seconds
            )
            destination = F.when(
                F.col("release_begin") <= current_window, "released"
            ).otherwise("backlog")
            columns = [*_RECORD, "place", "release_begin"]
            output.split(
                assigned, destination, dict.fromkeys(["released", "backlog"], columns)
            )

            queues = windows.selectExpr(
                "device_token", "first_place + count AS free_place"
            )
            queues = queues.union(batch.carried["queues"])
            active_queues = queues.filter(
                F.col("free_place") > current_window // window_seconds * capacity
            )
            next_position = F.max("free_place").alias("free_place")
            output.write(
                "queues", active_queues.groupBy("device_token").agg(next_position)
            )

        if (
            batch.earlier
            and (prev_clock := batch.earlier_clock_micros // MICROS) < current_window
        ):
            due = self.log.read("backlog").filter(
                F.col("release_begin").between(prev_clock + 1, current_window)
            )
            output.write("released", due)

    def _windows(self, records: DataFrame, queues: DataFrame) -> DataFrame:
        """Return each device window's record `count` and starting position, `first_place`."""
        windows = records.groupBy(*_GROUP).count().join(queues, "device_token", "left")
        window_spec = Window.partitionBy("device_token").orderBy("window_begin")
        windows = windows.withColumn(
            "first_rank", F.sum("count").over(window_spec) - F.col("count")
        )

        # A record's position is its rank plus the largest offset required by any window so far.
        window_index = F.floor(F.col("window_begin") / self.limits.window_seconds)
        required_offset = window_index * self.limits.device_threshold - F.col(
            "first_rank"
        )
        offset = F.greatest(F.max(required_offset).over(window_spec), "free_place")
        return windows.select(
            *_GROUP, "count", (F.col("first_rank") + offset).alias("first_place")
        )

    def _with_places(self, records: DataFrame, windows: DataFrame) -> DataFrame:
        """Add each record's queue position as `place`, shuffling each payload only once.

        To avoid skew, the largest device windows are distributed across tasks and ranked on their
        keys alone. The rest are small relative to a partition and are ranked in the task that
        writes them.
        """
        max_large_windows = _LARGE_WINDOWS_PER_TASK * get_shuffle_partitions(
            records.sparkSession
        )
        large_windows = materialize(
            windows.orderBy(F.desc("count")).limit(max_large_windows), "largest-windows"
        )
        large_window_keys = F.broadcast(large_windows.select(*_GROUP))
        records = records.withColumn("row", F.monotonically_increasing_id())

        materialized = materialize(
            records.join(large_window_keys, _GROUP, "left_semi"), "arrivals"
        )
        keys = materialized.select(*_GROUP, *_ORDER)
        ranked = with_totals_before(keys, _ORDER, {"rank": F.lit(1)}, within=_GROUP)
        ranked = lookup(ranked, large_windows, _GROUP, size="count")
        large_window_rows = materialized.join(
            ranked.select("row", "rank", "first_place"), "row"
        )

        rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(*_ORDER)) - 1
        small_window_rows = records.join(
            large_window_keys, _GROUP, "left_anti"
        ).withColumn("rank", rank)
        small_window_rows = small_window_rows.join(windows.drop("count"), _GROUP)
        return large_window_rows.unionByName(small_window_rows).withColumn(
            "place", F.col("first_place") + F.col("rank")
        )

    def _window_begin(self) -> Column:
        return period_begin("fetched_at", self.limits.window_seconds).alias(
            "window_begin"
        )

    def _state_shape(self) -> dict[str, object]:
        return {
            **super()._state_shape(),
            "device_threshold": self.limits.device_threshold,
        }
