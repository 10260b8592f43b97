"""Running counts for each breaker, emitted at a fixed tick interval."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import InvalidSettings, require_positive
from ratebreaker.functions.keys import breaker_id, no_token
from ratebreaker.functions.time import MICROS, floor_to
from ratebreaker.operators.breaker import is_over_threshold, get_threshold
from ratebreaker.operators.counts import count_by_breaker, with_window
from ratebreaker.operators.state import get_latest_totals
from ratebreaker.storage.commits import Transaction
from ratebreaker.streaming.carried import Batch, StatefulBatchJob

_GROUP = ("is_global", "device_token", "window_begin")


@dataclass(kw_only=True)
class RunningUpdates(StatefulBatchJob):
    """Logs a breaker's running count at the end of each tick in which it received a record.

    Ticks are epoch-aligned event-time intervals. The output therefore matches that of a job
    triggered every `tick_seconds`, regardless of the actual micro-batch boundaries.
    """

    tick_seconds: int = 30

    carried_schemas = {
        "open_counts": "is_global BOOLEAN, device_token STRING, window_begin BIGINT, added BIGINT"
    }

    def __post_init__(self) -> None:
        require_positive(tick_seconds=self.tick_seconds)
        if self.limits.window_seconds % self.tick_seconds:
            raise InvalidSettings("a window must be a whole number of ticks")

    def result(self) -> DataFrame:
        """Return one update per breaker and tick, keeping the latest if a tick spans batches."""
        return get_latest_totals(
            self.log.read("updates"), ["id", "no_token", "tick_end"], "accumulate"
        )

    def _reduce(self, records_df: DataFrame) -> DataFrame:
        return count_by_breaker(with_window(records_df, self.tick_seconds)).select(
            "is_global",
            "device_token",
            floor_to(F.col("window_begin"), self.limits.window_seconds).alias(
                "window_begin"
            ),
            F.col("window_end").alias("tick_end"),
            F.col("accumulate").alias("added"),
            F.timestamp_seconds("last_seen").alias("fetched_at"),
        )

    def _is_behind(self, clock_micros: int) -> Column:
        return F.col("tick_end") <= clock_micros // MICROS

    def _advance(self, batch: Batch, transaction: Transaction) -> None:
        # Counts from state have a null `tick_end`, so they sort first and seed the running total.
        ticks_df = batch.rows.unionByName(
            batch.carried["open_counts"], allowMissingColumns=True
        )
        running_total = F.sum("added").over(
            Window.partitionBy(*_GROUP).orderBy("tick_end")
        )
        totals_df = ticks_df.withColumn("accumulate", running_total).filter(
            "tick_end IS NOT NULL"
        )
        is_tripped = is_over_threshold(get_threshold(self.limits, F.col("is_global")))
        columns = [
            breaker_id(),
            no_token(),
            "tick_end",
            "window_begin",
            "accumulate",
            is_tripped,
        ]
        transaction.write("updates", totals_df.select(*columns))

        open_windows_df = ticks_df.filter(self._window_is_open(batch))
        transaction.write(
            "open_counts",
            open_windows_df.groupBy(*_GROUP).agg(F.sum("added").alias("added")),
        )

    def _state_shape(self) -> dict[str, object]:
        return {**super()._state_shape(), "tick_seconds": self.tick_seconds}
