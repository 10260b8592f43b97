"""Real-time root cause classification for global breaker trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.functions.time import period_begin
from ratebreaker.operators.state import get_latest_totals
from ratebreaker.storage.commits import Transaction
from ratebreaker.streaming.carried import Batch, StatefulBatchJob


class OverloadCauses(StatefulBatchJob):
    """Aggregates running device counts to classify the overload `cause` of each open window.

    The cause is 'none' if there is no overload, 'devices' if capping every device at its threshold
    would resolve it, and 'fleet' otherwise. Two chained streaming aggregations could only emit
    this after the window has closed.
    """

    carried_schemas = {
        "open_counts": "device_token STRING, window_begin BIGINT, accumulate BIGINT"
    }

    def result(self) -> DataFrame:
        """Return the latest classification for each window."""
        return get_latest_totals(
            self.log.read("changelog"), ["window_begin"], "accumulate"
        )

    def _is_behind(self, clock_micros: int) -> Column:
        window_begin = period_begin("fetched_at", self.limits.window_seconds)
        return self._is_forgotten(window_begin, clock_micros)

    def _advance(self, batch: Batch, transaction: Transaction) -> None:
        increments_df = batch.messages.select(
            "device_token",
            period_begin("fetched_at", self.limits.window_seconds).alias(
                "window_begin"
            ),
            F.lit(1).alias("accumulate"),
        )
        counts_df = (
            increments_df.unionByName(batch.carried["open_counts"])
            .groupBy("device_token", "window_begin")
            .agg(F.sum("accumulate").alias("accumulate"))
        )
        transaction.write("changelog", self._verdicts(counts_df))
        transaction.write("open_counts", counts_df.filter(self._window_is_open(batch)))

    def _verdicts(self, counts_df: DataFrame) -> DataFrame:
        count = F.col("accumulate")
        excess = F.greatest(count - self.limits.device_threshold, F.lit(0))
        window_totals_df = counts_df.groupBy("window_begin").agg(
            F.sum(count).alias("accumulate"),
            F.count("*").alias("devices"),
            F.count_if(excess > 0).alias("tripped_devices"),
            F.sum(excess).alias("excess"),
        )
        cause = (
            F.when(count <= self.limits.db_threshold, "none")
            .when(count - F.col("excess") <= self.limits.db_threshold, "devices")
            .otherwise("fleet")
        )
        return window_totals_df.withColumn("cause", cause)
