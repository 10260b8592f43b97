"""Streaming job that emits one alert per breaker trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.functions.keys import GLOBAL_ID, device_id
from ratebreaker.functions.time import period_begin
from ratebreaker.operators.breaker import get_threshold, trip_moments
from ratebreaker.storage.commits import Transaction
from ratebreaker.streaming.carried import Batch, StatefulBatchJob

_GROUP = ("id", "window_begin")


class TripAlerts(StatefulBatchJob):
    """Appends an alert to an outbox in the batch where a running count crosses its threshold."""

    carried_schemas = {
        "open_counts": "id STRING, window_begin BIGINT, accumulate BIGINT"
    }

    def result(self) -> DataFrame:
        """Return all alerts. `tripped_at` is the time of the message that tripped the breaker."""
        return self.log.read("alerts")

    def _is_behind(self, clock_micros: int) -> Column:
        window_begin = period_begin("fetched_at", self.limits.window_seconds)
        return self._is_forgotten(window_begin, clock_micros)

    def _advance(self, batch: Batch, transaction: Transaction) -> None:
        increments_df = batch.messages.select(
            F.explode(F.array(F.lit(GLOBAL_ID), device_id("device_token"))).alias("id"),
            period_begin("fetched_at", self.limits.window_seconds).alias(
                "window_begin"
            ),
            "fetched_at",
            F.lit(1).alias("accumulate"),
        )
        # A count from state has a null timestamp and sorts first. If it already exceeds the
        # threshold, an earlier batch has emitted the alert.
        increments_df = increments_df.unionByName(
            batch.carried["open_counts"], allowMissingColumns=True
        )
        threshold = get_threshold(self.limits, F.col("id") == GLOBAL_ID)
        trips_df = trip_moments(increments_df, _GROUP, threshold)
        tripped_at = F.unix_seconds("fetched_at").alias("tripped_at")
        transaction.write("alerts", trips_df.select(*_GROUP, tripped_at))

        open_window_groups = increments_df.filter(self._window_is_open(batch)).groupBy(
            *_GROUP
        )
        transaction.write(
            "open_counts",
            open_window_groups.agg(F.sum("accumulate").alias("accumulate")),
        )

    def _state_shape(self) -> dict[str, object]:
        thresholds = [self.limits.db_threshold, self.limits.device_threshold]
        return {**super()._state_shape(), "thresholds": thresholds}
