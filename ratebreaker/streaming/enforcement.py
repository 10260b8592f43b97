"""Enforce the device circuit breaker on incoming messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratebreaker.functions.time import MICROS, period_begin
from ratebreaker.operators.breaker import trip_moments
from ratebreaker.operators.lookup import lookup
from ratebreaker.operators.messages import with_token
from ratebreaker.operators.screening import bloom_semi_join, bloom_anti_join
from ratebreaker.storage.commits import Transaction
from ratebreaker.storage.scratch import cached
from ratebreaker.streaming.carried import Batch, StatefulBatchJob

_GROUP = ["device_token", "window_begin"]
_SLOT = [*_GROUP, "slot"]
_COUNTED = [*_SLOT, "accumulate", "first", "last"]


class Enforcer(StatefulBatchJob):
    """Blocks messages that arrive while their device's breaker state is tripped and unexpired.

    Each message is evaluated against the state after its device's most recent earlier message. To
    avoid sorting all messages, windows are split into *slots* no longer than the TTL. Only messages
    at a slot's first timestamp can see expired state or state from the previous window. The rest
    are blocked if they arrive after their window's trip time.

    Slot counts identify the windows that can block messages. Trip times are computed only for
    those windows, and records from the others are written without a shuffle.
    """

    carried_schemas = {"recent_slots": """
            device_token STRING, window_begin BIGINT, slot BIGINT, accumulate BIGINT,
            first TIMESTAMP, last TIMESTAMP, tripped_at TIMESTAMP"""}

    def passed(self) -> DataFrame:
        """Return the records allowed by the breaker."""
        return self.log.read("passed")

    def held(self) -> DataFrame:
        """Return the records blocked by the breaker."""
        return self.log.read("held")

    def without_token(self) -> DataFrame:
        """Return the records that were not evaluated because they have no device token."""
        return self.log.read("no_token")

    def rulings(self) -> DataFrame:
        """Return the slots that could block records, with their window's trip time."""
        return self.log.read("rulings")

    def result(self) -> DataFrame:
        """Return the `passed` and `held` record counts per device and window."""
        passed = self.passed().select(*_GROUP, F.lit(False).alias("is_held"))
        held = self.held().select(*_GROUP, F.lit(True).alias("is_held"))
        return (
            passed.unionByName(held)
            .groupBy(*_GROUP)
            .agg(
                F.count_if(~F.col("is_held")).alias("passed"),
                F.count_if("is_held").alias("held"),
            )
        )

    def _prepare(self, records: DataFrame) -> DataFrame:
        slot_seconds = math.gcd(self.limits.window_seconds, self.limits.ttl_seconds)
        return with_token(records).withColumns(
            {
                "window_begin": period_begin("fetched_at", self.limits.window_seconds),
                "slot": period_begin("fetched_at", slot_seconds),
            }
        )

    def _advance(self, batch: Batch, output: Transaction) -> None:
        retention_seconds = self.limits.window_seconds + self.limits.ttl_seconds
        is_recent = F.col("window_begin") > batch.clock - retention_seconds
        may_block = (F.col("first_is_held") | F.col("window_trips")).eqNullSafe(True)
        increments = self._arrivals(batch)
        slots = self._with_first_verdict(self._slots(increments))
        with cached(slots.filter(may_block | is_recent)) as slots:
            null_trip_time = F.lit(None).cast("timestamp").alias("tripped_at")
            output.write(
                "recent_slots",
                slots.filter(~may_block).select(*_COUNTED, null_trip_time),
            )
            trip_candidates = bloom_semi_join(
                increments, slots.filter("window_trips"), _GROUP
            )
            output.write(
                "rulings", self._rulings(slots.filter(may_block), trip_candidates)
            )
        with cached(output.read("rulings")) as decisions:
            output.write(
                "recent_slots", decisions.filter(is_recent).drop("first_is_held")
            )
            self._write_records(batch.rows, decisions, output)

    def _write_records(
        self, rows: DataFrame, decisions: DataFrame, output: Transaction
    ) -> None:
        candidates = bloom_semi_join(rows, decisions, _GROUP)
        enriched = lookup(candidates, decisions, _SLOT, size="accumulate", how="left")
        enriched = enriched.unionByName(
            bloom_anti_join(rows, decisions, _GROUP), allowMissingColumns=True
        )
        fetched_at = F.col("fetched_at")
        is_blocked = F.when(
            fetched_at == F.col("first"), F.col("first_is_held")
        ).otherwise(fetched_at > F.col("tripped_at"))
        destination = F.when(F.col("device_token").isNull(), "no_token").when(
            is_blocked, "held"
        )
        columns = [name for name in rows.columns if name != "slot"]
        tables = dict.fromkeys(["passed", "held", "no_token"], columns)
        output.split(enriched, destination.otherwise("passed"), tables)

    def _arrivals(self, batch: Batch) -> DataFrame:
        """Union the batch's messages and the stored slots as timestamped count increments."""
        new_increments = batch.messages.select(
            *_SLOT,
            F.lit(1).alias("accumulate"),
            F.col("fetched_at").alias("first"),
            F.col("fetched_at").alias("last"),
        )
        # Treat each stored slot as a single increment, at its window's trip time if it has one.
        increments = new_increments.unionByName(
            batch.carried["recent_slots"], allowMissingColumns=True
        )
        return increments.withColumn("fetched_at", F.coalesce("tripped_at", "last"))

    def _slots(self, increments: DataFrame) -> DataFrame:
        """Return each slot's count, first and last timestamps, and whether its window trips."""
        slots = increments.groupBy(*_SLOT).agg(
            F.sum("accumulate").alias("accumulate"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        # Repartition by device so the per-window sums and the lag over slots share one shuffle.
        slots = slots.filter(F.col("slot").isNotNull()).repartition("device_token")
        unbounded_spec = _slot_window_spec().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = F.sum("accumulate").over(unbounded_spec)
        return slots.withColumn("window_trips", total > self.limits.device_threshold)

    def _with_first_verdict(self, slots: DataFrame) -> DataFrame:
        """Add `first_is_held`: whether the previous slot's state is tripped and within its TTL."""
        window_spec = Window.partitionBy("device_token").orderBy("window_begin", "slot")
        has_tripped = (
            F.sum("accumulate").over(_slot_window_spec()) > self.limits.device_threshold
        )
        slots = slots.withColumn(
            "left_tripped", F.when(has_tripped, F.unix_micros("last"))
        )
        gap_micros = F.unix_micros("first") - F.lag("left_tripped").over(window_spec)
        is_within_ttl = gap_micros < self.limits.ttl_seconds * MICROS
        return slots.withColumn("first_is_held", is_within_ttl).drop("left_tripped")

    def _rulings(self, slots: DataFrame, increments: DataFrame) -> DataFrame:
        """Join slots to their window's trip time. Requires all increments of tripped windows."""
        trips = trip_moments(increments, _GROUP, self.limits.device_threshold)
        joined = slots.join(
            trips.withColumnRenamed("fetched_at", "tripped_at"), _GROUP, "left"
        )
        return joined.select(*_COUNTED, "tripped_at", "first_is_held")

    def _state_shape(self) -> dict[str, object]:
        return {
            **super()._state_shape(),
            "ttl_seconds": self.limits.ttl_seconds,
            "device_threshold": self.limits.device_threshold,
        }


def _slot_window_spec() -> WindowSpec:
    return Window.partitionBy(*_GROUP).orderBy("slot")
