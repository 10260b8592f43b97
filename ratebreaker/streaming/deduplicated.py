"""Device circuit breaker that deduplicates redelivered records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import require_positive
from ratebreaker.functions.time import HOUR, MICROS, period_begin
from ratebreaker.operators.breaker import is_over_threshold
from ratebreaker.operators.messages import with_token
from ratebreaker.operators.state import get_latest_totals
from ratebreaker.storage.commits import Transaction, read_commits
from ratebreaker.storage.scratch import materialize, scratch_scope
from ratebreaker.streaming.carried import Batch, StatefulBatchJob

_GROUP = ["device_token", "window_begin"]


@dataclass(kw_only=True)
class DeduplicatedBreaker(StatefulBatchJob):
    """Counts a record only if its `record_id` was not fetched in the preceding `horizon_seconds`.

    Unlike Spark's built-in deduplication, every occurrence of an id resets its horizon. Duplicates
    are also counted separately, to identify the false trips they would have caused.

    The horizon holds many times more ids than a batch, so they are never rewritten. Each batch
    appends only its own ids, which are deleted once they fall outside the horizon.
    """

    horizon_seconds: int = HOUR

    carried_schemas = {
        "recent_ids": "record_id BIGINT, last TIMESTAMP",
        "open_counts": """
            device_token STRING, window_begin BIGINT, delivered BIGINT, accumulate BIGINT""",
    }

    def __post_init__(self) -> None:
        require_positive(horizon_seconds=self.horizon_seconds)

    def result(self) -> DataFrame:
        """Return the raw and deduplicated counts and both trip flags per device and window."""
        return get_latest_totals(self.log.read("changelog"), _GROUP, "delivered")

    def _prepare(self, records: DataFrame) -> DataFrame:
        return with_token(records).select("record_id", "device_token", "fetched_at")

    def _memory_seconds(self) -> int:
        return self.horizon_seconds

    def _advance(self, batch: Batch, output: Transaction) -> None:
        with scratch_scope(self.spark):
            deduplicated = self._originals(batch, self._earlier_sightings(batch))
            output.write("changelog", self._running_counts(batch, deduplicated))

        prev_counts = batch.carried["open_counts"]
        all_counts = (
            output.read("changelog")
            .select(*prev_counts.columns)
            .unionByName(prev_counts)
        )
        open_counts = all_counts.filter(self._window_is_open(batch))
        output.write("open_counts", get_latest_totals(open_counts, _GROUP, "delivered"))

        cutoff_micros = batch.clock_micros - self.horizon_seconds * MICROS
        recent_by_id = batch.rows.filter(
            F.unix_micros("fetched_at") >= cutoff_micros
        ).groupBy("record_id")
        output.write("recent_ids", recent_by_id.agg(F.max("fetched_at").alias("last")))

    def _earlier_sightings(self, batch: Batch) -> DataFrame:
        """Return last-seen timestamps from retained batches for ids this batch may duplicate."""
        if len(batch.earlier) <= 1:
            return batch.carried["recent_ids"]
        seen_ids = read_commits(batch.earlier, "recent_ids")
        # Ids are sequence numbers, so few in a batch are low enough to have been seen before.
        max_seen_id = seen_ids.agg(F.max("record_id")).scalar()
        candidates = batch.rows.select("record_id").filter(
            F.col("record_id") <= max_seen_id
        )
        return seen_ids.join(
            materialize(candidates.distinct(), "suspects"), "record_id", "semi"
        )

    def _originals(self, batch: Batch, prev_occurrences: DataFrame) -> DataFrame:
        """Deduplicate the batch by `record_id` within the horizon."""
        # Within a horizon-length period, every occurrence of an id after the first is a duplicate.
        period = period_begin("fetched_at", self.horizon_seconds).alias("period")
        occurrences = batch.rows.groupBy("record_id", period).agg(
            F.min_by("device_token", "fetched_at").alias("device_token"),
            F.min("fetched_at").alias("fetched_at"),
            F.max("fetched_at").alias("last"),
        )
        occurrences = occurrences.unionByName(
            prev_occurrences, allowMissingColumns=True
        )
        last_seen_at = F.lag("last").over(
            Window.partitionBy("record_id").orderBy("period", "last")
        )
        gap_micros = F.unix_micros("fetched_at") - F.unix_micros(last_seen_at)
        is_original = F.coalesce(
            gap_micros > self.horizon_seconds * MICROS, F.col("period").isNotNull()
        )
        return occurrences.withColumn("is_original", is_original).filter("is_original")

    def _running_counts(self, batch: Batch, deduplicated: DataFrame) -> DataFrame:
        """Return running counts and flags for the device windows updated by the batch."""

        def to_increments(
            rows: DataFrame, delivered: int, accumulate: int
        ) -> DataFrame:
            return rows.filter("device_token IS NOT NULL").select(
                "device_token",
                period_begin("fetched_at", self.limits.window_seconds).alias(
                    "window_begin"
                ),
                F.lit(delivered).alias("delivered"),
                F.lit(accumulate).alias("accumulate"),
                F.lit(True).alias("changed"),
            )

        increments = (
            to_increments(batch.rows, delivered=1, accumulate=0)
            .unionByName(to_increments(deduplicated, delivered=0, accumulate=1))
            .unionByName(batch.carried["open_counts"], allowMissingColumns=True)
        )
        totals = increments.groupBy(*_GROUP).agg(
            F.sum("delivered").alias("delivered"),
            F.sum("accumulate").alias("accumulate"),
            F.max("changed").alias("changed"),
        )
        threshold = self.limits.device_threshold
        false_trip = (F.col("delivered") > threshold) & (
            F.col("accumulate") <= threshold
        )
        flags = [is_over_threshold(threshold), false_trip.alias("false_trip")]
        return totals.filter("changed").select(
            *_GROUP, "delivered", "accumulate", *flags
        )

    def _state_shape(self) -> dict[str, object]:
        return {**super()._state_shape(), "horizon_seconds": self.horizon_seconds}
