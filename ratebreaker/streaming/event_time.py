"""Device and global breakers based on event time (when a record entered the stream)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.functions.keys import GLOBAL_ID, breaker_id, no_token
from ratebreaker.functions.time import period_begin
from ratebreaker.operators.breaker import is_over_threshold, get_threshold
from ratebreaker.operators.counts import count_by_breaker, with_window
from ratebreaker.operators.messages import with_token
from ratebreaker.operators.state import get_latest_totals
from ratebreaker.storage.commits import Transaction
from ratebreaker.streaming.carried import Batch, StatefulBatchJob

_GROUP = ["id", "no_token", "window_begin"]


class EventTimeBreaker(StatefulBatchJob):
    """Counts by `event_time`, so that catching up on a backlog is not mistaken for a burst.

    A record is accepted until its window's grace period expires. Late records and those without
    an event time are written unchanged to a side table in the same commit as the counts.

    Windows close based on `fetched_at`. An event-time watermark would silently drop late records,
    and would let a single future-dated record close all open windows.
    """

    carried_schemas = {
        "open_counts": "id STRING, no_token BOOLEAN, window_begin BIGINT, accumulate BIGINT"
    }

    def result(self) -> DataFrame:
        """Return the count and threshold flag per breaker and window."""
        return get_latest_totals(self.log.read("changelog"), _GROUP, "accumulate")

    def diverted(self) -> DataFrame:
        """Return the records excluded from the counts, with a `reason` of 'late' or 'undated'."""
        return self.log.read("diverted")

    def _prepare(self, records: DataFrame) -> DataFrame:
        window_seconds = self.limits.window_seconds
        grace_seconds = self.limits.grace_seconds
        closes_at = (
            period_begin("event_time", window_seconds) + window_seconds + grace_seconds
        )
        is_late = F.unix_seconds("fetched_at") >= closes_at
        reason = F.when(F.col("event_time").isNull(), "undated").when(is_late, "late")
        # Keep all columns only for the few records routed to the side table.
        diverted_record = F.when(
            reason.isNotNull(), F.struct("*", reason.alias("reason"))
        )
        tagged = with_token(records.withColumn("diverted", diverted_record))
        return tagged.select("device_token", "event_time", "fetched_at", "diverted")

    def _is_behind(self, clock_micros: int) -> Column:
        window_begin = period_begin("event_time", self.limits.window_seconds)
        return F.isnull("diverted") & self._is_forgotten(window_begin, clock_micros)

    def _advance(self, batch: Batch, output: Transaction) -> None:
        output.write(
            "diverted", batch.rows.filter("diverted IS NOT NULL").select("diverted.*")
        )
        output.write("changelog", self._running_counts(batch))

        prev_counts = batch.carried["open_counts"]
        all_counts = (
            output.read("changelog")
            .select(*prev_counts.columns)
            .unionByName(prev_counts)
        )
        open_counts = all_counts.filter(self._window_is_open(batch))
        output.write(
            "open_counts", get_latest_totals(open_counts, _GROUP, "accumulate")
        )

    def _running_counts(self, batch: Batch) -> DataFrame:
        """Return running counts and flags for the breaker windows updated by the batch."""
        accepted = batch.rows.filter("diverted IS NULL")
        counts = count_by_breaker(
            with_window(accepted, self.limits.window_seconds, "event_time")
        )
        increment = F.col("accumulate").alias("added")
        batch_counts = counts.select(
            breaker_id(), no_token(), "window_begin", increment
        )
        running_counts = batch_counts.join(
            batch.carried["open_counts"], _GROUP, "left"
        ).select(
            *_GROUP,
            (F.col("added") + F.coalesce("accumulate", F.lit(0))).alias("accumulate"),
        )
        threshold = get_threshold(self.limits, is_global=F.col("id") == GLOBAL_ID)
        return running_counts.select("*", is_over_threshold(threshold))
