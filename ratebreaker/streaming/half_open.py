"""Per-device circuit breaker with a cooldown period and a half-open trial window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.config import require_positive
from ratebreaker.functions.arrays import states_before
from ratebreaker.functions.time import period_begin
from ratebreaker.operators.state import get_latest_records
from ratebreaker.storage.commits import Transaction
from ratebreaker.streaming.carried import Batch, StatefulBatchJob


@dataclass(kw_only=True)
class HalfOpenBreaker(StatefulBatchJob):
    """Circuit breaker that prevents a runaway device from flapping between tripped and reset.

    A 'closed' window that exceeds the device threshold is followed by `open_windows` 'open'
    windows, regardless of their counts, and then by a 'half_open' trial. If the trial exceeds
    `trial_threshold` messages, the cooldown restarts; otherwise the breaker closes. The breaker
    state is just `trial_begin`, the start of the latest trial, so empty windows need no processing.
    """

    open_windows: int = 2
    trial_threshold: int = 5

    carried_schemas = {
        "devices": "device_token STRING, window_begin BIGINT, accumulate BIGINT, trial_begin BIGINT"
    }

    def __post_init__(self) -> None:
        require_positive(
            open_windows=self.open_windows, trial_threshold=self.trial_threshold
        )

    def result(self) -> DataFrame:
        """Return the message count and `phase` of each non-empty device window."""
        latest_df = get_latest_records(
            self.log.read("changelog"), ["device_token", "window_begin"], ["accumulate"]
        )
        return latest_df.drop("trial_begin")

    def _advance(self, batch: Batch, transaction: Transaction) -> None:
        transaction.write("changelog", self._phases(batch))

        state_df = batch.carried["devices"]
        combined_df = (
            transaction.read("changelog")
            .select(*state_df.columns)
            .unionByName(state_df)
        )
        next_trial = self._trial_after(
            F.col("trial_begin"), F.struct("window_begin", "accumulate")
        )
        expires_at = F.greatest("window_begin", next_trial) + self.limits.window_seconds
        active_df = combined_df.filter(expires_at > batch.clock)
        transaction.write(
            "devices",
            get_latest_records(
                active_df, ["device_token"], ["window_begin", "accumulate"]
            ),
        )

    def _phases(self, batch: Batch) -> DataFrame:
        """Return the windows updated by the batch, with their phase and prior `trial_begin`."""
        increments_df = batch.messages.select(
            "device_token",
            period_begin("fetched_at", self.limits.window_seconds).alias(
                "window_begin"
            ),
            F.lit(1).alias("accumulate"),
            F.lit(True).alias("changed"),
        ).unionByName(batch.carried["devices"], allowMissingColumns=True)
        counts_df = increments_df.groupBy("device_token", "window_begin").agg(
            F.sum("accumulate").alias("accumulate"),
            F.max("changed").alias("changed"),
            F.max("trial_begin").alias("trial_begin"),
        )
        # The array has one element per window in the batch, regardless of message volume.
        windows = F.sort_array(
            F.collect_list(F.struct("window_begin", "accumulate", "changed"))
        )
        devices_df = counts_df.groupBy("device_token").agg(
            windows.alias("window"),
            states_before(windows, F.max("trial_begin"), self._trial_after).alias(
                "trial_begin"
            ),
        )
        exploded_df = devices_df.select(
            "device_token", F.inline(F.arrays_zip("window", "trial_begin"))
        )
        window_begin = F.col("window.window_begin")
        trial_begin = F.col("trial_begin")
        phase = (
            F.when(window_begin < trial_begin, "open")
            .when(window_begin == trial_begin, "half_open")
            .otherwise("closed")
        )
        return exploded_df.filter("window.changed").select(
            "device_token",
            window_begin,
            "window.accumulate",
            phase.alias("phase"),
            trial_begin,
        )

    def _trial_after(self, trial_begin: Column, window: Column) -> Column:
        """Return a device's updated `trial_begin` after processing one window."""
        window_begin = window["window_begin"]
        count = window["accumulate"]
        should_trip = (
            F.when(window_begin < trial_begin, False)
            .when(window_begin == trial_begin, count > self.trial_threshold)
            .otherwise(count > self.limits.device_threshold)
        )
        cooldown_seconds = (1 + self.open_windows) * self.limits.window_seconds
        return F.when(should_trip, window_begin + cooldown_seconds).otherwise(
            trial_begin
        )
