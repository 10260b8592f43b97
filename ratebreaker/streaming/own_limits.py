"""Device breaker with per-device thresholds."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.operators.breaker import is_over_threshold
from ratebreaker.operators.counts import (
    Scope,
    count_by_breaker,
    count_by_device,
    with_window,
)
from ratebreaker.operators.messages import filter_device_messages
from ratebreaker.operators.quantiles import quantile, rank_distinct_values
from ratebreaker.storage.tables import Snapshots
from ratebreaker.streaming.windowed import WindowedJob


class PerDeviceLimitBreaker(WindowedJob):
    """Derives each device's limit from its history, so consistently busy devices stop tripping.

    Call `learn_limits` before the first run. Limits are fixed for the duration of a run.
    """

    keys = ("device_token", "window_begin")

    @cached_property
    def device_limits(self) -> Snapshots:
        """The lookup table that maps `device_token` to `device_limit`."""
        return Snapshots(self.spark, self.path("device_limits"))

    def learn_limits(
        self, history_df: DataFrame, probability: Fraction = Fraction(9, 10)
    ) -> None:
        """Set each device's limit to the `probability` quantile of its non-empty window counts.

        The default device threshold is the lower bound for every limit.
        """
        counts_df = count_by_device(
            filter_device_messages(history_df), self.limits.window_seconds
        )
        limit = F.greatest(
            quantile("accumulate", probability), F.lit(self.limits.device_threshold)
        )
        by_device = rank_distinct_values(
            counts_df, ["device_token"], "accumulate"
        ).groupBy("device_token")
        self.device_limits.publish(by_device.agg(limit.alias("device_limit")))

    def _running_rows(self, records_df: DataFrame) -> DataFrame:
        messages_df = records_df.filter("device_token IS NOT NULL")
        counts_df = count_by_breaker(
            with_window(messages_df, self.limits.window_seconds), Scope.DEVICE
        )
        # Join only non-default limits, and do so after aggregation to avoid skew from hot devices.
        default_limit = F.lit(self.limits.device_threshold)
        overrides_df = self.device_limits.read().filter(
            F.col("device_limit") != default_limit
        )
        limit = F.coalesce("device_limit", default_limit)
        return counts_df.join(overrides_df, "device_token", "left").select(
            *self.keys,
            "accumulate",
            limit.alias("device_limit"),
            is_over_threshold(limit),
        )
