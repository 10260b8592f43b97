"""Global and device breakers over sliding windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.config import InvalidSettings, require_positive
from ratebreaker.operators.breaker import build_breaker_records
from ratebreaker.operators.counts import count_by_breaker, with_window
from ratebreaker.streaming.windowed import WindowedJob


@dataclass(kw_only=True)
class SlidingBreaker(WindowedJob):
    """Starts a window every `slide_seconds` to detect bursts that span a window boundary.

    Only tripped windows are written: as soon as they trip, and again as their count grows.
    """

    slide_seconds: int = 120

    keys = ("id", "window_begin")

    def __post_init__(self) -> None:
        require_positive(slide_seconds=self.slide_seconds)
        if self.slide_seconds > self.limits.window_seconds:
            raise InvalidSettings(
                "windows that slide by more than their length would skip records"
            )

    def _running_rows(self, records_df: DataFrame) -> DataFrame:
        messages_df = records_df.filter("device_token IS NOT NULL")
        windowed_df = with_window(
            messages_df, self.limits.window_seconds, slide_seconds=self.slide_seconds
        )
        tripped_df = build_breaker_records(
            count_by_breaker(windowed_df), self.limits
        ).filter("is_over_threshold")
        return tripped_df.select("id", "window_begin", "window_end", "accumulate")

    def _is_dropped(self, watermark_millis: int) -> Column:
        window_millis = 1000 * self.limits.window_seconds
        slide_millis = 1000 * self.slide_seconds
        last_window_end = (
            watermark_millis - (watermark_millis - window_millis) % slide_millis
        )
        return F.col("fetched_at") < F.timestamp_millis(F.lit(last_window_end))

    def _state_shape(self) -> dict[str, object]:
        return {**super()._state_shape(), "slide_seconds": self.slide_seconds}
