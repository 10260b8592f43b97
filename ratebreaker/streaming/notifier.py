"""Streaming job that publishes window counts to an outbox."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratebreaker.operators.breaker import build_breaker_history
from ratebreaker.operators.counts import Scope
from ratebreaker.operators.notifications import build_notifications
from ratebreaker.sinks.external import ExternalSink
from ratebreaker.streaming.windowed import WindowedJob


@dataclass(kw_only=True)
class WindowNotifier(WindowedJob):
    """Publishes one JSON message of type `kind` per updated device window on each trigger.

    The changelog serves as the outbox, and writes to it are idempotent on batch replay. If a
    `subscriber` is set, each batch is delivered to it after being written to the outbox.
    """

    kind: str = "window_count"
    subscriber: ExternalSink | None = None

    def _running_rows(self, records_df: DataFrame) -> DataFrame:
        return build_notifications(
            build_breaker_history(records_df, self.limits, Scope.DEVICE), self.kind
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        published_df = self.changelog.append(batch_df, batch_id)
        if self.subscriber:
            self.subscriber.deliver(published_df)
