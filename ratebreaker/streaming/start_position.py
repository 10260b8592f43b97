"""Stream start position for jobs that have no checkpoint."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from ratebreaker.config import InvalidSettings


@dataclass(frozen=True)
class StartPosition:
    """Where to start reading: 'earliest' reads all records, 'latest' reads those that arrive from
    job launch onward, and 'timestamp' reads from a given time onward.

    `at` is the start timestamp. For 'latest' it is the launch time, which defaults to now.
    """

    kind: str = "latest"
    at: datetime | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("earliest", "latest", "timestamp"):
            raise InvalidSettings(f"unknown start position {self.kind!r}")
        if self.kind == "timestamp" and self.at is None:
            raise InvalidSettings("the start position 'timestamp' needs an instant")
        if self.at is not None and self.at.tzinfo is None:
            raise InvalidSettings(f"the start instant {self.at} needs a time zone")

    def __str__(self) -> str:
        return self.at.isoformat() if self.at and self.kind != "earliest" else self.kind

    @classmethod
    def parse(cls, text: str) -> StartPosition:
        """Read 'earliest', 'latest' or an ISO-8601 instant such as '2025-03-06T12:05:00Z'."""
        if text.isalpha():
            return cls(text)
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError as error:
            raise InvalidSettings(f"{text!r} is no ISO-8601 instant") from error
        return cls("timestamp", timestamp)

    def pinned(self) -> StartPosition:
        """Return this position with 'now' resolved to a timestamp, so restarts can reuse it."""
        return (
            self if self.kind == "earliest" else StartPosition(self.kind, self.since())
        )

    def since(self) -> datetime | None:
        """Return the inclusive start timestamp, or None to read all records."""
        return None if self.kind == "earliest" else self.at or datetime.now(UTC)


EARLIEST = StartPosition("earliest")
LATEST = StartPosition("latest")
