"""Configuration shared by all breaker jobs and reports."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields

MAX_SETTING = 2**31 - 1


class InvalidSettings(ValueError):
    """Raised when a job is started with invalid settings."""


def require_positive(**values: object) -> None:
    """Raise InvalidSettings unless every value is a positive integer."""
    for name, value in values.items():
        if type(value) is not int or value < 1:
            raise InvalidSettings(f"{name} must be a positive integer, got {value!r}")


@dataclass(frozen=True)
class Limits:
    """Window size, trip thresholds and state retention for the breakers.

    Attributes:
        window_seconds: length of the epoch-aligned counting windows.
        db_threshold: the global breaker trips strictly above this many messages per window.
        device_threshold: a device breaker trips strictly above this many messages per window.
        ttl_seconds: a state row expires this long after it was last written.
        grace_seconds: a streaming job evicts a window's counts this long after the window ends.
    """

    window_seconds: int = 600
    db_threshold: int = 100
    device_threshold: int = 10
    ttl_seconds: int = 300
    grace_seconds: int = 300

    def __post_init__(self) -> None:
        require_positive(**asdict(self))


DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class Settings:
    """Operator-provided settings for the breaker job. All four are required."""

    trigger_interval_sec: int
    window_size_minute: int
    db_threshold: int
    device_threshold: int

    def __post_init__(self) -> None:
        values = asdict(self)
        require_positive(**values)
        if max(values.values()) > MAX_SETTING:
            raise InvalidSettings(f"no setting may exceed {MAX_SETTING}, got {values}")

    @classmethod
    def names(cls) -> list[str]:
        """Return the setting names in validation order."""
        return [field.name for field in fields(cls)]

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object. Extra keys are ignored."""
        try:
            parsed = json.loads(text, parse_constant=_reject_json_constant)
        except json.JSONDecodeError as error:
            raise InvalidSettings(f"the settings are not JSON: {error}") from error
        if not isinstance(parsed, dict):
            raise InvalidSettings("the settings must be a JSON object")
        return cls(**{name: parsed.get(name) for name in cls.names()})

    @property
    def limits(self) -> Limits:
        """The window size and thresholds derived from these settings."""
        return Limits(
            60 * self.window_size_minute, self.db_threshold, self.device_threshold
        )


def _reject_json_constant(name: str) -> None:
    raise InvalidSettings(f"the settings are not JSON, which has no {name}")
