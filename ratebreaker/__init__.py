"""Rate monitoring and circuit breaking for device message streams, on Apache Spark."""

from ratebreaker.config import InvalidSettings, Limits, Settings

__all__ = ["InvalidSettings", "Limits", "Settings"]
