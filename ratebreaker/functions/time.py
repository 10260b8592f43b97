"""Time arithmetic on the Unix epoch. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY


def floor_to(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`, toward negative infinity."""
    return value - F.pmod(value, F.lit(step))


def period_begin(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned period containing a timestamp, in epoch seconds."""
    return floor_to(F.unix_seconds(timestamp), period_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def fetch_date() -> Column:
    """Return the UTC date on which a record was fetched."""
    return utc_date(F.unix_seconds("fetched_at")).alias("fetch_date")


def is_on_days(
    column_name: str, days: Collection[date], column_type: str = "timestamp"
) -> Column:
    """Check whether a timestamp, or a BIGINT of epoch seconds, falls on one of the given UTC days.

    Consecutive days are merged into range predicates on the raw column to allow file skipping.
    """
    epoch_days = sorted({(day - date(1970, 1, 1)).days for day in days})
    predicates = []
    for _, group in groupby(enumerate(epoch_days), lambda pair: pair[1] - pair[0]):
        group = [epoch_day for _, epoch_day in group]
        start, end = (
            F.lit(epoch_day * DAY).cast(column_type)
            for epoch_day in (group[0], group[-1] + 1)
        )
        predicates.append((F.col(column_name) >= start) & (F.col(column_name) < end))
    return reduce(or_, predicates, F.lit(False))


def lag_micros() -> Column:
    """Return the event-to-fetch lag in microseconds. Clock skew can make it negative."""
    return F.unix_micros("fetched_at") - F.unix_micros("event_time")


def format_iso_timestamp(epoch_seconds: Column) -> Column:
    """Format epoch seconds as an ISO-8601 UTC string, without fractional seconds or an offset."""
    timestamp_ntz = F.timestamp_add("SECOND", epoch_seconds, _epoch_ntz())
    return F.translate(timestamp_ntz.cast("string"), " ", "T")


def assume_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    epoch_seconds = (
        (timestamp_ntz - _epoch_ntz()).cast("interval second").cast("decimal(19,6)")
    )
    return F.timestamp_micros((epoch_seconds * MICROS).cast("bigint"))


def parse_epoch_text(text: Column) -> Column:
    """Parse an epoch string as a BIGINT. Return null unless it is exactly 1 to 18 ASCII digits."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
