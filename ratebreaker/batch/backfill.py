"""Backfill of the global and device breaker history from stored records."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import fetch_date, is_on_days, utc_date
from ratebreaker.operators.breaker import build_breaker_records
from ratebreaker.operators.counts import count_by_breaker, with_window
from ratebreaker.operators.messages import with_token
from ratebreaker.sources.tables import RECORD_SCHEMA
from ratebreaker.storage.tables import DayPartitionedTables

HISTORY = "history"
UNDATED = "undated"
_PARTIAL_COUNTS = "shares"
_DAY = DayPartitionedTables.DAY_COLUMN


def backfill(
    spark: SparkSession,
    source: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    days: Collection[date] | None = None,
) -> DayPartitionedTables:
    """Count the Parquet records at `source` by event time, including all late-arriving records.

    Writes two tables under `output`: `HISTORY`, partitioned by the UTC day of the window start,
    and `UNDATED`, the records without an event time, partitioned by fetch day.

    A run covers whole fetch days: `days` if given, otherwise all days in `source`. It overwrites
    their contribution to both tables, even if it is now empty, and preserves that of other days.
    A third table stores partial counts per fetch day, so a day can be rerun independently even
    though its late records belong to earlier history partitions.
    """
    tables = DayPartitionedTables(
        spark, output, {"window_seconds": limits.window_seconds}
    )
    is_rerun = bool(tables.notes())
    records = (
        spark.read.schema(RECORD_SCHEMA).parquet(source).withColumn(_DAY, fetch_date())
    )
    if days is not None:
        records = records.filter(is_on_days("fetched_at", days))
    windowed = with_window(with_token(records), limits.window_seconds, "event_time")
    partial_counts = count_by_breaker(windowed, time="event_time", by=[_DAY])

    with tables.update() as txn:
        days_with_counts = tables.replace_days(txn, _PARTIAL_COUNTS, partial_counts)
        covered_days = days_with_counts.union(days or ())
        covered_days |= tables.replace_days(
            txn, UNDATED, records.filter("event_time IS NULL"), covered_days
        )
        tables.empty_days(txn, _PARTIAL_COUNTS, covered_days - days_with_counts)

        partial_counts, affected_days = tables.read(_PARTIAL_COUNTS, as_of=txn), []
        if is_rerun:
            old_and_new = tables.read(_PARTIAL_COUNTS, covered_days).union(
                tables.read(_PARTIAL_COUNTS, covered_days, txn)
            )
            affected_days = old_and_new.agg(F.collect_set(_event_day())).first()[0]
            partial_counts = partial_counts.filter(
                is_on_days("window_begin", affected_days, "bigint")
            )
        tables.replace_days(
            txn, HISTORY, _build_history(partial_counts, limits), affected_days
        )
    return tables


def _build_history(partial_counts: DataFrame, limits: Limits) -> DataFrame:
    counts = partial_counts.groupBy(
        "is_global", "device_token", "window_begin", "window_end"
    ).agg(
        F.sum("accumulate").alias("accumulate"), F.max("last_seen").alias("last_seen")
    )
    return build_breaker_records(counts, limits).withColumn(_DAY, _event_day())


def _event_day() -> Column:
    return utc_date(F.col("window_begin"))
