"""Helpers for reading and overriding Spark session configuration."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Smaller tasks are not worth the scheduling overhead.
MIN_ROWS_PER_TASK = 30_000

_locks: WeakKeyDictionary[SparkSession, threading.RLock] = WeakKeyDictionary()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the task count for a batch of `row_count` rows, capped at the task slot count."""
    return max(1, min(get_task_slots(spark), math.ceil(row_count / MIN_ROWS_PER_TASK)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    A per-session lock serializes overrides from concurrent threads.
    """
    with _locks.setdefault(spark, threading.RLock()) if settings else nullcontext():
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
