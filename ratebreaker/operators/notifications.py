"""Window count notifications for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.functions.time import format_iso_timestamp


def build_notifications(records: DataFrame, kind: str = "window_count") -> DataFrame:
    """Build one JSON `message` per breaker record, with its UTC window bounds and count."""
    payload = F.struct(
        F.lit(kind).alias("type"),
        format_iso_timestamp(F.col("window_begin")).alias("begin"),
        format_iso_timestamp(F.col("window_end")).alias("end"),
        F.col("accumulate").alias("count"),
    )
    return records.select(
        "id", "no_token", "window_begin", F.to_json(payload).alias("message")
    )
