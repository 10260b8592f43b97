"""Verdicts from manual device reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.operators.state import get_latest_records


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a non-null verdict for each device."""
    verdicts = reviews.filter(F.col("is_faulty").isNotNull())
    return get_latest_records(verdicts, ["device_token"], ["reviewed_at", "review_id"])
