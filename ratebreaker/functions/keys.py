"""Key expressions for breakers in the state table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Downstream consumers of the state table depend on these exact values.
GLOBAL_ID = "db"
DEVICE_PREFIX = "device#"
MISSING_TOKEN = "None"


def device_id(token: Column | str) -> Column:
    """Build a device's breaker ID. Messages without a token share one breaker."""
    return F.concat(F.lit(DEVICE_PREFIX), F.coalesce(token, F.lit(MISSING_TOKEN)))


def breaker_id() -> Column:
    """Build the breaker ID from the `is_global` and `device_token` columns."""
    return (
        F.when(F.col("is_global"), GLOBAL_ID)
        .otherwise(device_id("device_token"))
        .alias("id")
    )


def no_token() -> Column:
    """Flag device rows with a null token, to distinguish them from the literal token 'None'."""
    return (~F.col("is_global") & F.col("device_token").isNull()).alias("no_token")
