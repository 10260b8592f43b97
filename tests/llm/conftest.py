from __future__ import annotations

import pytest

from ratebreaker.session import session_settings

# Simulate large inputs. On small tables Spark would otherwise broadcast every join, coalesce every
# shuffle into one partition, and pass each task all its rows in a single Arrow batch.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}


@pytest.fixture(scope="package", autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
