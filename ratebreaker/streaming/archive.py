"""Archive the raw stream for replays and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratebreaker.functions.payload import payload_bytes
from ratebreaker.functions.time import fetch_date
from ratebreaker.sources.tables import RECORD_SCHEMA
from ratebreaker.streaming.job import StreamInput, StreamJob


class RawArchive(StreamJob):
    """Writes every record unchanged, partitioned by `fetch_date`, without a shuffle.

    Spark's file sink logs the files of each committed batch, so a restart creates no duplicates.
    """

    keeps_time = False

    def records(self) -> DataFrame:
        """Read the archived records."""
        schema = f"{RECORD_SCHEMA}, fetch_date DATE"
        return self.spark.read.schema(schema).parquet(self.path("records"))

    def result(self) -> DataFrame:
        """Summarize the archive by day and shard for reconciliation with the source."""
        return (
            self.records()
            .groupBy("fetch_date", "shard")
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.col("payload").isNull()).alias("null_payloads"),
                F.sum(payload_bytes()).alias("payload_bytes"),
                F.min("record_id").alias("first_record_id"),
                F.max("record_id").alias("last_record_id"),
            )
        )

    def _writer(self, stream_input: StreamInput) -> DataStreamWriter:
        writer = stream_input.records.select("*", fetch_date()).writeStream.partitionBy(
            "fetch_date"
        )
        return writer.format("parquet").option("path", self.path("records"))

    def _state_shape(self) -> dict[str, object]:
        return {}
