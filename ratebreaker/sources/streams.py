"""Streaming sources of raw records, each with an explicit schema and a per-trigger input limit.

Every message source provides `payload`, `event_time` (when the stream ingested the record) and
`fetched_at` (when the job fetched it, which the breakers use as the current time).
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebreaker.functions.time import MICROS
from ratebreaker.sources.tables import RECORD_SCHEMA, SCHEMAS
from ratebreaker.storage.files import Location


class RecordSource(Protocol):
    """Interface for the input source of a breaker job."""

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream the records ingested at or after `since`, or all records if it is None."""


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int = 1000,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a directory's files, oldest first, or a single file."""
    if Location(spark, path).is_file():
        # Spark's file source requires a directory unless the path is a glob pattern.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    return reader.option("maxFilesPerTrigger", files_per_trigger).load(path)


def filter_ingested_since(records: DataFrame, since: datetime | None) -> DataFrame:
    """If `since` is set, drop records whose `event_time` is earlier or null."""
    return records if since is None else records.filter(F.col("event_time") >= since)


@dataclass(frozen=True)
class FileSource:
    """Reads records from a directory of Parquet, ORC, JSON, CSV or text files.

    If missing from the schema, `event_time` defaults to the file modification time and
    `fetched_at` defaults to the processing time.
    """

    path: str
    file_format: str = "parquet"
    schema: str = RECORD_SCHEMA
    payload_column: str = "payload"
    files_per_trigger: int = 1000
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream the records ingested at or after `since`, or all records if it is None."""
        raw_df = read_file_stream(
            spark,
            self.path,
            self.schema,
            self.files_per_trigger,
            self.file_format,
            **self.options,
        )
        return self._as_records(raw_df, since)

    def read_stored(
        self, spark: SparkSession, paths: Sequence[str], since: datetime | None = None
    ) -> DataFrame:
        """Batch-read the given files, applying the same transformations as the stream."""
        escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        return self._as_records(self._stored_files(spark, escaped_paths), since)

    def records_time(self) -> bool:
        """Return whether `fetched_at` comes from the files and may therefore be out of order."""
        return "fetched_at" in StructType.fromDDL(self.schema).names

    def disorder(self, spark: SparkSession, modified_after: int) -> tuple[int, int]:
        """Return the stream's maximum lateness in seconds and its latest file modification time.

        Only files modified after `modified_after` (epoch microseconds) are considered. Lateness is
        zero if they all fit in one trigger. Scans the timestamp column and sorts one row per file.
        """
        raw_df = self._stored_files(spark, [self.path])
        modified_at = F.unix_micros("_metadata.file_modification_time")
        fetched_at = F.unix_micros("fetched_at")
        file_ranges_df = (
            raw_df.filter(modified_at > modified_after)
            .groupBy("_metadata.file_path", modified_at.alias("landed"))
            .agg(F.min(fetched_at).alias("first"), F.max(fetched_at).alias("last"))
        )
        # Files with the same modification time may be read in any order.
        mtime_window = Window.orderBy("landed")
        max_seen = F.max("last").over(
            mtime_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        is_tied = F.count("*").over(mtime_window.rangeBetween(0, 0)) > 1
        max_seen = F.when(is_tied, F.max("last").over(mtime_window)).otherwise(max_seen)
        lateness_df = file_ranges_df.withColumn(
            "back", F.greatest(max_seen - F.col("first"), F.lit(0))
        )
        file_count, max_lateness, latest_mtime = lateness_df.agg(
            F.count("*"), F.max("back"), F.max("landed")
        ).first()
        seconds = (
            math.ceil(max_lateness / MICROS)
            if file_count > self.files_per_trigger
            else 0
        )
        return seconds, latest_mtime or modified_after

    def _stored_files(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return (
            spark.read.format(self.file_format)
            .schema(self.schema)
            .load(paths, **self.options)
        )

    def _as_records(self, raw_df: DataFrame, since: datetime | None) -> DataFrame:
        defaults = {
            "event_time": F.col("_metadata.file_modification_time"),
            "fetched_at": F.current_timestamp(),
        }
        columns = {
            name: value
            for name, value in defaults.items()
            if name not in raw_df.columns
        }
        escaped_name = self.payload_column.replace("`", "``")
        columns["payload"] = F.col(f"`{escaped_name}`").cast("string")
        return filter_ingested_since(raw_df.withColumns(columns), since)


@dataclass(frozen=True)
class KafkaSource:
    """Reads records from a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    records_per_trigger: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, since: datetime | None) -> dict[str, str]:
        """Build connector options to start at `since`, or at the earliest offsets if it is None."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "maxOffsetsPerTrigger": str(self.records_per_trigger),
        }
        if since is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return {**options, **self.options}

    @staticmethod
    def to_records(kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the record schema."""
        record_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
        return kafka_df.select(
            record_id.alias("record_id"),
            F.col("partition").cast("string").alias("shard"),
            F.col("key").cast("string").alias("sender_key"),
            F.col("timestamp").alias("event_time"),
            F.current_timestamp().alias("fetched_at"),
            F.col("value").cast("string").alias("payload"),
        )

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream the records ingested at or after `since`, or all records if it is None."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(since))
        return self.to_records(reader.load())


@dataclass(frozen=True)
class WriteLogSource:
    """Reads breaker records that other jobs have logged as Parquet files."""

    path: str
    files_per_trigger: int = 1000

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream the writes created at or after `since`, or all writes if it is None."""
        writes_df = read_file_stream(
            spark, self.path, SCHEMAS["state_writes"], self.files_per_trigger
        )
        return (
            writes_df
            if since is None
            else writes_df.filter(F.col("create_timestamp") >= since)
        )
