"""Readers for a deployment's stored tables. Explicit schemas avoid the cost of schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stream_records": """
        record_id BIGINT, shard STRING, sender_key STRING,
        event_time TIMESTAMP, fetched_at TIMESTAMP, payload STRING""",
    "state_writes": """
        write_id BIGINT, run_id BIGINT, batch_no BIGINT, id STRING,
        window_begin TIMESTAMP, window_end TIMESTAMP, accumulate BIGINT,
        is_over_threshold BOOLEAN, create_timestamp TIMESTAMP""",
    "breaker_state": """
        id STRING, window_begin STRING, window_end STRING, accumulate BIGINT,
        is_over_threshold BOOLEAN, create_timestamp STRING, expired_at STRING""",
    "gate_checks": "check_id BIGINT, device_token STRING, asked_at TIMESTAMP",
    "device_reviews": """
        review_id BIGINT, device_token STRING, reviewed_at TIMESTAMP, is_faulty BOOLEAN""",
    "job_settings": "settings_version BIGINT, saved_at TIMESTAMP, settings_json STRING",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING",
}

RECORD_SCHEMA = SCHEMAS["stream_records"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at `path` using the schema `SCHEMAS[name]`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_columns(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table, inferring its schema if the declared one is missing any of `columns`."""
    df = read_table(spark, data_dir, name)
    if set(columns) <= set(df.columns):
        return df
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded stream, with one row per delivery of a raw record."""
    return read_table(spark, data_dir, "stream_records")
