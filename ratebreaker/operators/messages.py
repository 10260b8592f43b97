"""Parse raw records into messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ratebreaker.functions.payload import (
    count_items,
    prevent_inlining,
    is_plain_message,
    json_field,
    parse_fields,
    parse_token,
    extract_plain_data,
    extract_plain_token,
    message_or_null,
)
from ratebreaker.functions.time import assume_utc


def parse(records: DataFrame) -> DataFrame:
    """Parse the payload into a `message` struct. Malformed records are kept with null fields."""
    parsed_df = records.withColumn(
        "message", prevent_inlining(parse_fields(F.col("payload")))
    )
    return parsed_df.withColumn("message", message_or_null(F.col("message")))


def decode(records: DataFrame) -> DataFrame:
    """Add the message's `device_token`, its `data` and the number of items, `data_count`."""
    flattened_df = (
        parse(records)
        .select("*", "message.device_token", "message.data")
        .drop("message")
    )
    return flattened_df.withColumn("data_count", F.array_size("data"))


def with_token(records: DataFrame) -> DataFrame:
    """Add `device_token`, the only field needed for counting. It is null for malformed records.

    Input that has a `device_token` column and no `payload` column is returned unchanged.
    """
    if "payload" not in records.columns and "device_token" in records.columns:
        return records
    return records.withColumn(
        "device_token", prevent_inlining(parse_token(F.col("payload")))
    )


def filter_device_messages(records: DataFrame) -> DataFrame:
    """Add `device_token` and drop records where it is null."""
    return with_token(records).filter(F.col("device_token").isNotNull())


def with_item_count(records: DataFrame) -> DataFrame:
    """Add only `data_count`, for reports that need the item count but not the items."""
    return records.withColumn(
        "data_count", prevent_inlining(count_items(F.col("payload")))
    )


def with_fetched_at(records: DataFrame, time_col: str | None = None) -> DataFrame:
    """Set `fetched_at`, the timestamp used by the breakers, from `time_col` or processing time.

    In a streaming query, all rows in a micro-batch share the same processing time. Timestamps
    without a time zone are interpreted as UTC.
    """
    if time_col is None:
        timestamp = F.current_timestamp()
    elif isinstance(records.schema[time_col].dataType, TimestampNTZType):
        timestamp = assume_utc(F.col(time_col))
    else:
        timestamp = F.col(time_col)
    return records.withColumn("fetched_at", timestamp)


def from_events(events: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Convert any event table to messages, using `key_col` as the device token."""
    return with_fetched_at(events, time_col).select(
        F.col(key_col).cast("string").alias("device_token"), "fetched_at"
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add `device_token` and `data` for valid records, and a rejection `reason` for invalid ones.

    The reason is 'empty', 'not_json', 'not_object', 'no_token', 'token_type', 'empty_token' or
    'data_type', whichever applies first. Extra fields and missing `data` are allowed.
    """
    payload = F.col("payload")
    needs_parsing = F.col("_is_suspect")
    parsed_json = F.col("_json")

    def extract_field(name: str, data_type: str, fast_path: Column) -> Column:
        is_valid = F.col("reason").isNull()
        return F.when(~needs_parsing, fast_path).when(
            is_valid, json_field(parsed_json, name).try_cast(data_type)
        )

    return (
        records.withColumn("_is_suspect", payload.isNull() | ~is_plain_message(payload))
        .withColumn(
            "_json", prevent_inlining(F.when(needs_parsing, F.try_parse_json(payload)))
        )
        .withColumn(
            "reason", F.when(needs_parsing, _rejection_reason(payload, parsed_json))
        )
        .withColumn(
            "device_token",
            extract_field("device_token", "string", extract_plain_token(payload)),
        )
        .withColumn(
            "data", extract_field("data", "array<string>", extract_plain_data(payload))
        )
        .drop("_is_suspect", "_json")
    )


def _rejection_reason(payload: Column, parsed_json: Column) -> Column:
    token = json_field(parsed_json, "device_token")
    data = json_field(parsed_json, "data")
    parse_error = F.when(payload.rlike(r"[^ \t\r\n]"), "not_json").otherwise("empty")
    is_object = F.schema_of_variant(parsed_json).startswith("OBJECT")
    is_valid_data_type = F.schema_of_variant(data).isin(
        "ARRAY<STRING>", "ARRAY<VOID>", "VOID"
    )
    return (
        F.when(parsed_json.isNull(), parse_error)
        .when(token.isNull(), F.when(is_object, "no_token").otherwise("not_object"))
        .when(F.is_variant_null(token), "no_token")
        .when(F.schema_of_variant(token) != "STRING", "token_type")
        .when(token.cast("string") == "", "empty_token")
        .when(~is_valid_data_type, "data_type")
    )
