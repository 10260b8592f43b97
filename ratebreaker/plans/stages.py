"""Plans for inspecting the output of each breaker pipeline stage on the recorded traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import GLOBAL_ID, device_id
from ratebreaker.operators import breaker, counts, messages
from ratebreaker.operators.counts import Scope
from ratebreaker.operators.state import to_stored_state
from ratebreaker.plans.common import WITH_BREAKERS, WITH_MESSAGES, with_breakers
from ratebreaker.sources.tables import read_columns, read_records

EVENT_LIMITS = Limits(window_seconds=3600, db_threshold=14, device_threshold=1)

_DATA = "CASE WHEN data_count IS NOT NULL THEN body ->> '$.data[*]' END"


def _read_records_with_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.with_token(read_records(spark, data_dir))


def _read_windowed_records(
    spark: SparkSession, data_dir: str, limits: Limits
) -> DataFrame:
    return counts.with_window(
        _read_records_with_token(spark, data_dir), limits.window_seconds
    )


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload with the message schema and serialize it to JSON without null fields."""
    parsed_df = messages.parse(read_records(spark, data_dir))
    json_col = F.coalesce(
        F.to_json("message", {"ignoreNullFields": "true"}), F.lit("{}")
    )
    return parsed_df.select("record_id", json_col.alias("message"))


PARSE_PAYLOAD_SQL = f"""{WITH_MESSAGES}
SELECT record_id,
       json_merge_patch('{{}}', json_object('device_token', device_token, 'data', {_DATA}))::VARCHAR
           AS message
FROM records
"""


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's device token and data into columns."""
    decoded_df = messages.decode(read_records(spark, data_dir))
    return decoded_df.select("record_id", "device_token", "data")


EXTRACT_FIELDS_SQL = (
    f"{WITH_MESSAGES} SELECT record_id, device_token, {_DATA} AS data FROM records"
)


def payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each record's data array, or null if it has none."""
    item_counts_df = messages.with_item_count(read_records(spark, data_dir))
    return item_counts_df.select("record_id", "data_count")


PAYLOAD_SIZE_SQL = f"{WITH_MESSAGES} SELECT record_id, data_count FROM records"


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's processing time and event time in epoch seconds."""
    records_df = read_records(spark, data_dir)
    timestamped_df = records_df.withColumn(
        "processing_time", F.unix_seconds("fetched_at")
    )
    return messages.with_fetched_at(timestamped_df, "event_time").select(
        "record_id",
        "processing_time",
        F.unix_seconds("fetched_at").alias("event_stamp"),
    )


STAMP_TIME_SQL = """
SELECT record_id,
       epoch_us(fetched_at) // 1000000 AS processing_time,
       epoch_us(event_time) // 1000000 AS event_stamp
FROM stream_records
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records with item count and processing time. Malformed records get null fields."""
    return messages.decode(read_records(spark, data_dir)).select(
        "record_id",
        "device_token",
        "data",
        "data_count",
        F.unix_seconds("fetched_at").alias("processing_time"),
    )


DECODE_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT record_id, device_token, {_DATA} AS data, data_count, second AS processing_time FROM records
"""


def tumbling_window(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Assign each record to a tumbling window."""
    windowed_df = counts.with_window(
        read_records(spark, data_dir), limits.window_seconds
    )
    return windowed_df.select("record_id", *counts.window_bounds())


TUMBLING_WINDOW_SQL = f"""{WITH_MESSAGES}
SELECT record_id, window_begin, window_begin + 600 AS window_end FROM records
"""


def window_token_list(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Collect the device tokens of all messages in each window."""
    return counts.collect_window_tokens(_read_windowed_records(spark, data_dir, limits))


WINDOW_TOKEN_LIST_SQL = f"""{WITH_MESSAGES}
SELECT window_begin,
       window_begin + 600 AS window_end,
       coalesce(list(device_token ORDER BY device_token) FILTER (device_token IS NOT NULL), [])
           AS device_token_list,
       count(device_token) AS accumulate
FROM records GROUP BY window_begin
"""


def window_total(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the messages with a device token in each window."""
    totals_df = counts.count_by_breaker(
        _read_windowed_records(spark, data_dir, limits), Scope.GLOBAL
    )
    return totals_df.select("window_begin", "window_end", "accumulate")


WINDOW_TOTAL_SQL = f"""{WITH_BREAKERS}
SELECT window_begin, window_end, accumulate FROM breakers WHERE id = 'db'
"""


def window_device_count(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count messages per device token and window, including the null token."""
    device_counts_df = counts.count_by_breaker(
        _read_windowed_records(spark, data_dir, limits), Scope.DEVICE
    )
    return device_counts_df.select(
        "window_begin", "window_end", "device_token", "accumulate"
    )


WINDOW_DEVICE_COUNT_SQL = f"""{WITH_MESSAGES}
SELECT window_begin, window_begin + 600 AS window_end, device_token, count(*) AS accumulate
FROM records GROUP BY ALL
"""


def state_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct state keys updated by the traffic."""
    id_col = F.explode(F.array(F.lit(GLOBAL_ID), device_id("device_token")))
    return (
        _read_records_with_token(spark, data_dir).select(id_col.alias("id")).distinct()
    )


STATE_KEY_SQL = f"{WITH_BREAKERS} SELECT DISTINCT id FROM breakers"


def circuit_breaker(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the final global and device breaker records for each window in a single pass."""
    return breaker.build_breaker_history(
        _read_records_with_token(spark, data_dir), limits
    )


CIRCUIT_BREAKER_SQL = f"{WITH_BREAKERS} SELECT * FROM breakers"


def global_threshold(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the global breaker record for each window."""
    history_df = breaker.build_breaker_history(
        _read_records_with_token(spark, data_dir), limits, scope=Scope.GLOBAL
    )
    return history_df.drop("no_token")


GLOBAL_THRESHOLD_SQL = (
    f"{WITH_BREAKERS} SELECT * EXCLUDE (no_token) FROM breakers WHERE id = 'db'"
)


def device_threshold(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each device's breaker record for every window in which it was active."""
    return breaker.build_breaker_history(
        _read_records_with_token(spark, data_dir), limits, scope=Scope.DEVICE
    )


DEVICE_THRESHOLD_SQL = f"{WITH_BREAKERS} SELECT * FROM breakers WHERE id <> 'db'"


def epoch_encode(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Convert all breaker records to the key-value store format, with epoch seconds as strings."""
    return to_stored_state(circuit_breaker(spark, data_dir, limits))


EPOCH_ENCODE_SQL = f"""{WITH_BREAKERS}
SELECT * REPLACE (window_begin::VARCHAR AS window_begin,
                  window_end::VARCHAR AS window_end,
                  create_timestamp::VARCHAR AS create_timestamp,
                  expired_at::VARCHAR AS expired_at)
FROM breakers
"""


def tripped_devices(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the devices that exceeded their threshold in each window."""
    return breaker.tripped_devices(_read_records_with_token(spark, data_dir), limits)


TRIPPED_DEVICES_SQL = f"""{WITH_BREAKERS}
SELECT id, no_token, window_begin, window_end, accumulate, accumulate - 10 AS excess
FROM breakers WHERE id <> 'db' AND is_over_threshold
"""


def current_global_window(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the global breaker record for the latest window."""
    return breaker.get_latest_global_record(read_records(spark, data_dir), limits)


CURRENT_GLOBAL_WINDOW_SQL = f"{GLOBAL_THRESHOLD_SQL} ORDER BY window_begin DESC LIMIT 1"


def event_table_breaker(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    time: str = "ts",
    limits: Limits = EVENT_LIMITS,
) -> DataFrame:
    """Apply the breakers to a generic event table, using the `key` column as the device token."""
    events_df = messages.from_events(
        read_columns(spark, data_dir, "events", key, time), key, time
    )
    return breaker.build_breaker_history(events_df, limits).drop("no_token")


_EVENTS = """
    SELECT user_id::VARCHAR AS device_token, epoch_us(ts) // 1000000 AS second
    FROM events WHERE ts IS NOT NULL"""

EVENT_TABLE_BREAKER_SQL = f"""{with_breakers(_EVENTS, "3600", "14", "1", prefix="WITH")}
SELECT * EXCLUDE (no_token) FROM breakers
"""
