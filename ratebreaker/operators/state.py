"""Conflict resolution, serialization and expiry for the state table.

State has two representations with the same columns. The *stored* form, used by the key-value
store, holds timestamps as decimal strings. The *typed* form holds them as numeric epoch seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import DEVICE_PREFIX, GLOBAL_ID
from ratebreaker.functions.time import parse_epoch_text

STATE_COLUMNS = (
    "id",
    "window_begin",
    "window_end",
    "accumulate",
    "is_over_threshold",
    "create_timestamp",
    "expired_at",
)
TIME_COLUMNS = ("window_begin", "window_end", "create_timestamp", "expired_at")

# Record version orderings. Both prefer the higher count within the same second. VERSION_BY_WINDOW
# also guards against an old window being replayed with a newer timestamp.
VERSION_BY_TIMESTAMP = ("create_timestamp", "accumulate")
VERSION_BY_WINDOW = ("window_begin", "accumulate", "create_timestamp")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[Column | str],
    *agg_exprs: Column,
) -> DataFrame:
    """Return the latest row per key by `version_cols`, plus any `agg_exprs`. Nulls sort lowest."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_record = F.max_by(F.struct(*non_key_cols), F.struct(*version_cols)).alias(
        "_winner"
    )
    aggregated_df = df.groupBy(*keys).agg(latest_record, *agg_exprs)
    original_cols = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return aggregated_df.select(*original_cols, *aggregated_df.columns[len(keys) + 1 :])


def get_latest_totals(
    changelog: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the latest row per key from a changelog of running totals, which must not be summed.

    Rows that tie on `order` must be identical. Each column can then be aggregated independently,
    which avoids a sort for numeric columns, unlike `get_latest_records`.
    """
    agg_exprs = [
        F.max_by(name, order).alias(name)
        for name in changelog.columns
        if name not in keys
    ]
    return changelog.groupBy(*keys).agg(*agg_exprs).select(*changelog.columns)


def earliest_write_version() -> Column:
    """Return a tiebreaker that prefers a stored row (null `write_id`), then the lowest ID."""
    return F.struct(F.col("write_id").isNull(), F.bitwise_not("write_id"))


def to_typed_state(stored_df: DataFrame) -> DataFrame:
    """Parse stored timestamps into epoch seconds. Strings that are not plain numbers become null."""
    return stored_df.withColumns(
        {name: parse_epoch_text(F.col(name)) for name in TIME_COLUMNS}
    )


def to_stored_state(typed_df: DataFrame) -> DataFrame:
    """Cast the timestamps of typed state to the decimal strings used by the key-value store."""
    return typed_df.withColumns(
        {name: F.col(name).cast("string") for name in TIME_COLUMNS}
    )


def to_typed_writes(writes: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Convert the timestamps of logged writes to epoch seconds and add `expired_at`."""
    time_cols = ("window_begin", "window_end", "create_timestamp")
    typed_df = writes.withColumns({name: F.unix_seconds(name) for name in time_cols})
    return typed_df.withColumn(
        "expired_at", F.col("create_timestamp") + limits.ttl_seconds
    )


def apply_writes(
    stored_df: DataFrame, writes: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Upsert logged writes into stored state using the store's conditional write semantics.

    The store compares timestamps as strings and accepts only a strictly greater one. Applying the
    writes in order therefore leaves the first write with the greatest timestamp, which can be
    found in a single aggregation.
    """
    updates = to_stored_state(to_typed_writes(writes, limits)).select(
        *STATE_COLUMNS, "write_id"
    )
    candidates = stored_df.unionByName(updates, allowMissingColumns=True)
    return get_latest_records(
        candidates, ["id"], ["create_timestamp", earliest_write_version()]
    ).drop("write_id")


def compact_writes(writes: DataFrame) -> DataFrame:
    """Keep the latest running total per run, breaker and window, and count `superseded` writes."""
    keys = ["run_id", "id", "_window"]
    keyed_df = writes.withColumn("_window", F.unix_seconds("window_begin"))
    superseded_count = (F.count("*") - 1).alias("superseded")
    return get_latest_records(
        keyed_df, keys, ["batch_no", "write_id"], superseded_count
    ).drop("_window")


def filter_unexpired(state: DataFrame, as_of: int) -> DataFrame:
    """Drop rows of stored or typed state that have expired by `as_of` (epoch seconds)."""
    return state.filter(F.coalesce(_parse_expiry() > as_of, F.lit(True)))


def filter_blocking(state: DataFrame, as_of: int) -> DataFrame:
    """Return rows of stored or typed state that are over the threshold and expire after `as_of`."""
    return state.filter(F.col("is_over_threshold") & (_parse_expiry() > as_of))


def get_expiry_status(state: DataFrame, as_of: int) -> DataFrame:
    """Classify each row as 'live', 'expired' or 'undated' at `as_of`, and flag blocking rows."""
    expiry = F.col("expired_at")
    is_live = expiry > as_of
    status = F.when(is_live, "live").when(~is_live, "expired").otherwise("undated")
    return state.withColumn("expired_at", _parse_expiry()).select(
        "id",
        "expired_at",
        status.alias("status"),
        F.when(is_live, expiry - as_of).alias("seconds_left"),
        F.coalesce(is_live & F.col("is_over_threshold"), F.lit(False)).alias(
            "is_blocking"
        ),
    )


def migrate(stored_df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Convert stored state to typed form and repair it. `status` is 'ok', 'repaired' or 'rejected'.

    Older jobs wrote a device window's start as its end, and manual edits left rows without a
    valid expiry; both values can be derived. Rows with any other missing or invalid field are
    rejected without repair. The `stored` struct preserves the original timestamp strings.
    """
    typed_df = to_typed_state(stored_df.withColumn("stored", F.struct(*TIME_COLUMNS)))
    begin = F.col("window_begin")
    end = F.col("window_end")
    expiry = F.col("expired_at")

    can_migrate = (F.col("id") == GLOBAL_ID) | F.col("id").startswith(DEVICE_PREFIX)
    for name in ("window_begin", "create_timestamp", "accumulate", "is_over_threshold"):
        can_migrate &= F.col(name).isNotNull()
    needs_end_repair = can_migrate & (end.isNull() | (end <= begin))
    needs_expiry_repair = can_migrate & expiry.isNull()

    default_expiry = F.col("create_timestamp") + limits.ttl_seconds
    status = (
        F.when(~can_migrate, "rejected")
        .when(needs_end_repair | needs_expiry_repair, "repaired")
        .otherwise("ok")
    )
    return typed_df.withColumns(
        {
            "window_end": F.when(
                needs_end_repair, begin + limits.window_seconds
            ).otherwise(end),
            "expired_at": F.when(needs_expiry_repair, default_expiry).otherwise(expiry),
            "status": status,
        }
    )


def _parse_expiry() -> Column:
    return parse_epoch_text(F.col("expired_at").cast("string"))
