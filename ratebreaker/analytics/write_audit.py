"""Audits of the state store and its downstream consumers, based on the state write log.

A write's `stamp` is its `create_timestamp` truncated to seconds, the precision of the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import (
    DEVICE_PREFIX,
    GLOBAL_ID,
    MISSING_TOKEN,
    device_id,
)
from ratebreaker.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    period_begin,
    utc_date,
)
from ratebreaker.operators.lookup import lookup
from ratebreaker.operators.ordered import (
    estimate_range_bounds,
    with_preceding_max,
    collapse_runs,
    with_blocks,
)
from ratebreaker.operators.state import (
    earliest_write_version,
    get_latest_records,
    to_typed_state,
    to_typed_writes,
)
from ratebreaker.session import get_shuffle_partitions
from ratebreaker.storage.scratch import materialize


def effective_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate to the first write per id and second, leaving at most 86,400 per id and day."""
    return writes.groupBy("id", F.unix_seconds("create_timestamp").alias("stamp")).agg(
        F.min("write_id").alias("write_id"),
        F.min_by("is_over_threshold", "write_id").alias("is_over_threshold"),
        F.min_by("accumulate", "write_id").alias("accumulate"),
    )


def rejected_writes(writes: DataFrame) -> DataFrame:
    """Return writes that fail the newer-timestamp check, with the blocking write and a lost-trip flag."""
    timestamp = F.unix_seconds("create_timestamp")
    # The stored write is the earliest one with the highest timestamp so far.
    precedence = F.struct(
        timestamp.alias("stamp"),
        F.bitwise_not("write_id").alias("earliness"),
        "is_over_threshold",
    )
    blocks = with_blocks(writes, "write_id", estimate_range_bounds(writes, "write_id"))
    audited = with_preceding_max(blocks, ["id"], ["write_id"], precedence, "stored")
    seconds_behind = F.col("stored.stamp") - timestamp
    return audited.filter(seconds_behind >= 0).select(
        "write_id",
        "id",
        F.bitwise_not("stored.earliness").alias("blocked_by"),
        seconds_behind.alias("seconds_behind"),
        F.when(seconds_behind == 0, "same_second").otherwise("stale").alias("reason"),
        (F.col("is_over_threshold") & ~F.col("stored.is_over_threshold")).alias(
            "lost_trip"
        ),
    )


def breaker_transitions(writes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each breaker's flag, which the state table does not keep."""
    by_day = effective_writes(writes).withColumn("block", floor_to(F.col("stamp"), DAY))
    return collapse_runs(
        by_day, ["id"], "stamp", "is_over_threshold", {"accumulate": F.max}
    ).select(
        "id",
        F.col("run_first").alias("valid_from"),
        F.col("run_next").alias("valid_to"),
        "is_over_threshold",
        F.col("run_length").alias("writes"),
        F.col("accumulate").alias("peak_accumulate"),
    )


def _open_intervals(records: DataFrame, ttl_seconds: int) -> DataFrame:
    """Return the interval [`opens`, `closes`) of each tripped record, per `id` and `day`."""
    timestamp, day = F.col("stamp"), F.col("day")
    expiry = timestamp + ttl_seconds
    # Explode each write across the days its TTL spans, so days can be processed independently.
    days = F.sequence(floor_to(timestamp, DAY), expiry - 1, F.lit(DAY))
    day_window = Window.partitionBy("id", "day").orderBy("stamp")
    return (
        records.withColumn("day", F.explode(days))
        .withColumn("opens", F.greatest(timestamp, day))
        .withColumn(
            "closes", F.least(F.lead(timestamp).over(day_window), expiry, day + DAY)
        )
        .filter("is_over_threshold AND opens < closes")
    )


def breaker_open_time(writes: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute how long each breaker was open per UTC day, accounting for overwrites and expiry."""
    day = F.col("day")
    opens = F.col("opens")
    closes = F.col("closes")
    intervals = _open_intervals(effective_writes(writes), limits.ttl_seconds)
    day_window = Window.partitionBy("id", "day").orderBy("stamp")
    # Gaps and islands: contiguous intervals have the same cumulative closed time before them.
    island_key = closes - F.sum(closes - opens).over(day_window)
    islands = (
        intervals.withColumn("stretch", island_key)
        .groupBy("id", "day", "stretch")
        .agg(F.sum(closes - opens).alias("seconds"))
    )
    totals = islands.groupBy("id", "day").agg(
        F.sum("seconds").alias("open_seconds"),
        F.max("seconds").alias("longest_open_seconds"),
    )
    return totals.select(
        "id", utc_date(day).alias("open_date"), "open_seconds", "longest_open_seconds"
    )


def gate_decisions(
    checks: DataFrame, writes: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate each downstream check against the global and device state as of the check time.

    Checks and writes are first aggregated together to one row per id and second. Each key is
    evaluated once, regardless of its number of checks, and the decision is joined back to them.
    """
    timestamp = F.col("stamp")
    join_keys = ["id", "stamp"]
    keyed_checks = checks.select(
        "check_id",
        device_id("device_token").alias("id"),
        F.unix_seconds("asked_at").alias("stamp"),
    )
    keyed_writes = writes.withColumn("stamp", F.unix_seconds("create_timestamp"))
    timeline = (
        keyed_checks.unionByName(keyed_writes, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.count("check_id").alias("checks"),
            F.min("write_id").alias("write_id"),
            F.min_by("is_over_threshold", "write_id").alias("is_over_threshold"),
        )
    )
    timeline = materialize(timeline, "timeline").withColumn(
        "block", floor_to(timestamp, DAY)
    )

    record = F.when(
        F.col("write_id").isNotNull(),
        F.struct(timestamp, "write_id", "is_over_threshold"),
    )
    device_state = F.greatest(record, "earlier")
    is_device_open = device_state["is_over_threshold"] & (
        timestamp < device_state["stamp"] + limits.ttl_seconds
    )
    decisions = with_preceding_max(
        timeline, ["id"], ["stamp"], record, "earlier"
    ).filter("checks > 0")

    # Salt the join across all tasks to avoid skew: every device may be checked in the same second.
    num_salts = get_shuffle_partitions(checks.sparkSession)
    open_bitmaps = _open_second_bitmaps(
        timeline.filter(F.col("id") == GLOBAL_ID), limits.ttl_seconds
    )
    decisions = decisions.withColumns(
        {"hour": floor_to(timestamp, HOUR), "lane": F.pmod(F.hash("id"), num_salts)}
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    decisions = decisions.join(
        open_bitmaps.withColumn("lane", all_salts), ["hour", "lane"], "left"
    )
    minute_bits = F.col("minutes")[floor_to(timestamp, MINUTE)]
    decisions = decisions.select(
        *join_keys,
        "checks",
        F.getbit(minute_bits, F.pmod(timestamp, MINUTE).cast("int"))
        .eqNullSafe(1)
        .alias("global_open"),
        is_device_open.eqNullSafe(True).alias("device_open"),
        device_state["write_id"].alias("device_write_id"),
    )
    evaluated_checks = lookup(
        keyed_checks.distinct(),
        materialize(decisions, "answers"),
        join_keys,
        size="checks",
    )
    is_allowed = (~F.col("global_open") & ~F.col("device_open")).alias("allowed")
    return evaluated_checks.select(
        "check_id", "global_open", "device_open", "device_write_id", is_allowed
    )


def _open_second_bitmaps(records: DataFrame, ttl_seconds: int) -> DataFrame:
    """For one breaker, build an hourly map from each minute to a bitmap of its open seconds."""
    minute = F.col("minute")
    one = F.lit(1).cast("bigint")

    def to_bit_mask(time_col: str) -> Column:
        second = F.least(F.greatest(F.col(time_col) - minute, F.lit(0)), F.lit(MINUTE))
        return F.call_function("shiftleft", one, second.cast("int"))

    minutes = F.sequence(
        floor_to(F.col("opens"), MINUTE), F.col("closes") - 1, F.lit(MINUTE)
    )
    return (
        _open_intervals(records, ttl_seconds)
        .withColumn("minute", F.explode(minutes))
        .groupBy("id", "day", "minute")
        .agg(F.sum(to_bit_mask("closes") - to_bit_mask("opens")).alias("bits"))
        .groupBy("id", "day", floor_to(minute, HOUR).alias("hour"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("minute", "bits"))).alias(
                "minutes"
            )
        )
        .select("hour", "minutes")
    )


def run_health(writes: DataFrame) -> DataFrame:
    """Report the silent failures of each run's global and device breakers.

    A batch is missing if it has no writes, and replayed if it has multiple timestamps. Each batch's
    earliest timestamp is used to compute the longest gap and how much earlier one breaker stopped
    than the other. A breaker with no writes still gets a row.
    """
    scope = F.when(F.col("id") == GLOBAL_ID, "db").otherwise("device").alias("scope")
    first_write_at = F.min("create_timestamp")
    last_write_at = F.max("create_timestamp")
    batches = writes.groupBy("run_id", scope, "batch_no").agg(
        F.count("*").alias("writes"),
        (first_write_at < last_write_at).alias("replayed"),
        F.unix_seconds(first_write_at).alias("at"),
    )
    gap = F.col("at") - F.lag("at").over(
        Window.partitionBy("run_id", "scope").orderBy("at")
    )
    batch_no = F.col("batch_no")
    counts = {
        "writes": F.sum("writes"),
        "batches": F.count("*"),
        "missing_batches": F.greatest(F.max(batch_no) + 1, F.lit(0))
        - F.count_if(batch_no >= 0),
        "replayed_batches": F.count_if("replayed"),
    }
    metrics = {
        **counts,
        "longest_pause_sec": F.max("pause"),
        "last_batch_at": F.max("at"),
    }
    by_scope = (
        batches.withColumn("pause", gap)
        .groupBy("run_id", "scope")
        .agg(
            F.struct(*(metric.alias(name) for name, metric in metrics.items())).alias(
                "health"
            )
        )
    )
    by_run = by_scope.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("scope", "health"))).alias("found"),
        F.max("health.last_batch_at").alias("end"),
    )
    report = by_run.withColumn("scope", F.explode(F.lit(["db", "device"])))
    report = report.withColumn("health", F.col("found")[F.col("scope")])
    stopped_early_sec = (F.col("end") - F.col("health.last_batch_at")).alias(
        "stopped_early_sec"
    )
    return report.select("run_id", "scope", "health.*", stopped_early_sec).fillna(
        0, list(counts)
    )


def reconcile_counts(writes: DataFrame) -> DataFrame:
    """Compare the global count with the sum of the device counts for each run and window."""
    window_begin = F.unix_seconds("window_begin").alias("window_begin")
    final_counts = writes.groupBy("run_id", window_begin, "id").agg(
        F.max("accumulate").alias("final")
    )
    breaker_id = F.col("id")
    final_count = F.col("final")
    is_device = breaker_id.startswith(DEVICE_PREFIX) & (
        breaker_id != DEVICE_PREFIX + MISSING_TOKEN
    )
    windows = final_counts.groupBy("run_id", "window_begin").agg(
        F.max(F.when(breaker_id == GLOBAL_ID, final_count)).alias("db_count"),
        F.sum(F.when(is_device, final_count).otherwise(0)).alias("device_sum"),
        F.count_if(is_device).alias("devices"),
    )
    difference = F.col("db_count") - F.col("device_sum")
    status = F.when(difference == 0, "match").when(difference != 0, "mismatch")
    return windows.withColumns(
        {"difference": difference, "status": status.otherwise("no_global")}
    )


def audit_export(stored: DataFrame, writes: DataFrame, exported_at: int) -> DataFrame:
    """Reconcile a state table export with the writes up to the epoch second `exported_at`.

    An id's `status` is 'missing' if absent from the export, 'unlogged' if it has no write,
    'unreadable' if its stored timestamp is not numeric, 'behind' or 'ahead' relative to its latest
    write, 'altered' if only the count or flag differs, and otherwise 'ok'. A row that is ahead
    rejects all writes until the clock catches up with its timestamp.
    """

    def pack_state(df: DataFrame, name: str) -> DataFrame:
        timestamp = F.col("create_timestamp").alias("stamp")
        return df.select(
            "id", F.struct(timestamp, "accumulate", "is_over_threshold").alias(name)
        )

    eligible_writes = to_typed_writes(writes).filter(
        F.col("create_timestamp") <= exported_at
    )
    logged = pack_state(
        get_latest_records(
            eligible_writes, ["id"], ["create_timestamp", earliest_write_version()]
        ),
        "logged",
    )
    stored_timestamp = F.col("stored.stamp")
    logged_timestamp = F.col("logged.stamp")
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("logged").isNull(), "unlogged")
        .when(stored_timestamp.isNull(), "unreadable")
        .when(stored_timestamp < logged_timestamp, "behind")
        .when(stored_timestamp > logged_timestamp, "ahead")
        .when(F.col("stored") != F.col("logged"), "altered")
        .otherwise("ok")
    )
    joined = pack_state(to_typed_state(stored), "stored").join(logged, "id", "full")
    return joined.select(
        "id",
        stored_timestamp.alias("stored_stamp"),
        logged_timestamp.alias("logged_stamp"),
        status.alias("status"),
    )


def state_store_load(writes: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute each minute's write count, peak writes per second and unexpired rows at its end."""
    minute = period_begin("create_timestamp", MINUTE).alias("minute_begin")
    timestamp = F.unix_seconds("create_timestamp").alias("stamp")
    writes_per_second = writes.groupBy(minute, timestamp).agg(
        F.count("*").alias("writes")
    )

    last_writes = writes.groupBy("id", minute.alias("written")).agg(
        F.max(timestamp).alias("stamp")
    )
    last_live_minute = (
        floor_to(F.col("stamp") + limits.ttl_seconds - 1, MINUTE) - MINUTE
    )
    covered_minutes = F.sequence(
        "written", F.greatest("written", last_live_minute), F.lit(MINUTE)
    )
    id_activity = (
        last_writes.withColumn("minute_begin", F.explode(covered_minutes))
        .groupBy("id", "minute_begin")
        .agg(
            F.bool_or(F.col("minute_begin") == F.col("written")).alias("is_written"),
            F.bool_or(F.col("minute_begin") <= last_live_minute).alias("is_live"),
        )
    )
    return (
        writes_per_second.unionByName(id_activity, allowMissingColumns=True)
        .fillna({"writes": 0})
        .groupBy("minute_begin")
        .agg(
            F.sum("writes").alias("writes"),
            F.count_if("is_written").alias("written_ids"),
            F.max("writes").alias("peak_second_writes"),
            F.count_if("is_live").alias("live_ids"),
        )
    )
