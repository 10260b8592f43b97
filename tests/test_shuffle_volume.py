"""Test the shuffle volume of expensive operators on data skewed to one window or root cause."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ratebreaker import Limits
from ratebreaker.analytics import device_groups, sketches, trips, tuning, write_audit
from ratebreaker.batch import intake
from ratebreaker.operators import components
from ratebreaker.operators.breaker import trip_moments, tripped_devices
from ratebreaker.session import session_settings
from ratebreaker.storage.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.shuffles import collect_shuffle_metrics

THRESHOLDS = [100, 5000, 100_000]
HOT_DEVICE_ROWS = 66_667


@pytest.fixture(autouse=True)
def real_shuffles(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def stored(monkeypatch):
    """Return a function listing the DataFrames the patched modules have passed to `materialize`."""
    spy = Mock(wraps=materialize)
    for module in (components, device_groups, intake, trips, write_audit):
        monkeypatch.setattr(module, "materialize", spy)
    return lambda: [call.args[0] for call in spy.call_args_list]


@pytest.fixture(scope="module")
def hot_window(spark):
    """Return 200,000 records, 3 ms apart, in one window. Every third is from one hot device."""
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id * 7919 % 200000 AS record_id",
        "if(record_id % 3 = 0, 'hot', string(record_id)) AS device_token",
        "timestamp_millis(3 * record_id) AS fetched_at",
    )
    return materialize(
        df.withColumn("payload", F.to_json(F.struct("device_token"))), "window"
    )


def count_shuffled_rows(*dfs):
    return sum(row_count for df in dfs for row_count, _ in collect_shuffle_metrics(df))


def estimate_max_task_rows(*dfs):
    shuffles = [shuffle for df in dfs for shuffle in collect_shuffle_metrics(df)]
    return max(
        row_count * max(sizes) / sum(sizes)
        for row_count, sizes in shuffles
        if row_count
    )


@pytest.mark.parametrize("limit", THRESHOLDS)
def test_trip_moments_do_not_shuffle_window_to_one_partition(hot_window, limit):
    arrivals_df = hot_window.selectExpr("'db' AS id", "fetched_at", "1 AS accumulate")
    trip_times_df = trip_moments(arrivals_df, ["id"], limit)
    assert collect_sorted_rows(trip_times_df, "unix_millis(fetched_at)") == [
        (3 * limit,)
    ]
    assert estimate_max_task_rows(trip_times_df) < 40_000


@pytest.mark.parametrize("limit", THRESHOLDS)
def test_quota_admission_does_not_shuffle_window_to_one_partition(
    hot_window, tmp_path, stored, limit
):
    limits = Limits(db_threshold=limit, device_threshold=limit // 10)
    admitted_df = intake.admit(
        hot_window.drop("device_token"), str(tmp_path), limits
    ).read("admitted")
    agg_exprs = ["count(*)", "count_if(device_token = 'hot')", "max(record_id)"]
    assert collect_sorted_rows(admitted_df, *agg_exprs) == [
        (limit, limit // 10, limit * 135 // 100 - 1)
    ]
    assert estimate_max_task_rows(*stored()) < 70_000


def test_shared_counters_shuffle_fewer_rows_than_exact_counts(hot_window):
    trips_df = sketches.shared_counter_trips(hot_window)
    assert collect_sorted_rows(trips_df) == [("hot", 0, HOT_DEVICE_ROWS)]
    assert count_shuffled_rows(trips_df) < 0.85 * count_shuffled_rows(
        tripped_devices(hot_window)
    )
    single_partition_df = hot_window.coalesce(1)
    assert (
        count_shuffled_rows(sketches.shared_counter_trips(single_partition_df))
        < 0.3 * 133_334
    )


def test_trip_evidence_shuffles_only_sampled_payloads(hot_window, stored):
    evidence_df = trips.trip_evidence(hot_window)
    assert evidence_df.count() == 3
    assert count_shuffled_rows(evidence_df) < 20
    assert not any("payload" in df.columns for df in stored())


def test_checks_in_same_second_are_distributed_across_tasks(spark, hot_window, stored):
    checks_df = hot_window.selectExpr(
        "record_id AS check_id", "device_token", "timestamp_seconds(299) AS asked_at"
    )
    writes_df = spark.range(1).selectExpr(
        "7 AS write_id",
        "'db' AS id",
        "true AS is_over_threshold",
        "timestamp(0) AS create_timestamp",
    )
    decisions_df = write_audit.gate_decisions(checks_df, writes_df)
    denied_count_df = decisions_df.agg(F.count_if(~F.col("allowed")))
    assert collect_sorted_rows(denied_count_df) == [(200_000,)]
    assert estimate_max_task_rows(denied_count_df, *stored()) < HOT_DEVICE_ROWS


def test_co_tripping_groups_scale_linearly_with_device_count(spark, stored):
    def count_processed_rows(num_devices):
        start_index = len(stored())
        messages_df = spark.range(num_devices * 22).selectExpr(
            "string(id DIV 22) AS device_token",
            "timestamp_seconds(600 * if(id % 11 < 10, id % 11, 10 + id DIV 22)) AS fetched_at",
        )
        groups_df = device_groups.co_tripping_groups(
            messages_df, Limits(device_threshold=1)
        )
        assert set(collect_sorted_rows(groups_df, "links", "group_size")) == {
            (num_devices - 1, num_devices)
        }
        materialized_dfs = stored()[start_index:]
        return count_shuffled_rows(*materialized_dfs) + sum(
            df.count() for df in materialized_dfs
        )

    assert count_processed_rows(1000) < 2.2 * count_processed_rows(500)


@pytest.mark.parametrize(
    ("devices", "sizes"), [(4000, [1, 2]), (1000, [1, 2, 4, 5, 6, 7, 8, 9])]
)
def test_backtest_parallelism_scales_with_devices_and_window_sizes(
    spark, monkeypatch, devices, sizes
):
    monkeypatch.setattr(tuning, "_COUNTS_PER_TASK", 1000)
    messages_df = spark.range(4 * devices).selectExpr(
        "string(id div 4) AS device_token",
        "timestamp_seconds(id % 4 * 60) AS fetched_at",
    )
    versions_df = spark.range(1).select(
        F.explode(F.lit(sizes)).alias("settings_version")
    )
    settings = """to_json(map('trigger_interval_sec', 1, 'window_size_minute', settings_version,
                              'db_threshold', 1, 'device_threshold', 1)) AS settings_json"""
    versions_df = versions_df.selectExpr(
        "*", "timestamp_seconds(0) AS saved_at", settings
    )
    result_df = tuning.settings_backtest(messages_df, versions_df)

    assert estimate_max_task_rows(result_df) * len(sizes) < 2000
    expected_multi_window = {
        1: (4, 4, 0, 0, 0),
        2: (2, 2, 2 * devices, devices, 2 * devices),
    }
    expected_single_window = (1, 1, devices, devices, 3 * devices)
    assert sorted(result_df.collect()) == [
        (size, *expected_multi_window.get(size, expected_single_window))
        for size in sizes
    ]
