"""Tests that sketches and samples match exact results within their error bounds."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from ratebreaker.analytics import sketches, trips
from ratebreaker.functions.time import DAY, HOUR, MICROS
from ratebreaker.plans import traffic_reports, trip_reports
from ratebreaker.plans.common import read_messages
from tests.builders import (
    count_by_token_and_window,
    load_records,
    collect_sorted_rows,
    parse_token,
    window_of,
)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_devices_are_estimated_within_five_percent(spark, data_dir):
    counts_by_period = defaultdict(Counter)
    for (token, hour), count in count_by_token_and_window(
        load_records(data_dir), HOUR
    ).items():
        for period in [("hour", hour), ("day", hour - hour % DAY), ("all", 0)]:
            counts_by_period[period][token] += count
    estimates = collect_sorted_rows(
        traffic_reports.approx_active_devices(spark, data_dir)
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, counts.total()) for key, counts in counts_by_period.items()
    )
    for grain, period_begin, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(counts_by_period[grain, period_begin]), rel=0.05
        )


def test_finds_all_heavy_hitters_and_excludes_low_traffic_devices(spark, data_dir):
    counts = count_by_token_and_window(load_records(data_dir), DAY)
    daily_totals = Counter()
    for (_, day), count in counts.items():
        daily_totals[day] += count
    columns = [
        "device_token",
        f"unix_date(fetch_date) * {DAY}L",
        "approx_messages",
        "day_total",
    ]
    heavy_hitters = collect_sorted_rows(
        traffic_reports.approx_heavy_devices(spark, data_dir), *columns
    )
    expected_keys = {
        key for key, count in counts.items() if count > 0.002 * daily_totals[key[1]]
    }
    assert expected_keys <= {row[:2] for row in heavy_hitters}
    for token, day, estimate, total in heavy_hitters:
        assert total == daily_totals[day]
        assert abs(estimate - counts[token, day]) <= 0.001 * total <= counts[token, day]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    messages_df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        """CASE WHEN id % 490 = 0 THEN '' WHEN id % 1010 = 1 THEN 'light' ELSE string(id) END
           AS device_token""",
        "timestamp_seconds(0) AS fetched_at",
    )
    heavy_hitters = collect_sorted_rows(
        sketches.heavy_devices(messages_df), "device_token", "approx_messages"
    )
    assert heavy_hitters == [("", pytest.approx(400_000 / 490, abs=200))]


def test_approx_device_breaker_has_no_false_negatives_or_positives(spark, data_dir):
    counts = count_by_token_and_window(load_records(data_dir))
    expected_trips = sorted(
        (*key, count) for key, count in counts.items() if count > 10
    )
    assert (
        collect_sorted_rows(traffic_reports.approx_device_breaker(spark, data_dir))
        == expected_trips
    )


def test_lag_quantiles_are_within_rank_error_bounds(spark, data_dir):
    lags = defaultdict(list)
    for row in load_records(data_dir):
        if row["event_time"] is not None:
            lag = (row["fetched_at"] - row["event_time"]) / MICROS
            lags[row["shard"], window_of(row, DAY) // DAY].append(lag)
    columns = ["shard", "unix_date(fetch_date)", "records", *sketches.LAG_QUANTILES]
    rows = collect_sorted_rows(
        traffic_reports.approx_lag_quantiles(spark, data_dir), *columns
    )
    assert [row[:3] for row in rows] == sorted(
        (*key, len(values)) for key, values in lags.items()
    )
    for shard, day, record_count, *estimates in rows:
        sorted_lags = sorted(lags[shard, day])
        for quantile, estimate in zip(sketches.LAG_QUANTILES.values(), estimates):
            min_rank = max(1, math.floor((quantile - 0.002) * record_count))
            max_rank = min(record_count, math.ceil((quantile + 0.002) * record_count))
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_evidence_sample_is_uniform_and_independent_of_row_order(spark, data_dir):
    records = load_records(data_dir)
    counts = count_by_token_and_window(records)
    payloads_by_group = defaultdict(dict)
    for row in sorted(records, key=lambda row: row["fetched_at"]):
        group = (parse_token(row), window_of(row))
        if counts[group] > 10:
            payloads_by_group[group].setdefault(row["record_id"], row["payload"])

    sampled_rows = collect_sorted_rows(
        trip_reports.trip_evidence_sample(spark, data_dir)
    )
    expected_sizes = {
        group: min(3, len(ids)) for group, ids in payloads_by_group.items()
    }
    assert Counter(row[:2] for row in sampled_rows) == expected_sizes
    relative_ranks = []
    for token, window_begin, record_id, payload, count in sampled_rows:
        payloads_by_id = payloads_by_group[token, window_begin]
        assert (payload, count) == (
            payloads_by_id[record_id],
            counts[token, window_begin],
        )
        relative_ranks.append(
            (sorted(payloads_by_id).index(record_id) + 0.5) / len(payloads_by_id)
        )
    assert statistics.mean(relative_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(relative_ranks))
    )

    shuffled_df = read_messages(spark, data_dir).repartition(5, "payload")
    assert collect_sorted_rows(trips.trip_evidence(shuffled_df)) == sampled_rows
