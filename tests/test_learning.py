"""Test models on held-out data, using synthetic cases where the tables have no labels."""

from __future__ import annotations

import json
import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebreaker.functions.time import DAY, HOUR
from ratebreaker.learning import anomalies, baselines, device_classes, forecasts
from ratebreaker.operators.messages import filter_device_messages
from ratebreaker.plans import model_reports
from ratebreaker.plans.common import HISTORY_END, REVIEWS_HELD_OUT_FROM, read_messages
from ratebreaker.sources.tables import read_table
from tests.awkward import make_edge_case_records, make_edge_case_tables
from tests.builders import (
    START,
    at,
    count_by_token_and_window,
    make_dataframe,
    load_records,
    make_record,
    collect_sorted_rows,
    parse_token,
)

CUTOFF = int(HISTORY_END.timestamp())


def messages(spark, records):
    """Build a device message DataFrame, mixing in malformed records that must be filtered out."""
    malformed = [
        row for row in make_edge_case_records(count=200) if parse_token(row) is None
    ]
    return filter_device_messages(make_dataframe(spark, records + malformed))


def counts_by_device(records):
    device_counts = defaultdict(list)
    for (token, _), count in count_by_token_and_window(records).items():
        device_counts[token].append(count)
    return device_counts


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def iterative_sigma_clip(values):
    remaining, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [
            value
            for value in remaining
            if value <= mean or (value - mean) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            return (
                len(remaining),
                len(values) - len(remaining),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        remaining, iterations = inliers, iterations + 1


def squared_distances_to_centroids(points, clusters):
    centroids = np.array(
        [
            points[clusters == cluster_id].mean(axis=0)
            for cluster_id in np.unique(clusters)
        ]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def find_min_kmeans_cost(points, num_restarts=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        distances = ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2)
        for _ in range(40):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_clipped_baselines_match_iterative_sigma_clipping(spark, small_dir):
    synthetic_counts = {
        "on the bound": [1] * 9 + [2],
        "cascade": [1] * 30 + [3, 9, 27, 81, 243],
        "one": [4],
    }
    records = [*load_records(small_dir), *make_edge_case_records()] + [
        make_record(token, 600 * window)
        for token, counts in synthetic_counts.items()
        for window, count in enumerate(counts)
        for _ in range(count)
    ]
    expected = {
        token: iterative_sigma_clip(counts)
        for token, counts in counts_by_device(records).items()
    }
    assert (expected["on the bound"][2], expected["cascade"][2]) == (0, 5)
    result = collect_sorted_rows(
        baselines.clipped_device_baselines(messages(spark, records))
    )
    assert {row[0]: row[1:] for row in result} == {
        token: pytest.approx(values) for token, values in expected.items()
    }


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_load_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    totals = Counter()
    for (_, begin), count in count_by_token_and_window(load_records(data_dir)).items():
        totals[begin] += count
    rows = collect_sorted_rows(model_reports.load_forecast(spark, data_dir))
    windows = range(CUTOFF, max(totals) + 1, 600)
    assert [row[:2] for row in rows] == [(begin, totals[begin]) for begin in windows]
    assert all(
        forecast >= 0 and will_trip == (forecast > 100)
        for _, _, forecast, will_trip in rows
    )
    error = sum(abs(count - forecast) for _, count, forecast, _ in rows)
    assert error <= 0.85 * sum(
        abs(totals[begin] - totals[begin - DAY]) for begin in windows
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_trip_risk_has_high_auc_and_beats_constant_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = count_by_token_and_window(load_records(data_dir))
    rows = collect_sorted_rows(model_reports.next_window_trip_risk(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(
        (token, begin, count, counts[token, begin + 600] > 10)
        for (token, begin), count in counts.items()
        if begin >= CUTOFF
    )
    outcomes, risks = map(np.array, zip(*(row[3:] for row in rows)))
    assert compute_roc_auc(outcomes, risks) >= 0.85
    assert ((risks - outcomes) ** 2).mean() < outcomes.var()


def test_forecasts_learn_synthetic_patterns_mixed_with_edge_cases(spark):
    rng = random.Random(8)
    records = make_edge_case_records(count=300)
    level = 6
    burst_remaining = 0
    for window in range(7 * 144):
        level = min(10, max(1, level + rng.choice([-1, 0, 1])))
        burst_remaining = max(0, burst_remaining - 1) if rng.random() > 0.02 else 12
        for token in ["drifting"] * level + ["stormy"] * (14 if burst_remaining else 1):
            records.append(make_record(token, 600 * (window + rng.random())))
    totals = Counter(
        begin for _, begin in count_by_token_and_window(records).elements()
    )

    loads = collect_sorted_rows(
        forecasts.load_forecast(messages(spark, records), HISTORY_END)
    )
    error = sum(abs(count - forecast) for _, count, forecast, _ in loads)
    assert error < 0.6 * sum(
        abs(count - totals[begin - DAY]) for begin, count, *_ in loads
    )
    risk_df = forecasts.next_window_trip_risk(messages(spark, records), HISTORY_END)
    assert (
        compute_roc_auc(*zip(*collect_sorted_rows(risk_df, "trips_next", "risk"))) > 0.9
    )


def test_forecasts_do_not_leak_future_data(spark, tiny_dir):
    spike_at = CUTOFF + 12 * HOUR
    spike_records = [
        make_record("flood", spike_at - START + n % 1800) for n in range(900)
    ]
    base_records = [*load_records(tiny_dir), make_record("flood", spike_at - START - 1)]
    loads, risks = [], []
    for messages_df in (
        messages(spark, base_records),
        messages(spark, base_records + spike_records),
    ):
        load_df = forecasts.load_forecast(messages_df, HISTORY_END).filter(
            f"window_begin <= {spike_at}"
        )
        risk_df = forecasts.next_window_trip_risk(messages_df, HISTORY_END)
        risk_df = risk_df.filter(f"window_begin < {spike_at}")
        loads.append(
            [
                row[-1]
                for row in collect_sorted_rows(load_df, "window_begin", "forecast")
            ]
        )
        risks.append(
            [
                row[-1]
                for row in collect_sorted_rows(
                    risk_df, "device_token", "window_begin", "risk"
                )
            ]
        )
    assert loads[0] == pytest.approx(loads[1])
    assert risks[0] == pytest.approx(risks[1], abs=2e-6)


@pytest.mark.parametrize(
    "times", [[0], [6 * DAY], [5 * DAY - 1, 5 * DAY, 6 * DAY]], ids=str
)
def test_forecasts_handle_minimal_history(spark, times):
    messages_df = messages(spark, [make_record("a", seconds) for seconds in times])
    loads = collect_sorted_rows(
        forecasts.load_forecast(messages_df, HISTORY_END), "forecast"
    )
    risks = collect_sorted_rows(
        forecasts.next_window_trip_risk(messages_df, HISTORY_END), "risk"
    )
    assert len(risks) == sum(seconds >= 5 * DAY for seconds in times)
    assert all(0 <= value <= 2 for (value,) in loads) and all(
        0 <= risk <= 1 for (risk,) in risks
    )


def test_classifier_detects_faults_without_label_leakage(spark, medium_dir):
    scored = collect_sorted_rows(
        model_reports.faulty_device_classifier(spark, medium_dir)
    )
    held_out = [
        (is_faulty, score) for _, is_faulty, split, score in scored if split == "test"
    ]
    assert compute_roc_auc(*zip(*held_out)) >= 0.75

    flipped_label = F.col("is_faulty") != (
        F.col("reviewed_at") >= REVIEWS_HELD_OUT_FROM
    )
    flipped_df = read_table(spark, medium_dir, "device_reviews").withColumn(
        "is_faulty", flipped_label
    )
    messages_df = read_messages(spark, medium_dir)
    rescored_df = device_classes.score_faulty_devices(
        messages_df, flipped_df, REVIEWS_HELD_OUT_FROM
    )
    assert collect_sorted_rows(rescored_df, "device_token", "fault_score") == [
        (row[0], row[3]) for row in scored
    ]


def test_classifier_separates_resending_devices_from_others_with_equal_volume(spark):
    records = make_edge_case_records(count=300)
    reviews = []
    for device_id in range(24):
        token = f"d{device_id}"
        is_resending = device_id % 2 == 0
        for second in range(20 + device_id // 2):
            message = {
                "device_token": token,
                "data": ["stuck" if is_resending else str(second)],
            }
            records.append(make_record(token, second, payload=json.dumps(message)))
        reviews.append(
            (device_id, token, at((10 if device_id < 14 else 11) * DAY), is_resending)
        )
    scored_df = device_classes.score_faulty_devices(
        messages(spark, records),
        make_dataframe(spark, reviews, "device_reviews"),
        REVIEWS_HELD_OUT_FROM,
    )
    held_out = collect_sorted_rows(
        scored_df.filter("label_set = 'test'"), "is_faulty", "fault_score > 0.5"
    )
    assert held_out == [(False, False)] * 5 + [(True, True)] * 5


def test_device_label_comes_from_latest_non_null_review(spark, awkward_dir):
    labels = dict.fromkeys(
        counts_by_device(load_records(awkward_dir)), (None, "unlabelled")
    )
    reviews = sorted(
        make_edge_case_tables()["device_reviews"], key=lambda row: (row[2], row[0])
    )
    for _, token, reviewed_at, is_faulty in reviews:
        if token in labels and is_faulty is not None:
            labels[token] = (
                is_faulty,
                "train" if reviewed_at < at(11 * DAY) else "test",
            )
    scored = collect_sorted_rows(
        model_reports.faulty_device_classifier(spark, awkward_dir)
    )
    assert {row[0]: row[1:3] for row in scored} == labels
    assert all(0 <= row[3] <= 1 for row in scored)


def test_clusters_converge_with_cost_near_reference_kmeans(spark, small_dir):
    rows = collect_sorted_rows(
        model_reports.device_behaviour_clusters(spark, small_dir)
    )
    device_counts = counts_by_device(load_records(small_dir))
    features = [
        (token, sum(counts), len(counts), max(counts))
        for token, counts in device_counts.items()
    ]
    assert [row[:4] for row in rows] == sorted(features)

    points = np.log([row[1:4] for row in rows])
    clusters = np.array([row[4] for row in rows])
    assert set(clusters) == set(range(5))
    distances = squared_distances_to_centroids(points, clusters)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert distances[
        np.arange(len(rows)), clusters
    ].sum() <= 1.25 * find_min_kmeans_cost(points)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_matches_distinct_device_profiles(spark, kinds):
    records = [make_record(f"common-{n}", 0) for n in range(200)]
    records += [
        make_record(f"rare-{kind}", 0)
        for kind in range(1, kinds)
        for _ in range(50 + kind)
    ]
    cluster_ids = set(
        collect_sorted_rows(
            device_classes.behaviour_clusters(messages(spark, records)), "cluster_no"
        )
    )
    assert cluster_ids == {(cluster_id,) for cluster_id in range(kinds)}


def test_flags_anomalous_windows_below_rate_threshold(spark):
    def make_reading(device, seconds, data):
        return make_record(
            device, seconds, payload=json.dumps({"device_token": device, "data": data})
        )

    rng = random.Random(5)
    records = [
        make_reading(
            f"d{device}", 600 * window + 150 * n + rng.random(), [str(rng.random())]
        )
        for device in range(10)
        for window in range(60)
        for n in range(4)
    ]
    anomaly_times = [DAY + 150 * n for n in range(4)]
    records += [
        make_reading("d0", seconds, [str(seconds) * 900]) for seconds in anomaly_times
    ]
    records += [
        make_reading("d1", DAY + n / 100, [str(rng.random())]) for n in range(4)
    ]
    records += [make_reading("d2", seconds, [str(1 / 3)]) for seconds in anomaly_times]
    records += [
        make_reading("d3", seconds, str(rng.random())) for seconds in anomaly_times
    ]
    scores_df = anomalies.device_anomaly_scores(messages(spark, records))
    assert collect_sorted_rows(
        scores_df.filter("is_anomaly"), "device_token", "main_signal", "accumulate"
    ) == [
        ("d0", "size", 4),
        ("d1", "burstiness", 4),
        ("d2", "repetition", 4),
        ("d3", "missing_data", 4),
    ]


def test_every_edge_case_window_gets_a_finite_score(spark, awkward_dir):
    scores = collect_sorted_rows(
        model_reports.device_anomaly_scores(spark, awkward_dir)
    )
    assert {row[:2]: row[2] for row in scores} == count_by_token_and_window(
        load_records(awkward_dir)
    )
    assert all(0 <= row[4] < math.inf for row in scores)


def test_change_points_detect_level_shifts_but_not_bursts_or_seasonality(spark):
    rates = {
        "up": lambda hour: 2 if hour < 80 else 9,
        "down": lambda hour: 12 if hour < 101 else 1,
        "burst": lambda hour: 60 if 80 <= hour < 84 else 3,
        "daytime": lambda hour: 10 if 8 <= hour % 24 < 18 else 0,
        "steady": lambda hour: 4,
    }
    rng = random.Random(6)
    records = [
        make_record(token, HOUR * (hour + rng.random()))
        for token, rate in rates.items()
        for hour in range(7 * 24)
        for _ in range(round(rate(hour) * rng.uniform(0.8, 1.2)))
    ]
    change_points_df = anomalies.rate_change_points(
        messages(spark, records + make_edge_case_records())
    )
    assert collect_sorted_rows(
        change_points_df,
        "device_token",
        f"(change_at - {START}) DIV {HOUR}",
        "direction",
    ) == [
        ("down", 101, "down"),
        ("up", 80, "up"),
    ]


def test_change_points_report_rate_ratio_for_low_volume_devices(spark):
    daily_rates = {
        "a": (2, 12),
        "b": (4, 16),
        "c": (8, 16),
        "d": (12, 0),
        "e": (24, 72),
        "f": (6, 6),
    }
    records = [
        make_record(token, DAY * (day + n / rates[day >= 3]))
        for token, rates in daily_rates.items()
        for day in range(7)
        for n in range(rates[day >= 3])
    ]
    change_points_df = anomalies.rate_change_points(
        filter_device_messages(make_dataframe(spark, records))
    )
    within_tolerance = f"abs(change_at - {START + 3 * DAY}) <= {3 * HOUR}"
    assert collect_sorted_rows(
        change_points_df, "device_token", within_tolerance, "direction", "strength"
    ) == [
        ("a", True, "up", pytest.approx(6)),
        ("b", True, "up", pytest.approx(4)),
        ("c", True, "up", pytest.approx(2)),
        ("d", True, "down", math.inf),
        ("e", True, "up", pytest.approx(3)),
    ]


@pytest.mark.parametrize("burst", [1, 12], ids=["steady", "bursty"])
def test_change_points_have_low_false_positive_rate(spark, burst):
    rng, num_devices = random.Random(8), 400
    records = [
        make_record(f"d{device}", second)
        for device in range(num_devices)
        for second in rng.sample(range(7 * DAY), rng.choice([5, 20, 80]))
        for _ in range(rng.randint(1, burst))
    ]
    change_points_df = anomalies.rate_change_points(
        filter_device_messages(make_dataframe(spark, records))
    )
    assert change_points_df.count() <= 0.01 * num_devices
