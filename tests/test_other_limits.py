"""Test time-bucketed rules when neither the window size nor the TTL is a multiple of the other."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ratebreaker import Limits
from ratebreaker.analytics.blind_spots import boundary_bursts, early_expiry_gaps
from ratebreaker.functions.time import MICROS
from ratebreaker.plans.common import read_messages, run_replay_job
from ratebreaker.sources.tables import read_records
from ratebreaker.streaming.enforcement import Enforcer
from tests.builders import load_records, collect_sorted_rows, parse_token


@pytest.fixture(params=[(420, 50), (60, 140)], ids=["short expiry", "long expiry"])
def limits(request):
    window, ttl = request.param
    return Limits(window_seconds=window, device_threshold=3, ttl_seconds=ttl)


@pytest.fixture
def arrivals(awkward_dir):
    """Return each device's arrival times in microseconds, sorted in ascending order."""
    times_by_device = defaultdict(list)
    for row in load_records(awkward_dir):
        times_by_device[parse_token(row)].append(row["fetched_at"])
    return {
        token: sorted(times)
        for token, times in times_by_device.items()
        if token is not None
    }


def count_in_current_window(times, now, window_size):
    return bisect_right(times, now) - bisect_left(times, now - now % window_size)


def test_expiry_gaps(spark, awkward_dir, arrivals, limits):
    expected, window_size = [], limits.window_seconds
    for token, times in arrivals.items():
        seconds = [time // MICROS for time in times]
        for now in set(seconds):
            begin = now - now % window_size
            count = count_in_current_window(seconds, now, window_size)
            end = min([begin + window_size, *(ts for ts in seconds if ts > now)])
            if count > limits.device_threshold and now + limits.ttl_seconds < end:
                expected.append((token, begin, now + limits.ttl_seconds, end, count))
    assert collect_sorted_rows(
        early_expiry_gaps(read_messages(spark, awkward_dir), limits)
    ) == sorted(expected)


def test_rolling_peaks(spark, awkward_dir, arrivals, limits):
    expected = []
    window_size = limits.window_seconds * MICROS
    for token, times in arrivals.items():
        rolling_counts = [
            bisect_left(times, now + window_size) - bisect_left(times, now)
            for now in times
        ]
        rolling_peak = max(rolling_counts)
        fixed_peak = max(
            count_in_current_window(times, now, window_size) for now in times
        )
        is_undetected = fixed_peak <= limits.device_threshold < rolling_peak
        expected.append(
            (
                token,
                rolling_peak,
                times[rolling_counts.index(rolling_peak)] // MICROS,
                fixed_peak,
                is_undetected,
            )
        )
    assert collect_sorted_rows(
        boundary_bursts(read_messages(spark, awkward_dir), limits)
    ) == sorted(expected)


def test_enforcement(spark, tmp_path, awkward_dir, arrivals, limits):
    outcomes = Counter()
    window_size = limits.window_seconds * MICROS
    for token, times in arrivals.items():
        for now in times:
            unexpired = [
                ts for ts in times if 0 < now - ts < limits.ttl_seconds * MICROS
            ]
            is_blocked = (
                bool(unexpired)
                and count_in_current_window(times, unexpired[-1], window_size)
                > limits.device_threshold
            )
            outcomes[token, (now - now % window_size) // MICROS, is_blocked] += 1
    groups = sorted({outcome[:2] for outcome in outcomes})
    expected = [
        (*group, outcomes[*group, False], outcomes[*group, True]) for group in groups
    ]
    result_df = run_replay_job(
        read_records(spark, awkward_dir), Enforcer(spark, tmp_path, limits)
    )
    assert collect_sorted_rows(result_df) == expected
