"""Tests for streaming policy jobs, covering their rules, restarts and state eviction."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from ratebreaker import InvalidSettings, Limits
from ratebreaker.functions.time import DAY, HOUR, MICROS
from ratebreaker.plans import breaker_jobs, stream_policies
from ratebreaker.streaming.backlog import BacklogRelease
from ratebreaker.streaming.deduplicated import DeduplicatedBreaker
from ratebreaker.streaming.enforcement import Enforcer
from ratebreaker.streaming.event_time import EventTimeBreaker
from ratebreaker.streaming.half_open import HalfOpenBreaker
from ratebreaker.streaming.overload_causes import OverloadCauses
from ratebreaker.streaming.own_limits import PerDeviceLimitBreaker
from ratebreaker.streaming.running_updates import RunningUpdates
from ratebreaker.streaming.sessions import DeviceSessions
from ratebreaker.streaming.silence_alerts import SilenceAlerts
from ratebreaker.streaming.sliding import SlidingBreaker
from ratebreaker.streaming.token_bucket import TokenBucket
from ratebreaker.streaming.trip_alerts import TripAlerts
from tests.builders import (
    START,
    count_by_token_and_window,
    make_dataframe,
    load_records,
    make_record,
    collect_sorted_rows,
    parse_token,
    window_of,
)
from tests.comparison import assert_matches_sql

LIMITS = Limits(db_threshold=3, device_threshold=2)
BUCKET_COLUMNS = ("device_token", "unix_date(fetch_date)", "admitted", "refused")


def run_batches_with_restart(inbox, job_factory, records):
    """Run five batches plus an empty one, with a restart, splitting between tied timestamps."""
    records = sorted(records, key=lambda row: row["fetched_at"])
    fetch_times = [row["fetched_at"] for row in records]
    tie_indices = [
        i for i in range(1, len(fetch_times)) if fetch_times[i - 1] == fetch_times[i]
    ]
    mid = len(tie_indices) // 2
    boundaries = [
        0,
        tie_indices[mid // 3],
        tie_indices[mid],
        tie_indices[mid + 20],
        tie_indices[-mid // 2],
        len(records),
    ]
    batches = [records[start:end] for start, end in pairwise(boundaries)]
    inbox.feed(job_factory(), *batches[:2], [])
    inbox.feed(job_factory(), *batches[2:])
    return job_factory().result()


def carried(job, table_name, *columns):
    return collect_sorted_rows(job.log.latest().read(table_name), *columns)


def compute_expected_phases(records):
    counts = count_by_token_and_window(records)
    phases = []
    for token in {token for token, _ in counts}:
        device_windows = [
            window_begin
            for device_token, window_begin in counts
            if device_token == token
        ]
        pending_phases = []
        for window_begin in range(min(device_windows), max(device_windows) + 1, 600):
            phase = pending_phases.pop(0) if pending_phases else "closed"
            count = counts[token, window_begin]
            if phase != "open" and count > (10 if phase == "closed" else 5):
                pending_phases = ["open", "open", "half_open"]
            if count:
                phases.append((token, window_begin, count, phase))
    return sorted(phases)


def simulate_token_bucket(records, capacity=10, refill_seconds=60):
    buckets, decision_counts = {}, Counter()
    for row in sorted(records, key=lambda row: row["fetched_at"]):
        token, now = parse_token(row), row["fetched_at"]
        balance, last_refill = buckets.get(token, (capacity, now))
        balance = min(
            capacity, balance + Fraction(now - last_refill, refill_seconds * MICROS)
        )
        decision_counts[token, window_of(row, DAY) // DAY, balance >= 1] += 1
        buckets[token] = (balance - (balance >= 1), now)
    device_days = {
        (token, day) for token, day, _ in decision_counts if token is not None
    }
    return sorted(
        (*key, decision_counts[*key, True], decision_counts[*key, False])
        for key in device_days
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (RunningUpdates, breaker_jobs.RUNNING_UPDATES_SQL),
        (EventTimeBreaker, breaker_jobs.EVENT_TIME_BREAKER_STREAM_SQL),
        (TripAlerts, stream_policies.TRIP_ALERT_STREAM_SQL),
        (SilenceAlerts, stream_policies.SILENCE_ALERT_STREAM_SQL),
        (Enforcer, stream_policies.BREAKER_ENFORCEMENT_STREAM_SQL),
        (DeduplicatedBreaker, stream_policies.DEDUPLICATED_BREAKER_STREAM_SQL),
        (SlidingBreaker, stream_policies.SLIDING_BREAKER_STREAM_SQL),
        (OverloadCauses, stream_policies.OVERLOAD_CAUSES_STREAM_SQL),
        (DeviceSessions, stream_policies.DEVICE_SESSIONS_STREAM_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_across_batches_and_restarts(
    spark, tmp_path, inbox, awkward_dir, job_type, sql
):
    records = load_records(awkward_dir)
    result_df = run_batches_with_restart(
        inbox, lambda: job_type(spark, tmp_path / "job"), records
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def test_breaker_phases_match_reference_across_batches(
    spark, tmp_path, inbox, awkward_dir
):
    rng = random.Random(3)
    records = load_records(awkward_dir) + [
        make_record(f"flapping-{device}", 600 * window + 100 * rng.randrange(6))
        for device in range(3)
        for window in range(1000)
        for _ in range(rng.choice([0, 0, 0, 5, 6, 10, 11]))
    ]
    result_df = run_batches_with_restart(
        inbox, lambda: HalfOpenBreaker(spark, tmp_path / "job"), records
    )
    assert collect_sorted_rows(result_df) == compute_expected_phases(records)


def test_breaker_phases_match_reference_on_recorded_traffic(spark, small_dir):
    result_df = stream_policies.half_open_breaker_stream(spark, small_dir)
    assert collect_sorted_rows(result_df) == compute_expected_phases(
        load_records(small_dir)
    )


@pytest.mark.parametrize(
    "bucket", [{}, {"capacity": 2, "refill_seconds": 175}], ids=str
)
def test_token_bucket_matches_reference_across_batches(
    spark, tmp_path, inbox, awkward_dir, bucket
):
    rng = random.Random(4)
    burst = [make_record("flood", DAY + rng.gauss(0, 200)) for _ in range(500)]
    records = load_records(awkward_dir) + burst
    result_df = run_batches_with_restart(
        inbox, lambda: TokenBucket(spark, tmp_path / "job", **bucket), records
    )
    assert collect_sorted_rows(result_df, *BUCKET_COLUMNS) == simulate_token_bucket(
        records, **bucket
    )


def test_token_bucket_matches_reference_on_recorded_traffic(spark, small_dir):
    result_df = stream_policies.token_bucket_stream(spark, small_dir)
    assert collect_sorted_rows(result_df, *BUCKET_COLUMNS) == simulate_token_bucket(
        load_records(small_dir)
    )


def test_out_of_order_records_are_reported_without_rewinding_stream_time(
    spark, tmp_path, inbox, caplog
):
    job = OverloadCauses(spark, tmp_path / "job")
    inbox.feed(job, [make_record("a", HOUR)], [make_record("a", HOUR)])
    inbox.feed(job, [make_record("a", 0)])
    warnings = [
        entry.getMessage() for entry in caplog.records if entry.levelname == "WARNING"
    ]
    assert warnings == ["step 2: 1 rows out of order are set aside"]
    assert collect_sorted_rows(job.out_of_order(), "unix_seconds(fetched_at)") == [
        (START,)
    ]
    assert carried(job, "open_counts", "window_begin") == [(START + HOUR,)]


def test_full_bucket_is_evicted_from_state(spark, tmp_path, inbox):
    job = TokenBucket(spark, tmp_path / "job")
    inbox.feed(
        job, [make_record("a", 0), make_record("b", 0.000001)], [make_record(None, 60)]
    )
    assert carried(job, "buckets", "device_token") == [("b",)]


def test_idle_device_is_evicted_unless_in_cooldown(spark, tmp_path, inbox):
    job = HalfOpenBreaker(spark, tmp_path / "job", LIMITS)
    inbox.feed(
        job, [make_record(token, 0) for token in "aaab"], [make_record(None, 2399)]
    )
    assert carried(job, "devices", "device_token") == [("a",)]
    inbox.feed(job, [make_record(None, 2400)])
    assert carried(job, "devices") == []


def test_trip_alert_is_emitted_once_in_triggering_batch(spark, tmp_path, inbox):
    job = TripAlerts(spark, tmp_path / "job", LIMITS)
    alert_columns = ("id", f"tripped_at - {START}")
    inbox.feed(job, [make_record("a", 1), make_record("a", 2)], [make_record("a", 3)])
    assert collect_sorted_rows(job.result(), *alert_columns) == [("device#a", 3)]
    inbox.feed(job, [make_record("a", 4), make_record("a", 900)])
    assert collect_sorted_rows(job.result(), *alert_columns) == [
        ("db", 4),
        ("device#a", 3),
    ]
    assert set(carried(job, "open_counts", f"window_begin - {START}")) == {(600,)}


def test_silence_alert_is_emitted_during_inactivity_and_updated_on_resume(
    spark, tmp_path, inbox
):
    job = SilenceAlerts(spark, tmp_path / "job")
    alert_columns = ("device_token", f"resumed_at - {START}")
    inbox.feed(job, [make_record("a", 0), make_record(None, DAY)])
    assert collect_sorted_rows(job.result()) == []
    inbox.feed(job, [make_record(None, DAY + 0.000001)], [make_record(None, DAY + 5)])
    assert collect_sorted_rows(job.log.read("alerts"), *alert_columns) == [("a", None)]
    inbox.feed(job, [make_record("a", DAY + 9)])
    assert collect_sorted_rows(job.result(), *alert_columns) == [("a", DAY + 9)]


def test_silence_alerts_write_device_state_incrementally(spark, tmp_path, inbox):
    job = SilenceAlerts(spark, tmp_path / "job", snapshot_batches=3)
    inbox.feed(
        job,
        [make_record(token, 0) for token in "abc"],
        [make_record("a", 9)],
        [make_record("b", DAY + 5)],
    )
    assert carried(job, "devices", "device_token") == [("b",)]
    inbox.feed(job, [make_record("d", DAY + 10)], [make_record("c", DAY + 20)])
    assert len(list(tmp_path.glob("job/batches/*/table=devices"))) == 2
    time_columns = (f"last_seen - {START}", f"resumed_at - {START}")
    assert collect_sorted_rows(
        job.log.read("alerts"), "device_token", *time_columns
    ) == [
        ("a", 9, None),
        ("b", 0, DAY + 5),
        ("c", 0, None),
        ("c", 0, DAY + 20),
    ]


def test_idle_device_backlog_is_released_with_payloads(spark, tmp_path, inbox):
    job = BacklogRelease(spark, tmp_path / "job", LIMITS)
    burst = [make_record("a", 5) for _ in range(5)]
    inbox.feed(job, burst[2:], burst[:2], [make_record(None, 599)])
    assert collect_sorted_rows(job.waiting(), "record_id") == [
        (row["record_id"],) for row in burst[2:]
    ]
    inbox.feed(
        BacklogRelease(spark, job.folder, LIMITS),
        [make_record(None, 600)],
        [make_record(None, 1800)],
    )
    assert collect_sorted_rows(
        job.released(), "record_id", "payload", f"release_begin - {START}"
    ) == [
        (row["record_id"], row["payload"], release_offset)
        for row, release_offset in zip(burst, [0, 0, 600, 600, 1200])
    ]
    assert job.waiting().isEmpty() and carried(job, "queues") == []


def test_backlog_release_matches_fifo_queue_across_batches(
    spark, tmp_path, inbox, awkward_dir
):
    records = load_records(awkward_dir)
    scheduled_counts = Counter()
    expected = []
    last_window = max(map(window_of, records))
    for row in sorted(records, key=lambda row: (row["fetched_at"], row["record_id"])):
        token = parse_token(row)
        release_begin = window_of(row)
        while scheduled_counts[token, release_begin] == LIMITS.device_threshold:
            release_begin += 600
        scheduled_counts[token, release_begin] += 1
        expected.append(
            (
                row["record_id"],
                token,
                window_of(row),
                release_begin if release_begin <= last_window else None,
            )
        )

    job = BacklogRelease(spark, tmp_path / "job", LIMITS)
    run_batches_with_restart(inbox, lambda: job, records)
    job.finish()
    assert Counter(collect_sorted_rows(job.result())) == Counter(
        row for row in expected if row[1] is not None
    )


def test_tripped_breaker_blocks_first_record_of_next_window(spark, tmp_path, inbox):
    job = Enforcer(spark, tmp_path / "job", LIMITS)
    first_window_records = [
        make_record("a", seconds) for seconds in (1, 2, 3, 3, 303, 590)
    ]
    inbox.feed(
        job,
        first_window_records,
        [make_record("a", 601), make_record("a", 602)],
        [make_record(None, 1500)],
    )
    fetch_offset_sql = f"unix_seconds(fetched_at) - {START}"
    assert collect_sorted_rows(job.passed(), fetch_offset_sql) == [
        (1,),
        (2,),
        (3,),
        (3,),
        (303,),
        (602,),
    ]
    assert collect_sorted_rows(job.held(), fetch_offset_sql) == [(590,), (601,)]
    assert collect_sorted_rows(job.without_token(), fetch_offset_sql) == [(1500,)]
    assert carried(job, "recent_slots") == []


def test_each_duplicate_resets_deduplication_ttl(spark, tmp_path, inbox):
    job = DeduplicatedBreaker(spark, tmp_path / "job")
    duplicates = [
        make_record("a", seconds, record_id=7)
        for seconds in (0, HOUR, 2 * HOUR, 3 * HOUR + 1)
    ]
    inbox.feed(
        job, [duplicates[0], make_record("a", 0)], *([row] for row in duplicates[1:])
    )
    window_counts = [
        count
        for _, count in collect_sorted_rows(job.result(), "window_begin", "accumulate")
    ]
    assert window_counts == [2, 0, 0, 1]
    assert len(list(tmp_path.glob("job/batches/*/table=recent_ids"))) == 1


def test_deduplication_state_persists_across_batches_and_restarts(
    spark, tmp_path, inbox
):
    batches = [
        (0, [5, 9]),
        (600, [6]),
        (1200, [5]),
        (HOUR, [9, 7, 10]),
        (HOUR + 1200, [5, 6, 10]),
    ]
    for seconds, record_ids in batches:
        job = DeduplicatedBreaker(spark, tmp_path / "job")
        inbox.feed(
            job,
            [
                make_record("a", seconds, record_id=record_id)
                for record_id in record_ids
            ],
        )
        assert carried(job, "recent_ids", "record_id") == sorted(zip(record_ids))
    window_counts = [
        count
        for _, count in collect_sorted_rows(job.result(), "window_begin", "accumulate")
    ]
    assert window_counts == [2, 1, 0, 2, 1]


def test_burst_across_window_boundary_trips_before_sliding_windows_close(
    spark, tmp_path, inbox
):
    job = SlidingBreaker(spark, tmp_path / "job", LIMITS)
    inbox.feed(
        job, [make_record("a", 598), make_record("a", 599), make_record("a", 600)]
    )
    assert collect_sorted_rows(job.result(), "id", f"window_begin - {START}") == [
        ("device#a", window_offset) for window_offset in (120, 240, 360, 480)
    ]


def test_session_is_emitted_and_evicted_after_inactivity_gap(spark, tmp_path, inbox):
    job = DeviceSessions(spark, tmp_path / "job")
    inbox.feed(job, [make_record("a", 0), make_record("b", 300)])
    inbox.feed(job, [make_record("a", 300), make_record("c", 602)])
    assert collect_sorted_rows(job.closed_sessions(), "device_token", "messages") == [
        ("a", 2),
        ("b", 1),
    ]
    assert collect_sorted_rows(job.open_sessions(), "device_token", "messages") == [
        ("c", 1)
    ]


def test_high_historical_traffic_raises_limit_for_that_device_only(
    spark, tmp_path, inbox
):
    job = PerDeviceLimitBreaker(spark, tmp_path / "job", LIMITS)
    job.learn_limits(
        make_dataframe(spark, [make_record(token, 0) for token in "aaaab"])
    )
    inbox.feed(job, [make_record(token, DAY) for token in "aaabbbccc"])
    assert collect_sorted_rows(
        job.result(), "device_token", "device_limit", "is_over_threshold"
    ) == [
        ("a", 4, False),
        ("b", 2, True),
        ("c", 2, True),
    ]


@pytest.mark.parametrize(
    ("job_type", "parameters"),
    [
        (RunningUpdates, {"tick_seconds": 7}),
        (TokenBucket, {"capacity": 1}),
        (SlidingBreaker, {"slide_seconds": 601}),
        (HalfOpenBreaker, {"open_windows": 0}),
        (SilenceAlerts, {"silence_seconds": 0}),
        (DeduplicatedBreaker, {"horizon_seconds": -1}),
    ],
)
def test_invalid_parameters_are_rejected_on_init(spark, tmp_path, job_type, parameters):
    with pytest.raises(InvalidSettings):
        job_type(spark, tmp_path, **parameters)


@pytest.mark.parametrize(
    ("job_type", "change"),
    [
        (EventTimeBreaker, {"limits": Limits(grace_seconds=900)}),
        (RunningUpdates, {"tick_seconds": 60}),
    ],
)
def test_restart_rejects_changed_grace_period_or_tick_interval(
    spark, tmp_path, inbox, job_type, change
):
    inbox.feed(job_type(spark, tmp_path / "job"))
    with pytest.raises(InvalidSettings, match="new folder"):
        inbox.feed(job_type(spark, tmp_path / "job", **change))
