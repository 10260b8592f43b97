"""Tests for the streaming breaker job across micro-batches."""

from __future__ import annotations

import json
import time
import uuid
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ratebreaker import InvalidSettings, Limits
from ratebreaker.operators.counts import Scope
from ratebreaker.plans import breaker_jobs, stages
from ratebreaker.session import session_settings
from ratebreaker.sinks.external import ExternalSink
from ratebreaker.sources.streams import WriteLogSource
from ratebreaker.storage.tables import ROWS
from ratebreaker.streaming.archive import RawArchive
from ratebreaker.streaming.breaker import BreakerJob, open_state
from ratebreaker.streaming.event_time import EventTimeBreaker
from ratebreaker.streaming.notifier import WindowNotifier
from ratebreaker.streaming.state_merge import StateMerger
from tests.awkward import make_edge_case_records
from tests.builders import (
    DRAIN,
    START,
    MicroBatchSource,
    at,
    make_dataframe,
    load_records,
    make_record,
    collect_sorted_rows,
    parse_token,
)
from tests.comparison import assert_matches_sql

LIMITS = Limits(window_seconds=60, db_threshold=2, device_threshold=2)
RECORD_COLUMNS = ("id", f"window_begin - {START}", "accumulate", "is_over_threshold")
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@pytest.fixture
def job(spark, tmp_path):
    return BreakerJob(spark, tmp_path / "job", LIMITS)


def collect_window_starts(df):
    return sorted(
        {
            window_begin - START
            for (window_begin,) in collect_sorted_rows(df, "window_begin")
        }
    )


@contextmanager
def file_connection(folder):
    """Yield a file-backed stub for an external system. Connecting fails until ``folder`` exists."""
    with open(folder / uuid.uuid4().hex, "w") as file:
        yield lambda rows: print(json.dumps(rows), file=file)


def read_delivered_chunks(folder):
    return [
        json.loads(line)
        for file in folder.iterdir()
        for line in file.read_text().splitlines()
    ]


def test_breaker_trips_within_window_and_resets_in_next_window(job, inbox):
    inbox.feed(
        job, [make_record("a", 10), make_record("a", 50)], [make_record("a", 59)]
    )
    assert collect_sorted_rows(job.state.read(), *RECORD_COLUMNS) == [
        ("db", 0, 3, True),
        ("device#a", 0, 3, True),
    ]

    inbox.feed(job, [], [make_record("b", 60)])
    assert collect_sorted_rows(job.state.read(), *RECORD_COLUMNS) == [
        ("db", 60, 1, False),
        ("device#a", 0, 3, True),
        ("device#b", 60, 1, False),
    ]
    assert collect_sorted_rows(
        job.changelog.read().filter("id = 'db'"), "batch_id", *RECORD_COLUMNS
    ) == [
        (0, "db", 0, 2, False),
        (1, "db", 0, 3, True),
        (3, "db", 60, 1, False),
    ]


@pytest.mark.parametrize("scope", Scope)
def test_window_state_is_evicted_five_minutes_after_window_end(job, inbox, scope):
    job = replace(job, scope=scope)
    inbox.feed(job, [make_record("a", 10), make_record("a", 359)], [])
    assert collect_window_starts(job.remembered_windows()) == [0, 300]
    inbox.deliver([make_record("a", 360)])
    job.run(inbox.source, replace(DRAIN, idle_batches=True))
    assert collect_window_starts(job.remembered_windows()) == [300, 360]


def test_restart_preserves_open_counts_and_is_noop_without_input(job, inbox):
    inbox.feed(job, [make_record("a", 1), make_record("a", 2)])
    inbox.feed(replace(job))
    assert (job.changelog.numbers(), job.state.numbers()) == ([0], [0])
    inbox.feed(replace(job), [make_record("a", 3)])
    assert collect_sorted_rows(job.result(), *RECORD_COLUMNS) == [
        ("db", 0, 3, True),
        ("device#a", 0, 3, True),
    ]


def test_supports_rocksdb_state_store(job, inbox, tmp_path):
    with session_settings(
        job.spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    ):
        inbox.feed(job, [make_record("a", 1)])
    inbox.feed(job, [make_record("a", 2)])
    assert collect_sorted_rows(job.state.read(), "accumulate") == [(2,), (2,)]
    assert list(tmp_path.glob("job/checkpoint/state/0/*/*.zip"))


def test_new_threshold_applies_only_to_updated_records(job, inbox):
    inbox.feed(job, [make_record(token, 1) for token in "aab"])
    inbox.feed(
        replace(job, limits=replace(LIMITS, device_threshold=1)), [make_record("b", 2)]
    )
    assert collect_sorted_rows(
        job.result().filter("id != 'db'"), *RECORD_COLUMNS, "threshold_used"
    ) == [
        ("device#a", 0, 2, False, 2),
        ("device#b", 0, 2, True, 1),
    ]


def test_rejects_checkpoint_with_incompatible_settings(job, inbox):
    inbox.feed(job, [make_record("a", 1)])
    for overrides in (
        {"limits": Limits(120)},
        {"scope": Scope.DEVICE},
        {"wall_clock": True},
    ):
        with pytest.raises(InvalidSettings, match="new folder"):
            inbox.feed(replace(job, **overrides))


@pytest.mark.parametrize(
    "done", ["half the changelog", "the changelog", "all but the checkpoint"]
)
def test_failed_write_stops_job_and_is_replayed_exactly_once(job, inbox, done):
    def failing_write(batch_df, batch_id):
        if done == "half the changelog":
            with job.changelog.transaction(batch_id) as transaction:
                transaction.write(ROWS, batch_df.filter("id = 'db'"))
                raise OSError("disk gone")
        write = job.changelog.append if done == "the changelog" else job._write_batch
        write(batch_df, batch_id)
        raise OSError("disk gone")

    inbox.feed(job, [make_record("a", 1)])
    failing_job = replace(job)
    failing_job._write_batch = failing_write
    with pytest.raises(StreamingQueryException, match="disk gone"):
        inbox.feed(failing_job, [make_record("a", 2)], [make_record("a", 3)])
    assert job.changelog.read().count() == (2 if done == "half the changelog" else 4)

    inbox.feed(replace(job))
    assert collect_sorted_rows(
        job.changelog.read(), "batch_id", "id", "accumulate"
    ) == [
        (batch_id, key, batch_id + 1)
        for batch_id in range(3)
        for key in ("db", "device#a")
    ]
    assert collect_sorted_rows(job.state.read(), *RECORD_COLUMNS) == [
        ("db", 0, 3, True),
        ("device#a", 0, 3, True),
    ]


def test_live_job_processes_records_on_arrival(job, inbox):
    query = job.start(inbox.source, replace(DRAIN, trigger_seconds=1))
    try:
        for count in (1, 2):
            inbox.deliver([make_record("a", count)])
            query.processAllAvailable()
            assert collect_sorted_rows(job.state.read(), "accumulate") == [
                (count,),
                (count,),
            ]
        assert query.isActive
    finally:
        query.stop()


def test_global_and_device_jobs_can_share_state_table(spark, tmp_path, inbox):
    inbox.deliver([make_record("a", 1), make_record(None, 2)])
    for scope in (Scope.GLOBAL, Scope.DEVICE):
        inbox.feed(
            BreakerJob(
                spark, tmp_path / scope.name, scope=scope, state_path=tmp_path / "s"
            )
        )
    state_df = open_state(spark, tmp_path / "s").read()
    assert collect_sorted_rows(state_df, "id", "accumulate") == [
        ("db", 1),
        ("device#None", 1),
        ("device#a", 1),
    ]


def test_wall_clock_mode_uses_one_processing_timestamp_per_batch(job, inbox):
    job = replace(job, wall_clock=True)
    start_time = int(time.time())
    inbox.feed(
        job, [make_record("a", 0), make_record("a", 9000), make_record("b", 50_000)]
    )
    [(timestamp, expiry)] = set(
        collect_sorted_rows(job.state.read(), "create_timestamp", "expired_at")
    )
    assert start_time <= timestamp <= time.time()
    assert expiry == timestamp + 300


def test_wall_clock_mode_evicts_expired_windows(job, inbox):
    job = replace(
        job, wall_clock=True, limits=Limits(window_seconds=1, grace_seconds=1)
    )
    inbox.feed(job, [make_record("a", 0)])
    time.sleep(2)
    inbox.feed(job, [make_record("a", 0)], [])
    _, latest_window = collect_window_starts(job.result())
    assert collect_window_starts(job.remembered_windows()) == [latest_window]


def test_wall_clock_mode_counts_each_record_once(spark, awkward_dir):
    tokens = [parse_token(row) for row in load_records(awkward_dir)]
    ids = [f"device#{token}" for token in tokens] + [
        "db" for token in tokens if token is not None
    ]
    totals_df = breaker_jobs.wall_clock_breaker_stream(spark, awkward_dir)
    assert collect_sorted_rows(totals_df) == sorted(
        (key, ids.count(key), 1, ids.count(key) > (100 if key == "db" else 10))
        for key in set(ids)
    )


def test_latest_changelog_entries_match_batch_result(spark, awkward_dir):
    window_spec = "PARTITION BY id, no_token, window_begin ORDER BY batch_id"
    changelog_df = breaker_jobs.batch_sink(spark, awkward_dir)
    changelog_df = changelog_df.selectExpr(
        "*", f"lead(accumulate) OVER ({window_spec}) AS next"
    )
    assert changelog_df.filter("next < accumulate").isEmpty()
    latest_df = changelog_df.filter("next IS NULL").drop(
        "batch_id", "threshold_used", "next"
    )
    assert_matches_sql(latest_df, stages.CIRCUIT_BREAKER_SQL, awkward_dir)


def test_mirror_receives_latest_records_after_outage_and_restart(job, inbox, tmp_path):
    mirror_dir = tmp_path / "store"
    job = replace(
        job, mirror=ExternalSink(partial(file_connection, mirror_dir), 1, chunk_rows=2)
    )
    with pytest.raises(StreamingQueryException, match="FileNotFoundError"):
        inbox.feed(
            job, [make_record("a", 1), make_record("b", 2), make_record("a", 61)]
        )
    mirror_dir.mkdir()
    inbox.feed(job)
    chunks = read_delivered_chunks(mirror_dir)
    assert [len(chunk) for chunk in chunks] == [2, 1]
    assert {row["id"]: row["expired_at"] for chunk in chunks for row in chunk} == {
        "db": str(START + 361),
        "device#a": str(START + 361),
        "device#b": str(START + 302),
    }


def test_notifier_publishes_each_change_once(spark, tmp_path, inbox):
    (tmp_path / "calls").mkdir()
    subscriber = ExternalSink(
        partial(file_connection, tmp_path / "calls"), connections=2
    )
    job = WindowNotifier(spark, tmp_path / "job", subscriber=subscriber)
    inbox.feed(job, [make_record("a", 1), make_record("b", 2)], [make_record("a", 3)])
    outbox = collect_sorted_rows(job.changelog.read(), "id", "message")
    counts = [(key, json.loads(message)["count"]) for key, message in outbox]
    assert counts == [("device#a", 1), ("device#a", 2), ("device#b", 1)]
    delivered_rows = [
        row for chunk in read_delivered_chunks(tmp_path / "calls") for row in chunk
    ]
    assert sorted((row["id"], row["message"]) for row in delivered_rows) == outbox


def test_event_time_windows_close_based_on_fetch_time(spark, tmp_path, inbox):
    job = EventTimeBreaker(spark, tmp_path / "job", LIMITS)
    inbox.feed(
        job,
        [make_record("a", 10), make_record("a", 11, event_time=at(90_000))],
        [make_record("a", 200, event_time=None)],
        [make_record("a", 359.999999, event_time=at(20))],
    )
    assert collect_window_starts(job.log.latest().read("open_counts")) == [0, 90_000]
    inbox.feed(job, [make_record("a", 360, event_time=at(30))], [])
    assert collect_window_starts(job.log.latest().read("open_counts")) == [90_000]
    assert collect_sorted_rows(job.result().filter("id = 'db'"), *RECORD_COLUMNS) == [
        ("db", 0, 2, False),
        ("db", 90_000, 1, False),
    ]
    assert collect_sorted_rows(job.diverted(), "reason") == [("late",), ("undated",)]


def test_archive_stores_each_record_unchanged_exactly_once(spark, tmp_path, inbox):
    records = make_edge_case_records(count=100)
    job = RawArchive(spark, tmp_path / "job")
    inbox.feed(job, records[:50])
    inbox.feed(job, records[50:])
    inbox.feed(job)
    assert collect_sorted_rows(job.records().drop("fetch_date")) == collect_sorted_rows(
        make_dataframe(spark, records)
    )
    assert (tmp_path / "job" / "records" / "fetch_date=2025-03-04").is_dir()


def test_state_merge_handles_replayed_windows_and_duplicate_writes(spark, tmp_path):
    def make_write(write_id, window_begin, count, timestamp):
        return (
            write_id,
            1,
            0,
            "db",
            at(window_begin),
            at(window_begin + 60),
            count,
            False,
            at(timestamp),
        )

    inbox = MicroBatchSource(tmp_path / "writes", "state_writes")
    job = StateMerger(spark, tmp_path / "job")
    steps = [
        (make_write(5, 60, 2, 70), 5),
        (make_write(6, 0, 9, 80), 5),
        (make_write(8, 60, 3, 70.5), 8),
        (make_write(7, 60, 3, 70), 7),
        (make_write(8, 60, 3, 70.5), 7),
    ]
    for state_write, expected_write_id in steps:
        inbox.deliver([state_write])
        job.run(WriteLogSource(str(inbox.folder)), DRAIN)
        assert collect_sorted_rows(job.result(), "write_id") == [(expected_write_id,)]
