"""Tests that no records are lost when streaming input files arrive out of order."""

from __future__ import annotations

import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ratebreaker import Limits, Settings
from ratebreaker.functions.time import DAY, HOUR
from ratebreaker.plans import stages, stream_policies
from ratebreaker.streaming.breaker import BreakerJob, run_circuit_breaker
from ratebreaker.streaming.event_time import EventTimeBreaker
from ratebreaker.streaming.sessions import DeviceSessions
from ratebreaker.streaming.sliding import SlidingBreaker
from ratebreaker.streaming.token_bucket import TokenBucket
from ratebreaker.streaming.trip_alerts import TripAlerts
from tests.builders import (
    DRAIN,
    START,
    MicroBatchSource,
    load_records,
    make_record,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql

FETCHED_AT_OFFSET_SQL = f"unix_seconds(fetched_at) - {START}"


def deliver_interleaved_files(inbox, records, files):
    records = random.Random(1).sample(records, len(records))
    inbox.deliver(*(records[offset::files] for offset in range(files)))


def run_streaming_job(job, inbox):
    query = job.start(inbox.source, replace(DRAIN, trigger_seconds=1))
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.mark.parametrize("landed_together", [False, True])
def test_draining_shuffled_files_one_at_a_time_matches_batch_result(
    spark, tmp_path, inbox, awkward_dir, landed_together
):
    deliver_interleaved_files(inbox, load_records(awkward_dir), files=4)
    for file in inbox.folder.iterdir() if landed_together else []:
        os.utime(file, (START, START))
    paths = {"state_path": str(tmp_path / "state"), "checkpoint_root": str(tmp_path)}
    job = run_circuit_breaker(
        spark,
        "job",
        inbox.source,
        Settings(30, 10, 100, 10),
        **paths,
        live=False,
        options=DRAIN,
    )
    assert_matches_sql(
        job.result().drop("threshold_used"), stages.CIRCUIT_BREAKER_SQL, awkward_dir
    )
    assert job.out_of_order() is None


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (TripAlerts, stream_policies.TRIP_ALERT_STREAM_SQL),
        (DeviceSessions, stream_policies.DEVICE_SESSIONS_STREAM_SQL),
    ],
    ids=["alerts", "sessions"],
)
def test_order_sensitive_jobs_drain_shuffled_files_in_time_order(
    spark, tmp_path, inbox, awkward_dir, job_type, sql
):
    job = job_type(spark, tmp_path / "job")
    deliver_interleaved_files(inbox, load_records(awkward_dir), files=3)
    job.run(inbox.source, DRAIN)
    assert_matches_sql(job.result(), sql, awkward_dir)
    assert job.out_of_order() is None
    assert not list(tmp_path.glob("job/waiting/**/*.parquet"))


def test_drain_resumes_after_failure_between_days(spark, tmp_path, inbox):
    def fail_after_first_day(batch, output):
        if batch.earlier:
            raise OSError("disk gone")
        job._advance(batch, output)

    job = TokenBucket(spark, tmp_path / "job")
    failing_job = TokenBucket(spark, tmp_path / "job")
    failing_job._advance = fail_after_first_day
    with pytest.raises(OSError, match="disk gone"):
        inbox.feed(
            failing_job,
            [make_record("a", DAY), make_record("a", 5)],
            [make_record("a", 0)],
        )
    inbox.feed(job, [make_record("a", DAY + 1)])
    assert collect_sorted_rows(job.result(), "day(fetch_date)", "admitted") == [
        (3, 2),
        (4, 2),
    ]


def test_live_breaker_counts_or_quarantines_every_record(spark, tmp_path, caplog):
    inbox = MicroBatchSource(tmp_path / "in box")
    job = BreakerJob(spark, tmp_path / "job")
    records = [make_record("a", seconds) for seconds in range(0, HOUR + 1, 100)]
    deliver_interleaved_files(inbox, records, files=11)
    run_streaming_job(job, inbox)
    processed_count = (
        job.result().filter("id = 'db'").agg(F.sum("accumulate")).first()[0]
    )
    late_rows = collect_sorted_rows(job.out_of_order(), "record_id", "payload")
    assert late_rows and processed_count + len(late_rows) == len(records)
    assert set(late_rows) < {(row["record_id"], row["payload"]) for row in records}
    assert "out of order are set aside" in caplog.text


@pytest.mark.parametrize(
    ("job_type", "first_in_time"),
    [
        (BreakerJob, 3000),
        (SlidingBreaker, 3240),
        (DeviceSessions, 3300),
        (EventTimeBreaker, 3000),
        (TokenBucket, 3600),
    ],
)
def test_subsequent_drain_quarantines_only_records_beyond_allowed_lateness(
    spark, tmp_path, inbox, job_type, first_in_time
):
    job = job_type(spark, tmp_path / "job", Limits(device_threshold=1))
    inbox.feed(job, [make_record("a", HOUR)], [make_record("a", HOUR)])
    inbox.feed(
        job, [make_record("b", first_in_time - 1), make_record("c", first_in_time)]
    )
    assert collect_sorted_rows(job.out_of_order(), FETCHED_AT_OFFSET_SQL) == [
        (first_in_time - 1,)
    ]
