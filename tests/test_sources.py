from __future__ import annotations

import json
import time
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from ratebreaker import InvalidSettings
from ratebreaker.functions.time import DAY, WEEK
from ratebreaker.sources.replay import Replay
from ratebreaker.sources.streams import FileSource, KafkaSource
from ratebreaker.storage.files import Location
from ratebreaker.streaming.breaker import BreakerJob
from ratebreaker.streaming.job import RunOptions
from ratebreaker.streaming.start_position import EARLIEST, StartPosition
from tests.awkward import make_edge_case_records
from tests.builders import (
    DRAIN,
    START,
    at,
    make_dataframe,
    make_record,
    collect_sorted_rows,
)


def timestamp_at_offset(seconds):
    return datetime.fromtimestamp(START + seconds, UTC)


def read_replayed_rows(spark, replay):
    records_df = spark.read.parquet(replay.path, recursiveFileLookup=True)
    return collect_sorted_rows(
        records_df, "unix_micros(fetched_at)", "record_id", "payload"
    )


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_replay_releases_each_record_once_in_fetch_order(spark, batches):
    records = make_edge_case_records(count=300)
    expected_rows = collect_sorted_rows(
        make_dataframe(spark, records),
        "unix_micros(fetched_at)",
        "record_id",
        "payload",
    )
    cumulative_counts = [0]
    max_rows = len(records) // batches
    with Replay(
        make_dataframe(spark, records), stretch_seconds=1000 * WEEK, max_rows=max_rows
    ) as replay:
        while replay.release():
            replayed_rows = read_replayed_rows(spark, replay)
            assert replayed_rows == expected_rows[: len(replayed_rows)]
            assert (
                len(replayed_rows) - cumulative_counts[-1] < 2 * len(records) / batches
            )
            cumulative_counts.append(len(replayed_rows))
        replay_dir = Path(replay.path)
    assert (len(cumulative_counts) - 1, cumulative_counts[-1]) == (
        replay.batches,
        len(records),
    )
    assert batches <= replay.batches < 2 * batches
    assert not replay_dir.exists()


def test_replay_pause_timestamp_is_exclusive(spark):
    records_df = make_dataframe(
        spark, [make_record("a", seconds) for seconds in (9.999999, 10, 11)]
    )
    with Replay(
        records_df, pauses=[timestamp_at_offset(0), timestamp_at_offset(10)]
    ) as replay:
        for until, expected_count in [
            (timestamp_at_offset(0), 0),
            (timestamp_at_offset(10), 1),
            (None, 3),
        ]:
            assert replay.until(until).release()
            assert not replay.release()
            assert len(read_replayed_rows(spark, replay)) == expected_count


@pytest.mark.parametrize(("is_atomic", "queries"), [(True, 1), (False, 3)])
def test_replay_emits_one_batch_per_interval_and_reuses_query_if_moves_are_atomic(
    spark, tmp_path, monkeypatch, is_atomic, queries
):
    monkeypatch.setattr(Location, "moves_atomically", lambda self: is_atomic)
    job = BreakerJob(spark, tmp_path / "job")
    job.start = Mock(wraps=job.start)
    records_df = make_dataframe(
        spark, [make_record("a", seconds) for seconds in (0, DAY - 1, DAY, 9 * DAY)]
    )
    with Replay(records_df.repartition(3), stretch_seconds=DAY) as replay:
        job.run(replay, DRAIN)
    assert collect_sorted_rows(
        job.changelog.read().filter("id = 'db'"), "batch_id"
    ) == [(0,), (0,), (1,), (2,)]
    assert job.start.call_count == queries


def test_text_source_assigns_ingestion_timestamps(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "one.txt").write_text('{"device_token":"a"}\nno json\n')
    source = FileSource(
        str(tmp_path / "lines"), "text", "value STRING", payload_column="value"
    )
    job = BreakerJob(spark, tmp_path / "job")
    started_at = int(time.time())
    job.run(source, DRAIN)
    assert collect_sorted_rows(
        job.state.read(), "id", "accumulate", f"create_timestamp >= {started_at}"
    ) == [
        ("db", 1, True),
        ("device#None", 1, True),
        ("device#a", 1, True),
    ]


def test_payload_column_name_supports_special_characters(spark, tmp_path):
    column_name = "$raw.text$"
    (tmp_path / "records.json").write_text(
        json.dumps({column_name: '{"device_token":"a"}'})
    )
    source = FileSource(
        str(tmp_path / "records.json"), "json", f"`{column_name}` STRING", column_name
    )
    job = BreakerJob(spark, tmp_path / "job")
    job.run(source, DRAIN)
    assert collect_sorted_rows(job.state.read(), "id") == [("db",), ("device#a",)]


def test_kafka_records_are_mapped_to_stream_schema(spark):
    kafka_df = spark.range(1).selectExpr(
        "2 AS partition",
        "5L AS offset",
        "binary('sender') AS key",
        "binary('{}') AS value",
        "timestamp_seconds(9) AS timestamp",
    )
    columns = [
        "record_id",
        "shard",
        "sender_key",
        "unix_seconds(event_time)",
        "payload",
    ]
    assert collect_sorted_rows(KafkaSource.to_records(kafka_df), *columns) == [
        (2 * 2**48 + 5, "2", "sender", 9, "{}")
    ]


def test_kafka_options_set_start_position_and_max_offsets_per_trigger():
    source = KafkaSource("broker.invalid:9092", "messages", records_per_trigger=50)
    assert source.reader_options(None)["startingOffsets"] == "earliest"
    assert (
        source.reader_options(timestamp_at_offset(1))["startingTimestamp"]
        == f"{START + 1}000"
    )
    assert source.reader_options(None)["maxOffsetsPerTrigger"] == "50"


def test_start_position_defaults_to_launch_time(spark, tmp_path, inbox):
    future_offset = time.time() + 600 - START
    inbox.deliver(
        [
            make_record("before", future_offset, event_time=at(0)),
            make_record("after", future_offset),
        ]
    )
    job = BreakerJob(spark, tmp_path / "job")
    job.run(inbox.source, RunOptions(state_partitions=1))
    assert collect_sorted_rows(job.state.read(), "id") == [("db",), ("device#after",)]


def test_checkpoint_overrides_start_position(spark, tmp_path, inbox):
    job = BreakerJob(spark, tmp_path / "job")
    for start_position in (
        StartPosition("timestamp", timestamp_at_offset(10)),
        EARLIEST,
        StartPosition("latest"),
    ):
        inbox.deliver(
            [
                make_record("a", 20, event_time=event_time)
                for event_time in (None, at(10) - 1, at(10))
            ]
        )
        job.run(inbox.source, RunOptions(start_position, state_partitions=1))
    assert collect_sorted_rows(job.state.read(), "accumulate") == [(3,), (3,)]


def test_source_failure_at_startup_does_not_persist_start_position(
    spark, tmp_path, inbox
):
    job = BreakerJob(spark, tmp_path / "job")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job.run(FileSource(str(tmp_path / "misspelt")), RunOptions())
    inbox.feed(job, [make_record("a", 0)])
    assert job.state.read().count() == 2


@pytest.mark.parametrize("name", ["trigger_seconds", "state_partitions"])
def test_run_options_must_be_positive(name):
    with pytest.raises(InvalidSettings, match=name):
        RunOptions(**{name: 0})


@pytest.mark.parametrize(
    "text", ["newest", "timestamp", "2025-03-06T12:05:00", "6 March"]
)
def test_invalid_start_positions_are_rejected(text):
    with pytest.raises(InvalidSettings):
        StartPosition.parse(text)
