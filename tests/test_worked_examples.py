"""Tests for reports using small inputs and hand-calculated expected results."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratebreaker import Limits
from ratebreaker.operators.counts import collect_window_token_chunks, with_window
from ratebreaker.operators.messages import with_token
from ratebreaker.plans import audits, stages, traffic_reports, trip_reports
from tests.builders import (
    START,
    at,
    make_dataframe,
    make_record,
    collect_sorted_rows,
    write_tables,
)

LIMITS = Limits(db_threshold=3, device_threshold=2)
WINDOW_OFFSET_SQL = f"window_begin - {START}"


@pytest.fixture
def report(spark, tmp_path):
    return lambda plan, records: plan(
        spark, write_tables(tmp_path, stream_records=records), LIMITS
    )


def write(write_id, key, seconds, run=1, batch=0, is_open=False):
    return (write_id, run, batch, key, at(0), at(600), 1, is_open, at(seconds))


def test_drained_backlog_causes_false_and_hidden_trips(report):
    backlog = [
        make_record("stalled", 1800, event_time=at(event_offset))
        for event_offset in (0, 600, 1200)
    ]
    burst = [
        make_record("burst", fetch_offset, event_time=at(10))
        for fetch_offset in (10, 11, 600)
    ]
    undated_records = [make_record("plain", 3000, event_time=None)] * 3
    result_df = report(
        trip_reports.backlog_false_trips,
        [*backlog, *burst, *undated_records, make_record(None, 1800)],
    )
    assert collect_sorted_rows(
        result_df, "id", WINDOW_OFFSET_SQL, "fetched_count", "event_count", "verdict"
    ) == [
        ("db", 0, 2, 4, "hidden"),
        ("device#burst", 0, 2, 3, "hidden"),
        ("device#plain", 3000, 3, 3, "real"),
        ("device#stalled", 1800, 3, 0, "false_trip"),
    ]


def test_fair_cap_sheds_quarter_of_traffic_by_capping_busiest_devices(report):
    # Messages retained per overloaded window: 1 + 2 + 6 = 9 of 12; 4 * 0.75 = 3 of 4; 1 + 2.5 + 2.5 = 6 of 8.
    tokens_by_window = ["abb" + "c" * 9, "abcd", "abbbcccc", "abc"]
    records = [
        make_record(token, 600 * i)
        for i, tokens in enumerate(tokens_by_window)
        for token in tokens
    ]
    result_df = report(trip_reports.fair_share_limits, records)
    assert collect_sorted_rows(
        result_df,
        WINDOW_OFFSET_SQL,
        "accumulate",
        "devices",
        "fair_cap",
        "capped_devices",
    ) == [
        (0, 12, 3, 6.0, 1),
        (600, 4, 4, 0.75, 4),
        (1200, 8, 3, 2.5, 2),
    ]


def test_window_within_threshold_ends_trip_episode(report):
    records = [
        make_record("a", 600 * i)
        for i, count in enumerate([3, 4, 2, 3])
        for _ in range(count)
    ]
    result_df = report(trip_reports.trip_episodes, records)
    time_columns = [f"episode_begin - {START}", f"episode_end - {START}"]
    assert collect_sorted_rows(
        result_df, "id", *time_columns, "tripped_windows", "messages", "peak_count"
    ) == [
        ("db", 600, 1200, 1, 4, 4),
        ("device#a", 0, 1200, 2, 7, 4),
        ("device#a", 1800, 2400, 1, 3, 3),
    ]


def test_tokenless_messages_are_attributed_to_last_known_device_per_sender(report):
    events = [
        (None, 1),
        ("a", 2),
        ("a", 3),
        (None, 4),
        (None, 700),
        ("z", 700),
        ("b", 700),
    ]
    records = [
        make_record(token, seconds, sender_key="hub") for token, seconds in events
    ]
    result_df = report(
        trip_reports.tokenless_traffic_attribution, [*records, make_record(None, 9)]
    )
    assert collect_sorted_rows(
        result_df,
        "id",
        "no_owner",
        WINDOW_OFFSET_SQL,
        "tokenless",
        "accumulate",
        "hidden_trip",
    ) == [
        ("device#None", True, 0, 2, 0, False),
        ("device#a", False, 0, 1, 2, True),
        ("device#b", False, 600, 1, 1, False),
    ]


def test_gate_check_uses_first_write_of_latest_second_until_expiry(spark, tmp_path):
    writes = [
        write(1, "db", -100, is_open=True),
        write(2, "device#a", 200.9, is_open=True),
        write(3, "device#a", 200.1),
        write(4, "db", 3590, is_open=True),
        write(5, "db", 3601),
    ]
    check_offsets = [-101, 199.9, 200, 500, 3600, 3601]
    checks = [
        (check_id, "a", at(seconds)) for check_id, seconds in enumerate(check_offsets)
    ]
    data_dir = write_tables(tmp_path, state_writes=writes, gate_checks=checks * 2)
    assert collect_sorted_rows(audits.gate_decisions(spark, data_dir)) == [
        (0, False, False, None, True),
        (1, True, False, None, False),
        (2, False, True, 2, False),
        (3, False, False, 2, True),
        (4, True, False, 2, False),
        (5, False, False, 2, True),
    ]


def test_run_health_audit_detects_gaps_replays_and_early_termination(spark, tmp_path):
    write_specs = [
        ("db", 0, 0),
        ("device#a", 1, 10),
        ("device#b", 1, 10.5),
        ("device#a", 4, 70),
    ]
    writes = [
        write(write_id, key, seconds, batch=batch_id)
        for write_id, (key, batch_id, seconds) in enumerate(write_specs)
    ]
    data_dir = write_tables(
        tmp_path, state_writes=[*writes, write(9, "device#a", 5, run=2)]
    )
    assert collect_sorted_rows(audits.run_health_audit(spark, data_dir)) == [
        (1, "db", 1, 1, 0, 0, None, START, 70),
        (1, "device", 3, 2, 3, 1, 60, START + 70, 0),
        (2, "db", 0, 0, 0, 0, None, None, None),
        (2, "device", 1, 1, 0, 0, None, START + 5, 0),
    ]


def test_schema_drift_classifies_double_overflow_as_number(spark, tmp_path):
    payload = '{"huge":1e999,"text":"1","list":[{}],"nested":{"a":[]},"none":null,"flag":true}'
    data_dir = write_tables(
        tmp_path, stream_records=[make_record("a", 0, payload=payload)]
    )
    result_df = traffic_reports.payload_schema_drift(spark, data_dir)
    assert collect_sorted_rows(result_df, "field_name", "json_type") == [
        ("flag", "boolean"),
        ("huge", "number"),
        ("list", "array"),
        ("nested", "object"),
        ("none", "null"),
        ("text", "string"),
    ]


def test_event_table_breaker_accepts_custom_key_column(spark, tmp_path):
    events = {"ts": pa.array([at(0), at(1)], pa.timestamp("us")), "props": ["x", "x"]}
    pq.write_table(pa.table(events), tmp_path / "events.parquet")
    result_df = stages.event_table_breaker(spark, str(tmp_path), key="props")
    assert collect_sorted_rows(result_df, "id", WINDOW_OFFSET_SQL, "accumulate") == [
        ("db", 0, 2),
        ("device#x", 0, 2),
    ]


def test_window_tokens_are_split_into_bounded_chunks(spark):
    records = [
        *(make_record(token, 0) for token in "cbbbbba"),
        make_record("z", 600),
        make_record(None, 1200),
    ]
    chunks_df = collect_window_token_chunks(
        with_window(with_token(make_dataframe(spark, records)), 600), 3
    )
    assert collect_sorted_rows(
        chunks_df, WINDOW_OFFSET_SQL, "chunk", "array_join(device_token_list, '')"
    ) == [
        (0, 0, "abb"),
        (0, 1, "bbb"),
        (0, 2, "c"),
        (600, 0, "z"),
    ]
