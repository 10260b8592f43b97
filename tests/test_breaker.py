"""Tests for windowed counts, threshold flags, and state table upserts and expiry."""

from __future__ import annotations

import pytest

from ratebreaker import Limits
from ratebreaker.operators import state
from ratebreaker.operators.breaker import (
    build_breaker_history,
    get_latest_global_record,
)
from ratebreaker.operators.messages import with_token
from ratebreaker.operators.notifications import build_notifications
from tests.builders import START, at, make_dataframe, make_record, collect_sorted_rows

LIMITS = Limits(window_seconds=60, db_threshold=3, device_threshold=2)


def history(spark, records, limits=LIMITS):
    return build_breaker_history(with_token(make_dataframe(spark, records)), limits)


def make_stored_row(timestamp, count=1):
    return ("db", "0", "600", count, True, timestamp, "text")


def write(write_id, seconds, count):
    return (write_id, 1, 0, "db", at(0), at(600), count, False, at(seconds))


def test_threshold_and_window_end_are_exclusive(spark):
    records = [make_record("a", seconds) for seconds in (0, 30, 59.999999, 60, 61)] + [
        make_record("b", 1)
    ]
    columns = ["id", f"window_begin - {START}", "accumulate", "is_over_threshold"]
    assert collect_sorted_rows(history(spark, records), *columns) == [
        ("db", 0, 4, True),
        ("db", 60, 2, False),
        ("device#a", 0, 3, True),
        ("device#a", 60, 2, False),
        ("device#b", 0, 1, False),
    ]


def test_messages_with_missing_token_count_only_toward_separate_breaker(spark):
    records = [
        make_record(None, 1),
        make_record(None, 9),
        make_record("None", 2),
        make_record("", 3),
    ]
    columns = ["id", "no_token", "accumulate", f"expired_at - {START}"]
    assert collect_sorted_rows(history(spark, records), *columns) == [
        ("db", False, 2, 309),
        ("device#", False, 1, 303),
        ("device#None", False, 1, 302),
        ("device#None", True, 2, 309),
    ]


def test_windows_that_do_not_divide_a_day_are_epoch_aligned(spark):
    history_df = history(spark, [make_record("a", 0)], Limits(window_seconds=420))
    window_begin = START - START % 420
    assert window_begin != START
    assert set(collect_sorted_rows(history_df, "window_begin", "window_end")) == {
        (window_begin, window_begin + 420)
    }


def test_global_count_is_zero_when_latest_window_has_no_tokens(spark):
    records_df = make_dataframe(spark, [make_record(None, 61), make_record("a", 59)])
    assert collect_sorted_rows(get_latest_global_record(records_df, LIMITS)) == [
        ("db", START + 60, START + 120, 0, False, START + 61, START + 361)
    ]


def test_notification_has_utc_bounds_and_omits_token(spark):
    notifications_df = build_notifications(
        history(spark, [make_record("a", 5)]).filter("id != 'db'"), kind="probe"
    )
    assert collect_sorted_rows(notifications_df, "message") == [
        (
            '{"type":"probe","begin":"2025-03-03T00:00:00","end":"2025-03-03T00:01:00","count":1}',
        )
    ]


@pytest.mark.parametrize(
    ("stored", "writes", "count"),
    [
        pytest.param([], [write(1, 10, 5)], 5, id="unknown id"),
        pytest.param(
            [make_stored_row(None)], [write(1, 10, 5)], 5, id="no stored stamp"
        ),
        pytest.param(
            [make_stored_row(str(START + 9))], [write(1, 10, 5)], 5, id="newer"
        ),
        pytest.param(
            [make_stored_row(str(START + 10))], [write(1, 10.9, 5)], 1, id="same second"
        ),
        pytest.param(
            [make_stored_row(str(START + 11))], [write(1, 10, 5)], 1, id="older"
        ),
        pytest.param(
            [make_stored_row("9")], [write(1, 10, 5)], 1, id="compared as text"
        ),
        pytest.param(
            [], [write(2, 10.1, 6), write(1, 10.9, 5)], 5, id="first of a second"
        ),
    ],
)
def test_state_upsert_requires_strictly_newer_timestamp(spark, stored, writes, count):
    writes_df = make_dataframe(spark, writes, "state_writes")
    upserted_df = state.apply_writes(
        make_dataframe(spark, stored, "breaker_state"), writes_df
    )
    assert collect_sorted_rows(upserted_df, "accumulate") == [(count,)]
    assert collect_sorted_rows(
        state.apply_writes(upserted_df, writes_df)
    ) == collect_sorted_rows(upserted_df)


@pytest.mark.parametrize(("as_of", "status"), [(319, "live"), (320, "expired")])
def test_row_expires_exactly_at_expiry_timestamp(spark, as_of, status):
    rows = [
        ("db", "0", "60", 9, True, "20", "320"),
        ("device#a", "0", "60", 9, True, "20", "soon"),
    ]
    state_df = make_dataframe(spark, rows, "breaker_state")
    assert collect_sorted_rows(
        state.get_expiry_status(state_df, as_of), "id", "status", "is_blocking"
    ) == [
        ("db", status, status == "live"),
        ("device#a", "undated", False),
    ]
    assert state.filter_unexpired(state_df, as_of).count() == 1 + (status == "live")
