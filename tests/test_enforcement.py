"""Tests that enforcement writes every record and prunes windows that cannot block any."""

from __future__ import annotations

from ratebreaker import Limits
from ratebreaker.operators import screening
from ratebreaker.streaming import enforcement
from tests.builders import START, make_record, collect_sorted_rows
from tests.spies import spy_on_row_counts

LIMITS = Limits(device_threshold=2)
FETCHED_AT_OFFSET_SQL = f"unix_seconds(fetched_at) - {START}"


def test_trip_detection_and_join_skip_low_traffic_windows(
    spark, tmp_path, inbox, monkeypatch
):
    scanned_row_counts = spy_on_row_counts(monkeypatch, enforcement, "trip_moments")
    joined_row_counts = spy_on_row_counts(monkeypatch, enforcement, "lookup")
    low_traffic_records = [make_record(f"d{n % 500}", n / 2) for n in range(1000)]
    job = enforcement.Enforcer(spark, tmp_path / "job", LIMITS)
    inbox.feed(
        job,
        low_traffic_records
        + [make_record("busy", seconds) for seconds in (1, 400, 500, 590, 601)],
    )
    assert collect_sorted_rows(job.held(), "device_token", FETCHED_AT_OFFSET_SQL) == [
        ("busy", 590),
        ("busy", 601),
    ]
    assert job.passed().count() == 1003
    assert (scanned_row_counts, joined_row_counts) == ([4], [5])


def test_duplicates_and_records_with_nulls_are_each_written_once(
    spark, tmp_path, inbox
):
    missing_timestamp = [make_record("a", 0, fetched_at=None)] * 4
    missing_token = [make_record(None, 2)] * 3 + [make_record("a", 3, payload=None)]
    duplicates = [make_record("", 1)] * 3 + [make_record("", 2, record_id=None)] * 2
    job = enforcement.Enforcer(spark, tmp_path / "job", LIMITS)
    second_batch = [make_record("", 4), make_record("a", 4), make_record("a", 5)]
    inbox.feed(
        job,
        missing_timestamp + missing_token + duplicates + [make_record("a", 3)] * 2,
        second_batch,
    )
    expected_passed = [("", 1)] * 3 + [("a", None)] * 4 + [("a", 3), ("a", 3), ("a", 4)]
    assert (
        collect_sorted_rows(job.passed(), "device_token", FETCHED_AT_OFFSET_SQL)
        == expected_passed
    )
    assert collect_sorted_rows(job.held(), "device_token", FETCHED_AT_OFFSET_SQL) == [
        ("", 2),
        ("", 2),
        ("", 4),
        ("a", 5),
    ]
    assert job.without_token().count() == 4
    trips = collect_sorted_rows(
        job.rulings(), "device_token", f"unix_seconds(tripped_at) - {START}"
    )
    assert trips == [("", 1), ("", 1), ("a", 4)]


def test_semi_and_anti_joins_are_complementary_with_undersized_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "_WORD_BITS", 2)
    df = spark.range(1000).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(0, 1000, 10)
    matched_rows = collect_sorted_rows(screening.bloom_semi_join(df, keys_df, ["id"]))
    unmatched_rows = collect_sorted_rows(screening.bloom_anti_join(df, keys_df, ["id"]))
    assert set(collect_sorted_rows(keys_df)) < set(matched_rows) and unmatched_rows
    assert (
        len(matched_rows + unmatched_rows)
        == len({*matched_rows, *unmatched_rows})
        == 1000
    )
