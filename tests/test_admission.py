"""Test that admission routes every record and ranks only those that could still fit a quota."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ratebreaker import Limits
from ratebreaker.batch import intake
from ratebreaker.sources.tables import read_records
from tests.builders import (
    make_record,
    collect_sorted_rows,
    parse_token,
    window_of,
    write_tables,
)
from tests.spies import spy_on_row_counts

TABLES = [intake.ADMITTED, intake.NO_TOKEN, intake.SHED]


def reference_admission(records, limits):
    device_counts = Counter()
    window_counts = Counter()
    outcomes = Counter()
    for row in sorted(
        records, key=lambda row: (row["fetched_at"] or 0, row["record_id"] or 0)
    ):
        token, table = parse_token(row), intake.NO_TOKEN
        window = row["fetched_at"] and window_of(row, limits.window_seconds)
        if token is not None:
            device_counts[token, window] += 1
            within_device_quota = (
                device_counts[token, window] <= limits.device_threshold
            )
            window_counts[window] += within_device_quota
            is_admitted = (
                within_device_quota and window_counts[window] <= limits.db_threshold
            )
            table = intake.ADMITTED if is_admitted else intake.SHED
        outcomes[table, row["record_id"], row["fetched_at"], row["payload"]] += 1
    return outcomes


def run_admission(spark, base_dir, records, limits):
    records_df = read_records(
        spark, write_tables(base_dir / "data", stream_records=records)
    )
    tables = intake.admit(records_df, str(base_dir / "out"), limits)
    assert sorted(tables.latest().schemas) == TABLES
    assert tables.latest().folder.names("table=*") == [
        f"table={table}" for table in TABLES
    ]
    columns = ["record_id", "unix_micros(fetched_at)", "payload"]
    return Counter(
        (name, *row)
        for name in TABLES
        for row in collect_sorted_rows(tables.read(name), *columns)
    )


def test_records_after_window_quota_is_exhausted_are_shed_without_ranking(
    spark, tmp_path, monkeypatch
):
    ranked_row_counts = spy_on_row_counts(monkeypatch, intake, "with_totals_before")
    records = [make_record(f"d{n}" if n % 3 else "hot", n / 5) for n in range(3000)]
    assert run_admission(spark, tmp_path, records, Limits()) == reference_admission(
        records, Limits()
    )
    assert max(ranked_row_counts) < 200


def test_window_within_global_quota_is_ranked_by_device_only(
    spark, tmp_path, monkeypatch
):
    ranked_row_counts = spy_on_row_counts(monkeypatch, intake, "with_totals_before")
    records = [make_record(f"d{n % 10}", n) for n in range(500)]
    assert run_admission(spark, tmp_path, records, Limits()) == reference_admission(
        records, Limits()
    )
    assert ranked_row_counts == [500, 0]


@pytest.mark.parametrize("limits", [Limits(600, 5, 2), Limits(250, 3, 1)])
def test_admission_matches_reference_with_ties_duplicates_and_nulls(
    spark, tmp_path, limits
):
    rng = random.Random(5)
    tokens = ["a", "b", "c", "d", "", None]
    ids = [None, 1, 2, 3]
    records = [
        make_record(
            rng.choice(tokens), 6 * rng.randrange(400), record_id=rng.choice(ids)
        )
        for _ in range(200)
    ]
    records += [make_record(token, 3000, record_id=7) for token in tokens * 2]
    records += [make_record(token, 0, fetched_at=None) for token in tokens * 3]
    records += [make_record("a", 1, payload=None), *records[::4]]
    assert run_admission(spark, tmp_path, records, limits) == reference_admission(
        records, limits
    )
