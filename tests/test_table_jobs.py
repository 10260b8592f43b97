"""Tests for batch job outputs and rerun behavior."""

from __future__ import annotations

import time
import uuid
from datetime import date

import pytest

from ratebreaker import InvalidSettings, Limits
from ratebreaker.batch import intake, state_upkeep
from ratebreaker.batch.backfill import HISTORY, UNDATED, backfill
from ratebreaker.batch.daily_counts import DailyCounts
from ratebreaker.functions.time import DAY
from ratebreaker.sources.tables import read_records, read_table, table_path
from ratebreaker.storage.tables import Snapshots
from tests.builders import (
    START,
    at,
    make_dataframe,
    make_record,
    collect_sorted_rows,
    window_of,
    write_tables,
)

DAYS = [date(2025, 3, day) for day in (3, 4, 5)]
WINDOW_OFFSET_SQL = f"window_begin - {START}"


def run_backfill(spark, base_dir, records, **options):
    data_dir = write_tables(base_dir / uuid.uuid4().hex, stream_records=records)
    return backfill(
        spark, table_path(data_dir, "stream_records"), f"{base_dir}/history", **options
    )


def test_backfill_overwrites_input_days_without_double_counting(spark, tmp_path):
    second_day_records = [make_record("a", DAY), make_record("a", DAY, event_time=None)]
    run_backfill(
        spark,
        tmp_path,
        [make_record("a", 2 * DAY, event_time=at(0)), *second_day_records],
    )
    tables = run_backfill(
        spark, tmp_path, [*second_day_records, make_record("a", DAY + 1)]
    )
    global_counts_df = tables.read(HISTORY).filter("id = 'db'")
    assert collect_sorted_rows(global_counts_df, WINDOW_OFFSET_SQL, "accumulate") == [
        (0, 1),
        (DAY, 2),
    ]
    assert sorted(tables.day_folders(HISTORY)) == DAYS[:2]
    assert tables.read(UNDATED).count() == 1


def test_rerunning_one_fetch_day_preserves_all_counts(spark, tmp_path):
    records = [
        make_record("a", day * DAY + second) for day in range(3) for second in range(4)
    ]
    records += [
        make_record("a", DAY + 9, event_time=at(5)),
        make_record("a", 2 * DAY + 9, event_time=at(DAY)),
    ]
    run_backfill(spark, tmp_path, records)
    tables = run_backfill(
        spark, tmp_path, [row for row in records if window_of(row, DAY) == START + DAY]
    )
    global_counts_df = tables.read(HISTORY).filter("id = 'db'")
    assert collect_sorted_rows(global_counts_df, WINDOW_OFFSET_SQL, "accumulate") == [
        (0, 5),
        (DAY, 5),
        (2 * DAY, 4),
    ]


def test_backfill_rerun_removes_stale_rows(spark, tmp_path):
    corrected_records = [make_record("a", 0), make_record("a", DAY)]
    misdated_records = [
        {**row, "event_time": event_time}
        for row, event_time in zip(corrected_records, [None, at(9 * DAY)])
    ]
    run_backfill(spark, tmp_path, misdated_records)
    tables = run_backfill(spark, tmp_path, corrected_records)
    assert tables.read(UNDATED).isEmpty()
    assert sorted(tables.day_folders(HISTORY)) == DAYS[:2]
    run_backfill(spark, tmp_path, corrected_records[1:] * 2, days=DAYS[:1])
    assert collect_sorted_rows(
        tables.read(HISTORY), WINDOW_OFFSET_SQL, "accumulate"
    ) == [(DAY, 1), (DAY, 1)]


def test_catch_up_merges_missed_days_and_skips_today(spark, tmp_path):
    records = [
        *(make_record("a", day * DAY) for day in range(3)),
        make_record("a", time.time() + 60 - START),
    ]
    job = DailyCounts(spark, tmp_path)
    assert job.catch_up(make_dataframe(spark, records[::2])) == DAYS[::2]
    assert job.catch_up(make_dataframe(spark, records)) == [DAYS[1]]
    assert collect_sorted_rows(job.read(), WINDOW_OFFSET_SQL, "accumulate") == [
        (0, 1),
        (DAY, 1),
        (2 * DAY, 1),
    ]


def test_existing_table_rejects_changed_window_size(spark, tmp_path):
    records = [make_record("a", 0)]
    changed_limits = Limits(window_seconds=60)
    DailyCounts(spark, tmp_path / "counts").catch_up(make_dataframe(spark, records))
    with pytest.raises(InvalidSettings, match="new folder"):
        DailyCounts(spark, tmp_path / "counts", changed_limits).catch_up(
            make_dataframe(spark, records)
        )
    run_backfill(spark, tmp_path, records)
    with pytest.raises(InvalidSettings, match="new folder"):
        run_backfill(spark, tmp_path, records, limits=changed_limits)


def test_daily_counts_rewrite_only_partitions_with_late_data(spark, tmp_path):
    def make_job():
        return DailyCounts(spark, tmp_path, Limits(device_threshold=1))

    late_record = make_record("a", 2 * DAY, event_time=at(5))
    records_df = make_dataframe(
        spark, [make_record("a", 0), make_record("a", DAY), late_record]
    )
    assert make_job().catch_up(records_df, before=DAYS[2]) == DAYS[:2]
    partitions_before = make_job().table.day_folders()
    assert make_job().catch_up(records_df) == DAYS[2:]
    assert make_job().catch_up(records_df) == []

    partitions_after = make_job().table.day_folders()
    assert [partitions_after[day] == partitions_before[day] for day in DAYS[:2]] == [
        False,
        True,
    ]
    assert make_job().finished_days() == DAYS
    columns = [
        WINDOW_OFFSET_SQL,
        "accumulate",
        "is_over_threshold",
        "first_count",
        "revisions",
    ]
    assert collect_sorted_rows(make_job().read(), *columns) == [
        (0, 2, True, 1, 1),
        (DAY, 1, False, 1, 0),
    ]


def test_every_record_is_either_decoded_or_quarantined(spark, tmp_path, awkward_dir):
    records_df = read_records(spark, awkward_dir)
    tables = intake.quarantine_payloads(records_df, str(tmp_path))
    valid_df = tables.read(intake.MESSAGES)
    quarantined_df = tables.read(intake.QUARANTINE)
    output_ids_df = valid_df.select("record_id").union(
        quarantined_df.select("record_id")
    )
    assert collect_sorted_rows(output_ids_df) == collect_sorted_rows(
        records_df, "record_id"
    )
    assert valid_df.columns[-2:] == ["device_token", "data"]
    assert valid_df.filter("coalesce(device_token, '') = ''").isEmpty()


def test_admission_preserves_all_records_and_routes_duplicates_individually(
    spark, tmp_path
):
    records = [make_record("a", 1)] * 4 + [
        make_record("b", 2),
        make_record("b", 3),
        make_record(None, 0),
    ]
    records_df = read_records(
        spark, write_tables(tmp_path / "data", stream_records=records)
    )
    tables = intake.admit(
        records_df, str(tmp_path / "out"), Limits(db_threshold=3, device_threshold=2)
    )
    fetch_offset_sql = f"unix_seconds(fetched_at) - {START}"
    assert collect_sorted_rows(tables.read(intake.ADMITTED), fetch_offset_sql) == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(tables.read(intake.SHED), fetch_offset_sql) == [
        (1,),
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(tables.read(intake.NO_TOKEN), "payload") == [
        (records[-1]["payload"],)
    ]


def test_recompacting_log_drops_no_further_writes(spark, tmp_path, awkward_dir):
    writes_df = read_table(spark, awkward_dir, "state_writes")
    compacted_df = state_upkeep.compact_log(writes_df, str(tmp_path))
    recompacted_df = state_upkeep.compact_log(
        compacted_df.drop("superseded"), str(tmp_path)
    )
    assert collect_sorted_rows(compacted_df, "count(*) + sum(superseded)") == [
        (writes_df.count(),)
    ]
    assert collect_sorted_rows(
        recompacted_df, "write_id", "superseded"
    ) == collect_sorted_rows(compacted_df, "write_id", "0")


def test_purge_writes_only_unexpired_rows(spark, tmp_path, awkward_dir):
    state_df = read_table(spark, awkward_dir, "breaker_state")
    report_df = state_upkeep.purge_expired(
        state_df, str(tmp_path), as_of=START - DAY // 2
    )
    unexpired_df = state_df.join(report_df.filter("status != 'expired'"), "id", "semi")
    assert 0 < unexpired_df.count() < state_df.count()
    assert collect_sorted_rows(
        Snapshots(spark, tmp_path).read()
    ) == collect_sorted_rows(unexpired_df)


def test_migration_quarantines_invalid_rows_with_raw_values(spark, tmp_path):
    # The malformed timestamp is synthetic test data.
    rows = [
        ("device#a", "60", "60", 1, True, "70", None),
        ("db", "0", "600", 1, True, "noon", "9"),
    ]
    state_upkeep.migrate_state(
        make_dataframe(spark, rows, "breaker_state"), str(tmp_path)
    )
    tables = Snapshots(spark, tmp_path)
    assert collect_sorted_rows(tables.read(state_upkeep.TYPED_STATE)) == [
        ("device#a", 60, 660, 1, True, 70, 370, "repaired")
    ]
    quarantined_df = tables.read(state_upkeep.QUARANTINE)
    assert collect_sorted_rows(quarantined_df, "id", "stored.create_timestamp") == [
        ("db", "noon")
    ]
