from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratebreaker.operators.state import (
    VERSION_BY_TIMESTAMP,
    VERSION_BY_WINDOW,
    to_typed_state,
)
from ratebreaker.storage.commits import ConcurrentWriteError, NoCommitsError
from ratebreaker.storage.files import Location
from ratebreaker.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from ratebreaker.storage.state_table import StateTable
from ratebreaker.storage.tables import ROWS, BatchLog, DayPartitionedTables, Snapshots
from tests.builders import make_dataframe, make_record, collect_sorted_rows

VERSION_COLUMNS = ("window_begin", "accumulate", "create_timestamp")


def create_state_df(spark, *rows, flag=False):
    """Build a typed state DataFrame from (id, window_begin, count, timestamp) tuples."""
    raw_rows = [
        (
            key,
            str(window_begin),
            str(window_begin + 60),
            count,
            flag,
            str(timestamp),
            str(timestamp + 300),
        )
        for key, window_begin, count, timestamp in rows
    ]
    return to_typed_state(make_dataframe(spark, raw_rows, "breaker_state"))


def test_interrupted_write_preserves_previous_snapshot(spark, tmp_path):
    table = Snapshots(spark, tmp_path)
    with pytest.raises(NoCommitsError):
        table.read()
    table.publish(spark.range(2))
    with pytest.raises(OSError), table.transaction() as txn:
        txn.write(ROWS, spark.range(5))
        assert table.read().count() == 2
        raise OSError
    assert table.read().count() == 2


def test_snapshot_can_be_derived_from_previous_snapshot(spark, tmp_path):
    table = Snapshots(spark, tmp_path)
    previous_df = table.publish(spark.range(2))
    table.publish(previous_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    table = Snapshots(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError), table.transaction() as stale_txn:
        stale_txn.write(ROWS, spark.range(5))
        Snapshots(spark, tmp_path).publish(spark.range(1))
    assert table.read().count() == 1


def test_split_also_creates_empty_tables(spark, tmp_path):
    tables = Snapshots(spark, tmp_path)
    with tables.transaction() as txn:
        txn.split(spark.range(2), F.lit("all"), {"all": ["id"], "none": ["id"]})
    assert (tables.read("all").count(), tables.read("none").count()) == (2, 0)


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, tmp_path)
    for batch_id, row_count in [(0, 1), (1, 0), (2, 2), (2, 2)]:
        log.append(spark.range(row_count), batch_id)
    assert collect_sorted_rows(log.read()) == [(0, 0), (2, 0), (2, 1)]
    assert log.read(since=1).count() == 2


def test_batch_log_reads_commit_markers_only_for_interrupted_and_latest_batches(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, tmp_path)
    with pytest.raises(OSError), log.transaction(1) as interrupted_txn:
        interrupted_txn.write(ROWS, spark.range(9))
        raise OSError
    for batch_id in range(4):
        log.append(spark.range(1), batch_id)
    reader = BatchLog(spark, tmp_path)
    monkeypatch.setattr(reader, "find", Mock(wraps=reader.find))
    assert collect_sorted_rows(reader.read()) == [
        (batch_id, 0) for batch_id in range(4)
    ]
    assert {call.args[0] for call in reader.find.call_args_list} == {1, 3}


def test_concurrent_file_creation_succeeds_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "exists", lambda self: False)
    marker = Location(spark, tmp_path / "marker")
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(marker.create_text, str(writer_id)) for writer_id in range(8)
        ]
    successful_writers = [
        str(writer_id)
        for writer_id, future in enumerate(futures)
        if not future.exception()
    ]
    assert successful_writers == [marker.read_text()]
    assert [path.name for path in tmp_path.iterdir()] == ["marker"]


def test_upsert_raises_after_exhausting_conflict_retries(spark, tmp_path, monkeypatch):
    table = StateTable(spark, tmp_path)
    monkeypatch.setattr(table, "transaction", Mock(side_effect=ConcurrentWriteError))
    with pytest.raises(ConcurrentWriteError):
        table.upsert(create_state_df(spark, ("db", 0, 1, 1)))
    assert table.transaction.call_count == 10


def test_commit_overwrites_only_affected_day_partitions(spark, tmp_path):
    table = DayPartitionedTables(spark, tmp_path)
    for version, days_df in enumerate([spark.range(0, 2), spark.range(1, 3)]):
        updates_df = days_df.selectExpr(
            "id", f"{version} AS version", "date_from_unix_date(int(id)) AS day"
        )
        with table.update() as txn:
            table.replace_days(txn, ROWS, updates_df)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 1)]
    assert collect_sorted_rows(table.read(days=[date(1970, 1, 2)])) == [(1, 1)]


def test_timestamps_are_written_with_parquet_statistics(spark, tmp_path):
    Snapshots(spark, tmp_path).publish(
        make_dataframe(spark, [make_record("a", 0)]).select("fetched_at")
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    [column_chunk] = [
        footer.row_group(0).column(0) for footer in footers if footer.num_rows
    ]
    assert column_chunk.statistics.has_min_max


@pytest.mark.parametrize(
    ("stored", "incoming", "wins_by_stamp", "wins_by_window"),
    [
        pytest.param((0, 1, 10), (0, 3, 20), True, True, id="newer"),
        pytest.param((0, 3, 20), (0, 1, 10), False, False, id="older"),
        pytest.param((0, 3, 20), (0, 3, 20), False, False, id="tie"),
        pytest.param((0, 3, 20), (60, 1, 70), True, True, id="next window"),
        pytest.param(
            (0, 2, 20), (0, 3, 20), True, True, id="higher count in the same second"
        ),
        pytest.param(
            (60, 1, 70), (0, 3, 80), True, False, id="old window with a fresh stamp"
        ),
    ],
)
def test_upsert_keeps_highest_version(
    spark, tmp_path, stored, incoming, wins_by_stamp, wins_by_window
):
    for version_columns, should_update in [
        (VERSION_BY_TIMESTAMP, wins_by_stamp),
        (VERSION_BY_WINDOW, wins_by_window),
    ]:
        table = StateTable(spark, tmp_path / version_columns[0], version_columns)
        table.upsert(create_state_df(spark, ("db", *stored)))
        table.upsert(create_state_df(spark, ("db", *incoming), flag=True))
        expected = incoming if should_update else stored
        assert collect_sorted_rows(
            table.read(), *VERSION_COLUMNS, "is_over_threshold"
        ) == [(*expected, should_update)]


def test_state_table_compacts_changes_and_deletes_only_its_own_files(spark, tmp_path):
    StateTable(spark, tmp_path).upsert(create_state_df(spark, ("device#old", 0, 1, 0)))
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    table = StateTable(spark, tmp_path, max_changes=1)
    for step in range(1, 7):
        table.upsert(create_state_df(spark, ("db", 0, step, step)))
    state_df = StateTable(spark, tmp_path).read()
    assert collect_sorted_rows(state_df, "id", "accumulate") == [
        ("db", 6),
        ("device#old", 1),
    ]
    assert len({Path(file).parent for file in state_df.inputFiles()}) == 1
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 4
    assert previous_run_files <= set(tmp_path.rglob("*.parquet"))


def test_two_jobs_can_share_a_state_table(spark, tmp_path):
    writer_a = StateTable(spark, tmp_path)
    writer_b = StateTable(spark, tmp_path)
    writer_a.upsert(create_state_df(spark, ("db", 0, 1, 1)))
    writer_b.upsert(create_state_df(spark, ("device#a", 0, 1, 1)))
    writer_a.upsert(create_state_df(spark, ("db", 0, 2, 500)))
    assert collect_sorted_rows(writer_b.read(), "id", "accumulate") == [
        ("db", 2),
        ("device#a", 1),
    ]
    writer_b.purge_expired(as_of=301)
    assert collect_sorted_rows(writer_a.read(), "id") == [("db",)]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3), "rows").inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "rows"
        )
