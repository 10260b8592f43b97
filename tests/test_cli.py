from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from ratebreaker.batch import intake, state_upkeep
from ratebreaker.batch.backfill import HISTORY
from ratebreaker.cli import main
from ratebreaker.plans import stages
from ratebreaker.plans.catalog import all_plans
from ratebreaker.sinks import folders
from ratebreaker.sources.tables import table_path
from ratebreaker.storage.files import Location
from ratebreaker.storage.tables import ROWS, DayPartitionedTables, Snapshots
from ratebreaker.streaming.breaker import open_state
from ratebreaker.streaming.trip_alerts import TripAlerts
from tests.builders import (
    START,
    count_by_token_and_window,
    load_records,
    make_record,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql

SETTINGS = {
    "trigger_interval_sec": 5,
    "window_size_minute": 1,
    "db_threshold": 9,
    "device_threshold": 1,
}


@pytest.fixture
def command(spark):
    return lambda *arguments: main([str(argument) for argument in arguments])


@pytest.fixture
def job_arguments(tmp_path, inbox):
    inbox.deliver([make_record("b", 0), make_record("a", 10), make_record("a", 11)])
    return [
        *("--job-name", "nightly", "--checkpoint-root", tmp_path),
        *("--source", inbox.folder, "--start-position", "earliest", "--drain"),
        *("--state-partitions", 2),
    ]


def test_run_breaker_then_inspect_and_purge_state(
    spark, tmp_path, command, job_arguments, capsys
):
    settings_path = tmp_path / "settings.json"
    state_path = tmp_path / "state"
    settings_path.write_text(json.dumps(SETTINGS))
    command("run", *job_arguments, "--state", state_path, "--settings", settings_path)

    command("status", state_path, "--at", START + 310)
    stdout = capsys.readouterr().out
    assert "blocking breakers: 1" in stdout and "device#a" in stdout
    command("status", state_path, "--at", START + 311)
    assert "blocking breakers: 0" in capsys.readouterr().out

    command("purge", state_path, "--at", START + 300)
    assert collect_sorted_rows(open_state(spark, state_path).read(), "id") == [
        ("db",),
        ("device#a",),
    ]


def test_invalid_settings_stop_job_before_any_write(
    tmp_path, command, job_arguments, capsys
):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({**SETTINGS, "db_threshold": "9"}))
    with pytest.raises(SystemExit) as exc_info:
        command(
            "run",
            *job_arguments,
            "--state",
            tmp_path / "state",
            "--settings",
            settings_path,
        )
    assert exc_info.value.code == 2
    assert "db_threshold must be a positive integer" in capsys.readouterr().err
    assert not (tmp_path / "nightly").exists()


def test_breaker_delivers_to_configured_sinks(spark, tmp_path, command, job_arguments):
    settings_path = tmp_path / "settings.json"
    mirror_dir = tmp_path / "store"
    subscriber_dir = tmp_path / "calls"
    settings_path.write_text(json.dumps(SETTINGS))
    arguments = [
        "run",
        *job_arguments,
        "--state",
        tmp_path / "state",
        "--settings",
        settings_path,
    ]
    with pytest.raises(SystemExit):
        command(*arguments, "--mirror", "ratebreaker.sinks.folders:misspelt")

    arguments += [
        "--mirror",
        folders.CONNECT,
        mirror_dir,
        "--subscriber",
        folders.CONNECT,
    ]
    with pytest.raises(StreamingQueryException):
        command(*arguments, settings_path / "not-a-folder")
    command(*arguments, subscriber_dir)
    mirrored_df = folders.read_delivered_rows(
        Location(spark, mirror_dir), "id STRING, expired_at STRING"
    ).distinct()
    expiry_by_id = {"db": START + 311, "device#a": START + 311, "device#b": START + 300}
    assert collect_sorted_rows(mirrored_df) == [
        (key, str(expiry)) for key, expiry in expiry_by_id.items()
    ]
    notifications_df = folders.read_delivered_rows(
        Location(spark, subscriber_dir), "id STRING, message STRING"
    )
    counts = [
        (key, json.loads(message)["count"])
        for key, message in collect_sorted_rows(notifications_df)
    ]
    assert counts == [("device#a", 2), ("device#b", 1)]


def test_leftovers_command_lists_stale_state_from_previous_runs(
    tmp_path, command, job_arguments, inbox, capsys
):
    for seconds in (20, 30):
        inbox.deliver([make_record("a", seconds)])
        command("stream", "overload-causes", *job_arguments)
    command("leftovers", "overload-causes", tmp_path / "nightly")
    stale_path, _current_path = sorted(
        map(str, tmp_path.glob("nightly/batches/*/table=open_counts"))
    )
    assert capsys.readouterr().out.split() == [stale_path]


def test_stream_command_runs_job_with_custom_limits(
    spark, tmp_path, command, job_arguments
):
    command("stream", "trip-alerts", *job_arguments, "--device-threshold", 1)
    alerts_df = TripAlerts(spark, tmp_path / "nightly").result()
    assert collect_sorted_rows(alerts_df) == [("device#a", START, START + 11)]


@pytest.mark.parametrize(
    ("name", "inputs", "layout", "table"),
    [
        ("backfill", ["stream_records"], DayPartitionedTables, HISTORY),
        ("merge-days", ["stream_records"], DayPartitionedTables, ROWS),
        ("admit", ["stream_records"], Snapshots, intake.SHED),
        ("quarantine", ["stream_records"], Snapshots, intake.QUARANTINE),
        ("upsert", ["breaker_state", "state_writes"], Snapshots, ROWS),
        ("compact", ["state_writes"], Snapshots, ROWS),
        ("migrate", ["breaker_state"], Snapshots, state_upkeep.TYPED_STATE),
        ("sweep", ["breaker_state"], Snapshots, ROWS),
    ],
)
def test_table_commands_write_output_tables(
    spark, tmp_path, command, awkward_dir, name, inputs, layout, table
):
    command(name, *(table_path(awkward_dir, source) for source in inputs), tmp_path)
    assert not layout(spark, tmp_path).read(table).isEmpty()


def test_lists_and_runs_plans(spark, tmp_path, command, awkward_dir, capsys):
    command("plans")
    plan_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert plan_names == list(all_plans())
    command("plan", "tripped_devices", awkward_dir, "--output", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, stages.TRIPPED_DEVICES_SQL, awkward_dir)


def test_plan_accepts_custom_limits_and_as_of_time(
    spark, tmp_path, command, awkward_dir
):
    options = ["--window-minutes", 7, "--device-threshold", 2, "--at", 0]
    command(
        "plan",
        "per_device_limit_stream",
        awkward_dir,
        "--output",
        tmp_path / "out",
        *options,
    )
    counts = count_by_token_and_window(load_records(awkward_dir), seconds=420)
    expected = sorted((*key, count, 2, count > 2) for key, count in counts.items())
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == expected


@pytest.mark.parametrize("option", ["--at", "--db-threshold"])
def test_plan_rejects_unsupported_option(command, awkward_dir, option, capsys):
    with pytest.raises(SystemExit):
        command("plan", "retry_loops", awkward_dir, option, 5)
    assert "retry_loops takes no" in capsys.readouterr().err
