"""CLI commands for starting streaming jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from ratebreaker.cli.options import (
    ParserFactory,
    add_command,
    add_limit_arguments,
    limits,
    session,
)
from ratebreaker.config import InvalidSettings, Settings
from ratebreaker.operators.settings import get_current_settings
from ratebreaker.sinks.external import ExternalSink
from ratebreaker.sources.streams import FileSource, KafkaSource, RecordSource
from ratebreaker.sources.tables import RECORD_SCHEMA, read_with_schema
from ratebreaker.storage.files import Location
from ratebreaker.streaming.archive import RawArchive
from ratebreaker.streaming.backlog import BacklogRelease
from ratebreaker.streaming.breaker import open_state, run_circuit_breaker
from ratebreaker.streaming.carried import StatefulBatchJob
from ratebreaker.streaming.deduplicated import DeduplicatedBreaker
from ratebreaker.streaming.enforcement import Enforcer
from ratebreaker.streaming.event_time import EventTimeBreaker
from ratebreaker.streaming.half_open import HalfOpenBreaker
from ratebreaker.streaming.job import RunOptions
from ratebreaker.streaming.notifier import WindowNotifier
from ratebreaker.streaming.overload_causes import OverloadCauses
from ratebreaker.streaming.own_limits import PerDeviceLimitBreaker
from ratebreaker.streaming.running_updates import RunningUpdates
from ratebreaker.streaming.sessions import DeviceSessions
from ratebreaker.streaming.silence_alerts import SilenceAlerts
from ratebreaker.streaming.sliding import SlidingBreaker
from ratebreaker.streaming.start_position import LATEST, StartPosition
from ratebreaker.streaming.token_bucket import TokenBucket
from ratebreaker.streaming.trip_alerts import TripAlerts

JOBS = {
    "archive": RawArchive,
    "backlog": BacklogRelease,
    "deduplicated": DeduplicatedBreaker,
    "enforce": Enforcer,
    "event-time": EventTimeBreaker,
    "half-open": HalfOpenBreaker,
    "notify": WindowNotifier,
    "overload-causes": OverloadCauses,
    "own-limits": PerDeviceLimitBreaker,
    "running-updates": RunningUpdates,
    "sessions": DeviceSessions,
    "silence-alerts": SilenceAlerts,
    "sliding": SlidingBreaker,
    "token-bucket": TokenBucket,
    "trip-alerts": TripAlerts,
}


def add_commands(new_parser: ParserFactory) -> None:
    """Register the `run`, `stream` and `leftovers` subcommands."""
    run_parser = add_command(new_parser, "run", _run)
    _add_job_arguments(run_parser)
    run_parser.add_argument("--state", required=True, help="folder of the state table")
    run_parser.add_argument(
        "--wall-clock", action="store_true", help="ignore a recorded fetched_at"
    )
    _add_connection_argument(
        run_parser, "--mirror", "a key-value store that gets every changed record"
    )
    _add_connection_argument(
        run_parser, "--subscriber", "a receiver of every changed device count"
    )
    settings_group = run_parser.add_mutually_exclusive_group(required=True)
    settings_group.add_argument("--settings", help="a JSON file with the four settings")
    settings_group.add_argument(
        "--settings-table", help="a Parquet table of saved settings versions"
    )

    stream_parser = add_command(new_parser, "stream", _stream)
    stream_parser.add_argument("job", choices=JOBS)
    _add_job_arguments(stream_parser)
    stream_parser.add_argument("--trigger-seconds", type=int, default=30)
    stream_parser.add_argument(
        "--history", help="for own-limits: Parquet records to learn limits from"
    )
    _add_connection_argument(
        stream_parser, "--subscriber", "for notify: a receiver of the notifications"
    )
    add_limit_arguments(stream_parser)

    leftovers_parser = add_command(new_parser, "leftovers", _list_stale_state)
    stateful_jobs = [
        name for name, job_cls in JOBS.items() if issubclass(job_cls, StatefulBatchJob)
    ]
    leftovers_parser.add_argument("kind", choices=["state", *stateful_jobs])
    leftovers_parser.add_argument("folder", help="of the state table, or of the job")


def _run(args: Namespace) -> None:
    """Run the global and device breakers on a stream and keep the state table up to date."""
    run_circuit_breaker(
        session(args),
        args.job_name,
        _build_source(args),
        _load_settings(args),
        args.state,
        args.checkpoint_root,
        live=not args.drain,
        options=_build_run_options(args),
        wall_clock=args.wall_clock,
        mirror=_build_sink(args.mirror),
        subscriber=_build_sink(args.subscriber),
    )


def _stream(args: Namespace) -> None:
    """Run one of the other streaming jobs, writing its tables next to its checkpoint."""
    spark = session(args)
    job = JOBS[args.job](spark, f"{args.checkpoint_root}/{args.job_name}", limits(args))
    if args.subscriber:
        if not isinstance(job, WindowNotifier):
            raise InvalidSettings(f"{args.job} has no subscriber")
        job.subscriber = _build_sink(args.subscriber)
    if args.history:
        if not isinstance(job, PerDeviceLimitBreaker):
            raise InvalidSettings(f"{args.job} does not learn from a history")
        job.learn_limits(read_with_schema(spark, args.history, "stream_records"))
    job.run(
        _build_source(args),
        _build_run_options(args, None if args.drain else args.trigger_seconds),
    )


def _list_stale_state(args: Namespace) -> None:
    """List stale state directories from earlier runs that are safe to delete."""
    factory = open_state if args.kind == "state" else JOBS[args.kind]
    for path in factory(session(args), args.folder).leftovers():
        print(path)


def _add_connection_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag, nargs="+", metavar=("MODULE:FUNCTION", "ARGUMENT"), help=help_text
    )


def _build_sink(connection_args: list[str] | None) -> ExternalSink | None:
    return ExternalSink.named(*connection_args) if connection_args else None


def _add_job_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--job-name", required=True, help="a rerun of the same name resumes"
    )
    parser.add_argument(
        "--checkpoint-root", required=True, help="holds one folder per job"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )
    parser.add_argument(
        "--start-position",
        default=str(LATEST),
        help="for a new job: latest (the default), earliest, or an ISO-8601 instant",
    )
    parser.add_argument(
        "--state-partitions", type=int, help="for a new job: tasks that hold state"
    )
    source_group = parser.add_argument_group("source")
    source_group.add_argument(
        "--source", required=True, help="a folder, or with --kafka a topic"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="the bootstrap servers"
    )
    source_group.add_argument(
        "--format", default=FileSource.file_format, help="format of the files"
    )
    source_group.add_argument(
        "--schema", default=RECORD_SCHEMA, help="columns of the files, as DDL"
    )
    source_group.add_argument("--payload-column", default=FileSource.payload_column)
    source_group.add_argument(
        "--intake", type=int, help="most files, or Kafka records, per trigger"
    )


def _load_settings(args: Namespace) -> Settings:
    if args.settings_table:
        return get_current_settings(
            read_with_schema(session(args), args.settings_table, "job_settings")
        )
    settings_file = Location(session(args), args.settings)
    if not settings_file.is_file():
        raise InvalidSettings(f"there is no settings file at {settings_file.path}")
    return Settings.from_json(settings_file.read_text())


def _build_run_options(
    args: Namespace, trigger_seconds: int | None = None
) -> RunOptions:
    start_position = StartPosition.parse(args.start_position)
    return RunOptions(start_position, trigger_seconds, args.state_partitions)


def _build_source(args: Namespace) -> RecordSource:
    if args.kafka:
        return KafkaSource(
            args.kafka, args.source, args.intake or KafkaSource.records_per_trigger
        )
    files_per_trigger = args.intake or FileSource.files_per_trigger
    return FileSource(
        args.source, args.format, args.schema, args.payload_column, files_per_trigger
    )
