"""CLI commands for building and maintaining tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ratebreaker.batch import intake, state_upkeep
from ratebreaker.batch.backfill import backfill
from ratebreaker.batch.daily_counts import DailyCounts
from ratebreaker.cli.options import (
    ParserFactory,
    add_command,
    add_as_of_argument,
    add_limit_arguments,
    limits,
    session,
)
from ratebreaker.sources.tables import read_with_schema
from ratebreaker.storage.scratch import scratch_scope

_RECORDS = "stream_records"
_STATE = "breaker_state"
_WRITES = "state_writes"


def add_commands(new_parser: ParserFactory) -> None:
    """Register one subcommand per batch job, each taking Parquet inputs and an output directory."""

    def add_batch_command(
        name: str, handler: Callable[[Namespace], None], *input_tables: str
    ) -> ArgumentParser:
        parser = add_command(new_parser, name, handler)
        for table in input_tables:
            parser.add_argument(table, help=f"Parquet files with the schema of {table}")
        parser.add_argument("output", help="the folder of the job's tables")
        return parser

    backfill_parser = add_batch_command("backfill", _backfill, _RECORDS)
    add_limit_arguments(backfill_parser)
    backfill_parser.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        help="fetch days; default those of the input",
    )
    add_limit_arguments(add_batch_command("admit", _admit, _RECORDS))
    add_batch_command("quarantine", _quarantine, _RECORDS)
    add_batch_command("upsert", _upsert, _STATE, _WRITES)
    add_batch_command("compact", _compact, _WRITES)
    add_limit_arguments(add_batch_command("migrate", _migrate, _STATE))
    add_as_of_argument(add_batch_command("sweep", _sweep, _STATE))

    merge_parser = add_batch_command("merge-days", _merge_days, _RECORDS)
    add_limit_arguments(merge_parser)
    merge_parser.add_argument("--before", type=date.fromisoformat, help="default today")


def _read_input(args: Namespace, table: str) -> DataFrame:
    return read_with_schema(session(args), getattr(args, table), table)


def _backfill(args: Namespace) -> None:
    """Backfill the global and device breaker history from stored records."""
    backfill(
        session(args), getattr(args, _RECORDS), args.output, limits(args), args.days
    )


def _admit(args: Namespace) -> None:
    """Enforce the global and device thresholds as quotas on stored records."""
    with scratch_scope(session(args)):
        intake.admit(_read_input(args, _RECORDS), args.output, limits(args))


def _quarantine(args: Namespace) -> None:
    """Split the input into valid messages and quarantined records."""
    intake.quarantine_payloads(_read_input(args, _RECORDS), args.output)


def _upsert(args: Namespace) -> None:
    """Upsert logged writes into an exported state table."""
    state_upkeep.upsert_writes(
        _read_input(args, _STATE), _read_input(args, _WRITES), args.output
    )


def _compact(args: Namespace) -> None:
    """Compact the log of state writes."""
    state_upkeep.compact_log(_read_input(args, _WRITES), args.output)


def _migrate(args: Namespace) -> None:
    """Migrate an exported state table to a typed schema."""
    state_upkeep.migrate_state(_read_input(args, _STATE), args.output, limits(args))


def _sweep(args: Namespace) -> None:
    """Write a copy of an exported state table with expired rows removed."""
    state_upkeep.purge_expired(_read_input(args, _STATE), args.output, args.at)


def _merge_days(args: Namespace) -> None:
    """Merge unprocessed days into the event-time counts table."""
    spark = session(args)
    with scratch_scope(spark):
        DailyCounts(spark, args.output, limits(args)).catch_up(
            _read_input(args, _RECORDS), args.before
        )
