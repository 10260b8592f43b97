"""CLI commands for inspecting and purging the state table of a running breaker."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import functions as F

from ratebreaker.cli.options import (
    ParserFactory,
    add_command,
    add_as_of_argument,
    session,
)
from ratebreaker.operators.state import filter_blocking
from ratebreaker.streaming.breaker import open_state


def add_commands(new_parser: ParserFactory) -> None:
    """Register the `status` and `purge` subcommands."""
    status_parser = add_command(new_parser, "status", _status)
    status_parser.add_argument(
        "--top", type=int, default=20, help="how many breakers to show"
    )
    for parser in (status_parser, add_command(new_parser, "purge", _purge)):
        parser.add_argument("state", help="folder of the state table")
        add_as_of_argument(parser)


def _status(args: Namespace) -> None:
    """Count the breakers that block traffic and show those with the highest message counts."""
    blocking_df = filter_blocking(open_state(session(args), args.state).read(), args.at)
    print(f"blocking breakers: {blocking_df.count()}")
    blocking_df.orderBy(F.desc("accumulate"), "id").show(args.top, truncate=60)


def _purge(args: Namespace) -> None:
    """Delete expired rows from the state table. On an object store, stop the breaker first."""
    open_state(session(args), args.state).purge_expired(args.at)
