"""The command line: run the breaker, another streaming job, a table job or a plan."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from ratebreaker.cli import plans, state, streams, tables
from ratebreaker.config import InvalidSettings
from ratebreaker.storage.commits import NoCommitsError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exits with status 2 on invalid arguments."""
    parser = argparse.ArgumentParser(prog="ratebreaker", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (streams, state, tables, plans):
        module.add_commands(subparsers.add_parser)

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ratebreaker").setLevel(logging.INFO)
    try:
        args.command(args)
    except (InvalidSettings, NoCommitsError) as exc:
        parser.error(str(exc))
