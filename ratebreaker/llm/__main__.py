"""Apply one operator to a corpus and write its result: `python -m ratebreaker.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from ratebreaker.cli.options import session
from ratebreaker.llm import queries
from ratebreaker.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line, then clean up its scratch storage."""
    parser = argparse.ArgumentParser(prog="python -m ratebreaker.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "data_dir", help="the folder of the corpus's Parquet tables"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query, command_name=name, spark_ui=False)
    args = parser.parse_args(argv)
    spark = session(args)
    with scratch_scope(spark):
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
