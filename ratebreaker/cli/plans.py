"""CLI commands for listing and running the predefined plans."""

from __future__ import annotations

import inspect
from argparse import Namespace
from dataclasses import replace
from datetime import UTC, datetime

from ratebreaker.cli.options import (
    ParserFactory,
    add_command,
    add_limit_arguments,
    get_limit_overrides,
    session,
)
from ratebreaker.config import InvalidSettings, Limits
from ratebreaker.plans.catalog import all_plans
from ratebreaker.storage.scratch import scratch_scope


def add_commands(new_parser: ParserFactory) -> None:
    """Register the `plans` and `plan` subcommands."""
    add_command(new_parser, "plans", _list_plans)
    plan_parser = add_command(new_parser, "plan", _run_plan)
    plan_parser.add_argument(
        "name", choices=all_plans(), metavar="name", help="see the command plans"
    )
    plan_parser.add_argument("data_dir", help="the folder that holds the tables")
    plan_parser.add_argument(
        "--output", help="a new folder for the result; else its top is printed"
    )
    plan_parser.add_argument(
        "--at", type=int, help="epoch second of a plan's restart, sweep or cut-off"
    )
    add_limit_arguments(plan_parser)


def _list_plans(_args: Namespace) -> None:
    """List the available plans."""
    for name, plan in all_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(args: Namespace) -> None:
    """Run a report, or dry-run a job, on a directory of recorded tables."""
    parameters = _get_plan_parameters(args)
    spark = session(args)
    with scratch_scope(spark):
        result_df = all_plans()[args.name](spark, args.data_dir, **parameters)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)


def _get_plan_parameters(args: Namespace) -> dict[str, object]:
    """Build the plan's keyword arguments from the CLI options.

    Options are matched by type, since a plan has at most one `Limits` and one `datetime` parameter.
    """
    plan_params = inspect.signature(all_plans()[args.name]).parameters.values()
    params_by_type = {type(parameter.default): parameter for parameter in plan_params}
    kwargs = {}
    if overrides := get_limit_overrides(args):
        if Limits not in params_by_type:
            raise InvalidSettings(f"{args.name} takes no window or thresholds")
        kwargs[params_by_type[Limits].name] = replace(
            params_by_type[Limits].default, **overrides
        )
    if args.at is not None:
        if datetime not in params_by_type:
            raise InvalidSettings(f"{args.name} takes no instant")
        kwargs[params_by_type[datetime].name] = datetime.fromtimestamp(args.at, UTC)
    return kwargs
