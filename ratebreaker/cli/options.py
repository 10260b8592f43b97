"""Arguments and helpers shared by the CLI commands."""

from __future__ import annotations

import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import MINUTE

ParserFactory = Callable[..., ArgumentParser]


def add_command(
    parser_factory: ParserFactory, name: str, command: Callable[[Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using its docstring as the help text, and return its parser."""
    parser = parser_factory(name, help=command.__doc__, description=command.__doc__)
    parser.set_defaults(command=command, command_name=name)
    return parser


def session(args: Namespace) -> SparkSession:
    """Return the active SparkSession, or create one from the `spark-submit` configuration."""
    builder = SparkSession.builder.appName(f"ratebreaker-{args.command_name}")
    configured_builder = builder.config("spark.ui.enabled", args.spark_ui)
    return SparkSession.getActiveSession() or configured_builder.getOrCreate()


def add_as_of_argument(parser: ArgumentParser) -> None:
    """Add `--at`, the epoch second at which expiry is evaluated."""
    now = int(time.time())
    parser.add_argument("--at", type=int, default=now, help="epoch second; default now")


def add_limit_arguments(parser: ArgumentParser) -> None:
    """Add the window and threshold arguments read by `limits`."""
    group = parser.add_argument_group("limits")
    defaults = {
        "--window-minutes": DEFAULT_LIMITS.window_seconds // MINUTE,
        "--db-threshold": DEFAULT_LIMITS.db_threshold,
        "--device-threshold": DEFAULT_LIMITS.device_threshold,
    }
    for flag, value in defaults.items():
        group.add_argument(flag, type=int, help=f"usually {value}")


def limits(args: Namespace, defaults: Limits = DEFAULT_LIMITS) -> Limits:
    """Return `defaults` with the command-line window and threshold overrides applied."""
    return replace(defaults, **get_limit_overrides(args))


def get_limit_overrides(args: Namespace) -> dict[str, int]:
    """Return the `Limits` fields that were set on the command line."""
    overrides = {
        "window_seconds": args.window_minutes and args.window_minutes * MINUTE,
        "db_threshold": args.db_threshold,
        "device_threshold": args.device_threshold,
    }
    return {name: value for name, value in overrides.items() if value is not None}
