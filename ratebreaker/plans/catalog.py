"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.plans import (
    audits,
    breaker_jobs,
    model_reports,
    stages,
    stream_policies,
    table_jobs,
    traffic_reports,
    trip_reports,
    tuning_reports,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    breaker_jobs,
    stages,
    table_jobs,
    stream_policies,
    audits,
    trip_reports,
    tuning_reports,
    traffic_reports,
    model_reports,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
