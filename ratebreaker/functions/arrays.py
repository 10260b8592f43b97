"""Scans (running folds) over short arrays, for the few inherently sequential rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Step = Callable[[Column, Column], Column]


def states_before(items: Column, initial: Column, step: Step) -> Column:
    """Fold `step(state, item)` over an array and return the state before each item."""
    return _scan_states(items, initial, step, skip=0)


def states_after(items: Column, initial: Column, step: Step) -> Column:
    """Fold `step(state, item)` over an array and return the state after each item."""
    return _scan_states(items, initial, step, skip=1)


def _scan_states(items: Column, initial: Column, step: Step, skip: int) -> Column:
    return F.aggregate(
        items,
        F.array(initial),
        lambda states, item: F.array_append(
            states, step(F.element_at(states, -1), item)
        ),
        lambda states: F.slice(states, 1 + skip, F.size(states) - 1),
    )
