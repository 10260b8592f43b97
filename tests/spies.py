"""Test spies that record the input row counts of a job's operators."""

from __future__ import annotations

from types import ModuleType

import pytest


def spy_on_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, name: str
) -> list[int]:
    """Patch an operator and return a list that records its first argument's row count on each call."""
    row_counts, operator = [], getattr(module, name)

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return operator(df, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return row_counts
