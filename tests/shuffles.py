"""Helpers for collecting shuffle metrics from executed query plans."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, list[int]]]:
    """Execute a DataFrame and return the row count and bytes per partition for each shuffle."""
    df.collect()
    return list(_iter_shuffle_metrics(df._jdf.queryExecution().executedPlan()))


def _iter_shuffle_metrics(node) -> Iterator[tuple[int, list[int]]]:
    name = node.nodeName()
    if name == "ShuffleQueryStage" and node.mapStats().isDefined():
        row_count = int(str(node.getRuntimeStatistics().rowCount().get()))
        yield row_count, list(node.mapStats().get().bytesByPartitionId())
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffle_metrics(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffle_metrics(node.plan())
    for index in range(node.children().size()):
        yield from _iter_shuffle_metrics(node.children().apply(index))
