"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.storage.files import Location, ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    scope = _scope.get()
    return (
        ManagedFolder(scope, label) if scope else create_persistent_folder(spark, label)
    )


def create_persistent_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under `spark.checkpoint.dir` that outlives any `scratch_scope`."""
    return ManagedFolder(
        Location(spark, _get_checkpoint_root(spark)) / "ratebreaker", label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within the block when it exits.

    DataFrames are lazy and may read from them, so write or collect results inside the block.
    """
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and lets several consumers
    share one pass over the input. It also gives the planner the table's actual size, so a join
    broadcasts it when it is under Spark's broadcast threshold and shuffles it otherwise.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    folder.write_parquet(rows, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratebreaker-"))
    return sc.getCheckpointDir()
