"""Skew-tolerant pairwise comparison of rows within a hash bucket.

A *tile* is a bounded unit of comparison work for one task. A normal bucket is a single tile. An
oversized bucket is split into blocks, with one tile per pair of blocks, so each pair of rows is
compared in exactly one tile. Pairs exist only within a task, which emits at most one row per input
row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.llm.batches import Batches
from ratebreaker.storage.scratch import materialize

_BUCKET_KEYS = ["table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]


def partition_into_tiles(rows: DataFrame, block_rows: int) -> DataFrame:
    """Repartition and sort rows (`id`, hash `table`, `bucket`) by tile for `read_tiles`.

    If a `clique` column is present, rows with the same value need not be compared. In an oversized
    bucket, the largest clique gets dedicated blocks, which are not paired with each other.
    """
    clique = F.col("clique") if "clique" in rows.columns else F.lit(None).cast("int")
    clique_counts = rows.groupBy(*_BUCKET_KEYS, clique.alias("_core")).count()
    clique_size = F.when(F.col("_core").isNotNull(), F.col("count")).otherwise(0)
    oversized_buckets = clique_counts.groupBy(*_BUCKET_KEYS).agg(
        F.sum("count").alias("_size"),
        F.max_by("_core", clique_size).alias("_core"),
        F.ceil((F.sum("count") - F.max(clique_size)) / block_rows)
        .cast("int")
        .alias("_loose_blocks"),
        F.ceil(F.max(clique_size) / block_rows).cast("int").alias("_core_blocks"),
    )
    oversized_buckets = materialize(
        oversized_buckets.filter(F.col("_size") > block_rows), "crowded"
    )

    other_blocks = F.coalesce("_loose_blocks", F.lit(1))
    clique_blocks = F.zeroifnull("_core_blocks")
    in_largest_clique = clique == F.col("_core")
    id_hash = F.xxhash64("id")
    block = (
        F.when(in_largest_clique, other_blocks + F.pmod(id_hash, clique_blocks))
        .otherwise(F.pmod(id_hash, other_blocks))
        .cast("int")
    )
    num_tiles = F.when(in_largest_clique, other_blocks).otherwise(
        other_blocks + clique_blocks
    )
    replicated = rows.join(oversized_buckets, _BUCKET_KEYS, "left").select(
        *rows.columns,
        block.alias("block"),
        F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))).alias(
            "_partner"
        ),
    )
    tiled = replicated.withColumns(
        {
            "low_block": F.least("block", "_partner"),
            "high_block": F.greatest("block", "_partner"),
        }
    )
    return (
        tiled.drop("_partner")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
    )


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. Row `i` is compared with rows `begin[i]:end[i]`."""

    rows: pa.RecordBatch
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def read_tiles(batches: Batches) -> Iterator[Tiles]:
    """Rebatch a partition from `partition_into_tiles` so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _starts(rows)[-1]
        if last_start:
            yield _build_tiles(rows[:last_start])
        pending = [rows[last_start:]]
    yield from map(_build_tiles, pending)


def _starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows[name].to_numpy() for name in _TILE_KEYS])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _build_tiles(rows: pa.RecordBatch) -> Tiles:
    block, low, high = (
        rows[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    starts = _starts(rows)
    bounds = np.append(starts, len(rows))
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    high_start = np.repeat(
        starts + np.add.reduceat(block == low, starts, dtype=np.int64), sizes
    )
    cross_block_start = np.where(block == low, high_start, end)
    return Tiles(
        rows,
        bounds,
        np.where(low == high, np.arange(len(rows)) + 1, cross_block_start),
        end,
    )
