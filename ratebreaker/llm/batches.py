"""Helpers for running NumPy and Arrow code on executors in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ratebreaker.storage.shipping import ship_library

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[..., Batches],
    schema: StructType | str,
    **kwargs: object,
) -> DataFrame:
    """Apply `func(batches, **kwargs)` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that `column` holds at most `max_bytes` in each, excluding the last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for chunk in slice_by_weight(lengths, max_bytes):
            yield batch[chunk]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Return consecutive slices that each sum to at most `max_weight`, excluding the last item."""
    chunk_ids = (np.cumsum(weights) - weights) // max_weight
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )
