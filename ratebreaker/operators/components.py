"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of steps grows with the logarithm of a component's size, not with its diameter, and no
step increases the edge count. A node's neighbours are aggregated to their minimum, never collected.
Between steps, each task contracts the edges in its partition, which reduces the number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.operators.lookup import with_group_aggregates
from ratebreaker.storage.scratch import materialize
from ratebreaker.storage.shipping import ship_library

# Edges per local contraction chunk. Bounds task memory regardless of partition size.
CHUNK_LINKS = 500_000


def find_connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str, chunk_size: int = CHUNK_LINKS
) -> DataFrame:
    """Map each `node` to `least`, the minimum node in its connected component.

    The minimum nodes themselves are omitted. Left join the nodes to the result; an unmatched node
    is its own component label.
    """
    edges = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("lower"),
    )
    edges = materialize(contract_edges_locally(edges.distinct(), chunk_size), "links")
    while not _is_forest_of_stars(edges):
        edges = materialize(_large_star(edges), "links")
        edges = materialize(
            contract_edges_locally(_small_star(edges), chunk_size), "links"
        )
    return edges.withColumnRenamed("lower", "least")


def merge_labels(least: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each index with the minimum index in its component after adding edges `left`-`right`.

    `least` holds the current labels; use `np.arange` to initialize a graph with no edges.
    """
    while (unmerged := least[left] != least[right]).any():
        left = least[left[unmerged]]
        right = least[right[unmerged]]
        least = least.copy()
        np.minimum.at(least, np.maximum(left, right), np.minimum(left, right))
        while (least != least[least]).any():
            least = least[least]
    return least


def contract_edges_locally(
    edges: DataFrame, chunk_size: int = CHUNK_LINKS
) -> DataFrame:
    """Reduce the edges in each partition without a shuffle, preserving connectivity.

    Each chunk is replaced by edges from each node to the minimum node reachable within the chunk.
    If the result is small enough, it is carried over into the next chunk.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, step = [], max(1, chunk_size // 2)
        for part in (
            batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
        ):
            if sum(map(len, buffer)) + len(part) > chunk_size:
                buffer = [_build_star_edges(pa.Table.from_batches(buffer))]
                if len(buffer[0]) > chunk_size // 4:
                    yield buffer.pop()
            buffer.append(part)
        if buffer:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    ship_library(edges.sparkSession)
    return edges.mapInArrow(contract_partition, edges.schema)


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pa.chunked_array([*edges[0].chunks, *edges[1].chunks]).unique().sort()
    endpoints = [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    labels = merge_labels(np.arange(len(nodes)), *endpoints)
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(labels[non_roots])], schema=edges.schema
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    incident_edges = edges.withColumn("centre", F.explode(F.array("lower", "node")))
    with_min = with_group_aggregates(
        incident_edges, ["centre"], F.min, {"least": "lower"}, spread="node"
    )
    return with_min.filter(F.col("centre") == F.col("lower")).selectExpr(
        "node", "least AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    with_min = with_group_aggregates(
        edges, ["node"], F.min, {"least": "lower"}, spread="lower"
    )
    return with_min.select(node.alias("node"), F.col("least").alias("lower")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()
