"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its dot products with random hyperplanes. Vectors
in the same bucket are compared by exact cosine similarity, and a pair counts only in the first
table where it collides. Two optimizations avoid quadratic cost on large groups of duplicates.
Identical vectors are hashed once. Vectors within half the threshold angle of a common centre form
a *clique*: the triangle inequality links them all, so they are counted without being compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.llm.batches import Batches, map_batches
from ratebreaker.llm.duplicates import with_components
from ratebreaker.llm.tiles import partition_into_tiles, read_tiles
from ratebreaker.operators.components import merge_labels
from ratebreaker.operators.lookup import lookup
from ratebreaker.storage.scratch import materialize

# Clique centres are selected from a sample of this size. It only affects which comparisons are
# skipped; a cluster that the sample misses goes through the normal tiled comparison.
_CENTRE_SAMPLE_SIZE = 2048
_MIN_SAMPLED_MEMBERS = 3
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with `tables` hash functions of `bits` hyperplanes each."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        bucket_rows: int,
        seed: int,
    ) -> HyperplaneLSH:
        """Choose enough bits for `bucket_rows` rows per bucket, then enough tables for `recall`."""
        bits = max(2, math.ceil(math.log2(max(1, num_vectors / bucket_rows))))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        tables = (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )
        return cls(bits, tables, seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table. Different dimensions never share a bucket.

        Values are quantized to integers, so dot products are exact and signs match across machines.
        """
        num_vectors, dimension = vectors.shape
        signs = np.rint(vectors * 2**20) @ _generate_hyperplanes(self, dimension) > 0
        keys = signs.reshape(num_vectors, self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )
        return keys + (dimension << self.bits)


def embedding_components(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    bucket_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`) linked by a cosine similarity of at least `threshold`.

    Returns, for each row, `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the minimum id in its connected component) and `kept` (whether the two ids are
    equal). Pairs below the threshold are never linked. A pair exactly at the threshold is found
    with probability `recall` at any input size, and more similar pairs with higher probability.
    `bucket_rows` trades the number of comparisons against shuffle volume.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked.
    Neither are rows with a null id, whose component is null, or vectors of different dimensions.
    Duplicate rows are linked to each other and all returned, but a shared id alone is not a link.
    Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    vectors_df = vectors_df.select(F.col("vec_id").cast("bigint"), "embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    content_hash = F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    keyed_df = materialize(
        vectors_df.withColumn("content", F.when(is_valid, content_hash)), "vectors"
    )
    distinct_df = (
        keyed_df.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("first_row"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    distinct_df = materialize(
        distinct_df.withColumn("id", F.monotonically_increasing_id()), "distinct"
    )

    hashing = HyperplaneLSH.sized_for(
        distinct_df.count(), threshold, recall, bucket_rows, seed
    )
    links_df = _find_similarity_links(
        distinct_df, hashing, threshold, block_rows=4 * bucket_rows
    )
    degrees_df = links_df.groupBy("id").agg(F.sum("partners").alias("partners"))
    components_df = with_components(
        distinct_df.drop("embedding").join(degrees_df, "id", "left"), links_df
    )
    members_df = lookup(
        keyed_df.drop("embedding"),
        materialize(components_df, "groups"),
        ["content"],
        "copies",
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return members_df.select(
        "vec_id",
        (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_similarity_links(
    distinct_df: DataFrame, hashing: HyperplaneLSH, threshold: float, block_rows: int
) -> DataFrame:
    """Return rows of `id`, `partners` (a partial degree) and `other` (an id in its component)."""
    radius = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    sample = (
        distinct_df.orderBy("content").limit(_CENTRE_SAMPLE_SIZE).toArrow()["embedding"]
    )
    sample_matrices = _matrices_by_dimension(sample.combine_chunks())
    centres = {
        matrix.shape[1]: _select_centres(matrix, radius)
        for _, matrix in sample_matrices
    }
    items_df = distinct_df.select("id", "copies", "embedding")
    schema = f"{items_df.schema.toDDL()}, clique INT, buckets ARRAY<BIGINT>"
    hashed_df = map_batches(
        items_df,
        _hash_embeddings,
        schema,
        hashing=hashing,
        centres=centres,
        radius=radius,
    )
    hashed_df = materialize(hashed_df, "hashed")

    entries_df = hashed_df.select(
        "id",
        "copies",
        "embedding",
        "clique",
        F.posexplode("buckets").alias("table", "bucket"),
    )
    pairwise_links_df = map_batches(
        partition_into_tiles(entries_df, block_rows),
        _compare_tiles,
        "id BIGINT, partners BIGINT, other BIGINT",
        hashing=hashing,
        threshold=threshold,
    )

    members_df = hashed_df.filter("clique IS NOT NULL").withColumn(
        "length", F.size("embedding")
    )
    cliques_df = members_df.groupBy("length", "clique").agg(
        F.sum("copies").alias("size"), F.min("id").alias("other")
    )
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    clique_links_df = members_df.join(
        F.broadcast(cliques_df), ["length", "clique"]
    ).select("id", (F.col("size") - F.col("copies")).alias("partners"), "other")
    return materialize(pairwise_links_df.unionByName(clique_links_df), "links")


@lru_cache(maxsize=4)
def _generate_hyperplanes(hashing: HyperplaneLSH, length: int) -> np.ndarray:
    rng = np.random.default_rng([hashing.seed, length])
    return np.rint(rng.standard_normal((length, hashing.tables * hashing.bits)) * 2**10)


def _matrices_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and yield each group's row indices and scaled matrix."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        row_idx = np.flatnonzero(dimensions == dimension)
        yield row_idx, _to_scaled_matrix(embeddings.take(row_idx))


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two so that squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _select_centres(sample: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select the sampled vectors with the most uncovered neighbours as clique centres."""
    is_neighbour = _cosine_similarities(sample, sample) >= radius
    centre_idx = []
    while (neighbour_counts := is_neighbour.sum(axis=1)).max() >= _MIN_SAMPLED_MEMBERS:
        centre_idx.append(neighbour_counts.argmax())
        is_neighbour = is_neighbour[:, ~is_neighbour[centre_idx[-1]]]
    return sample[centre_idx]


def _hash_embeddings(
    batches: Batches,
    hashing: HyperplaneLSH,
    centres: dict[int, np.ndarray],
    radius: float,
) -> Batches:
    for batch in batches:
        for row_idx, matrix in _matrices_by_dimension(batch["embedding"]):
            in_radius = (
                _cosine_similarities(matrix, centres.get(matrix.shape[1], matrix[:0]))
                >= radius
            )
            first_centre = (~in_radius).cumprod(axis=1).sum(axis=1)
            clique_ids = pa.array(first_centre, pa.int32(), mask=~in_radius.any(axis=1))
            buckets = pa.array(list(hashing.buckets(matrix)), pa.list_(pa.int64()))
            rows = batch.take(row_idx).append_column("clique", clique_ids)
            yield rows.append_column("buckets", buckets)


def _compare_tiles(
    batches: Batches, hashing: HyperplaneLSH, threshold: float
) -> Batches:
    for tiles in read_tiles(batches):
        ids, copies, tables = (
            tiles.rows[name].to_numpy() for name in ("id", "copies", "table")
        )
        clique_ids = tiles.rows["clique"].fill_null(-1).to_numpy()
        degrees = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        for start, stop in pairwise(tiles.bounds):
            matrix = _to_scaled_matrix(tiles.rows["embedding"][start:stop])
            begin = tiles.begin[start:stop] - start
            left, right = start + _find_new_pairs(
                matrix, begin, hashing, tables[start], threshold
            )
            no_shared_clique = (clique_ids[left] != clique_ids[right]) | (
                clique_ids[left] < 0
            )
            left = left[no_shared_clique]
            right = right[no_shared_clique]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            labels = merge_labels(labels, left, right)
        linked_idx = np.flatnonzero(degrees)
        yield pa.record_batch(
            {
                "id": ids[linked_idx],
                "partners": degrees[linked_idx],
                "other": ids[labels[linked_idx]],
            }
        )


def _find_new_pairs(
    matrix: np.ndarray,
    begin: np.ndarray,
    hashing: HyperplaneLSH,
    table_idx: int,
    threshold: float,
) -> np.ndarray:
    """Return the similar pairs in a tile that did not collide in an earlier hash table."""
    num_queries = np.count_nonzero(begin < len(matrix))
    offset = begin.min()
    left, right = np.nonzero(
        _cosine_similarities(matrix[:num_queries], matrix[offset:]) >= threshold
    )
    pairs = np.stack([left, right + offset])[:, right + offset >= begin[left]]
    if pairs.size:
        for buckets in hashing.buckets(matrix).T[:table_idx]:
            pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
    return pairs
