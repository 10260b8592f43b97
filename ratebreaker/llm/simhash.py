"""Near-duplicate text detection using SimHash fingerprints and exact Hamming radius search.

The 64 bits are split into `b` bands. Two fingerprints within Hamming distance `d` match on at least
`b - d` bands, so with one hash table per combination of `b - d` bands, they share at least one
bucket (Manku, Jain and Das Sarma, 2007). The band count grows with the number of fingerprints to
keep buckets small. Comparisons within a bucket are bit-sliced.
"""

from __future__ import annotations

from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.llm.batches import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    utf8_values,
)
from ratebreaker.llm.bit_slices import unpack_bits, find_hamming_pairs, pack_bits
from ratebreaker.llm.duplicates import document_key, with_components
from ratebreaker.llm.text import split_lowercase_words
from ratebreaker.llm.tiles import partition_into_tiles, read_tiles
from ratebreaker.operators.components import merge_labels
from ratebreaker.operators.lookup import lookup
from ratebreaker.storage.scratch import materialize

_HASH_SEED = 42
_TEXT_BYTES_PER_BATCH = 4 << 20


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) whose fingerprints are within `max_distance` bits.

    Returns one row per input row with `doc_id`, `row_key` (a hash of id and text), `fingerprint`
    (a signed 64-bit integer) and `component_id` (the minimum id in the connected component). The
    search is exact, so no matching pair is missed.

    Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero
    and is matched normally. Tied bit votes resolve to zero. Duplicate rows are all returned, and
    sharing an id does not connect rows. Rows with a null id match nothing and get a null component.
    Other columns are ignored.
    """
    fingerprints = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), document_key(), "text"),
        _fingerprint_texts,
        "doc_id BIGINT, row_key BIGINT, fingerprint BIGINT",
        shingle_words=shingle_words,
    )
    return hamming_components(
        materialize(fingerprints, "fingerprints"), max_distance, block_rows
    )


def hamming_components(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search. Each task compares at most about
    `2 * block_rows` fingerprints with each other at a time.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    keyed_docs = fingerprints.withColumn(
        "id", F.when(F.col("doc_id").isNotNull(), F.col("fingerprint"))
    )
    vertices = (
        keyed_docs.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("doc_id").alias("first_row"), F.count("*").alias("copies"))
    )
    vertices = materialize(vertices, "distinct")

    masks = select_table_masks(vertices.count(), max_distance, block_rows // 2)
    buckets = F.transform(F.lit(masks), lambda mask: mask.bitwiseAND(F.col("id")))
    entries = vertices.select("id", F.posexplode(buckets).alias("table", "bucket"))
    edges = map_batches(
        partition_into_tiles(entries, block_rows),
        _compare_tiles,
        "id BIGINT, other BIGINT",
        radius=max_distance,
    )
    components = materialize(with_components(vertices, edges), "groups")
    members = lookup(keyed_docs, components, ["id"], "copies", "left")
    return members.select(*fingerprints.columns, "component_id")


def select_table_masks(
    num_fingerprints: int, max_distance: int, bucket_rows: int
) -> list[int]:
    """Return key bitmasks for the fewest hash tables with expected bucket size <= `bucket_rows`.

    Keys are capped at 32 bits, which is enough for trillions of fingerprints.
    """
    matching_bands = 1
    while matching_bands < max_distance:
        if num_fingerprints <= bucket_rows * 2 ** (
            64 * matching_bands / (matching_bands + max_distance)
        ):
            break
        matching_bands += 1
    num_bands = matching_bands + max_distance
    bounds = [64 * band // num_bands for band in range(num_bands + 1)]
    band_masks = [2**high - 2**low for low, high in pairwise(bounds)]
    masks = [
        sum(combination) for combination in combinations(band_masks, matching_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_texts(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        bits = [
            _compute_simhash_bits(text, shingle_words)
            for text in utf8_values(batch["text"])
        ]
        fingerprints = pack_bits(np.stack(bits)).view(np.int64)
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = split_lowercase_words(text)
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    return unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2


def _compare_tiles(batches: Batches, radius: int) -> Batches:
    for tiles in read_tiles(batches):
        ids = tiles.rows["id"].to_numpy()
        labels = np.arange(len(ids))
        for left, right in find_hamming_pairs(
            ids.view(np.uint64), tiles.begin, tiles.end, radius
        ):
            labels = merge_labels(labels, left, right)
        non_roots = np.flatnonzero(labels != np.arange(len(ids)))
        yield pa.record_batch({"id": ids[non_roots], "other": ids[labels[non_roots]]})
