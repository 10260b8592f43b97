"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each step range-sorts the pending chunks together with the gaps (free space in each sequence) by
descending size. A sequential scan in that order would push gaps onto a stack and assign each chunk
the top one: the smallest gap that fits it and has not been taken by a larger chunk. Only the stack
height is needed, and it can be computed as a prefix sum. Each chunk is matched to the closest
preceding gap at the same height, so chunks competing for one gap size get distinct gaps by rank.
Gap sizes are then updated, and unmatched chunks carry over to the next step.

In one step, a gap accepts as many chunks as it could hold of the longest pending chunk, which
keeps the step count low even for tiny chunks. New sequences are opened only when a lower bound
shows they are required. That bound uses two histograms of at most `capacity` rows, which are the
only data collected to the driver.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.llm.batches import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    concat_ranges,
)
from ratebreaker.llm.tokens import ID_TYPE, TEXT_BYTES_PER_BATCH, Encoder
from ratebreaker.operators.prefix_sums import with_totals_before
from ratebreaker.storage.scratch import materialize


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`) into chunks of at most `capacity` tokens.

    Returns one row per chunk with `doc_id`, `piece` (zero-based chunk index), `start`, `length`,
    `ids` (`id_bytes` bytes per token) and `ids_crc32` (the checksum of the ids as 32-bit values).
    Fails if a token id does not fit in `id_bytes`.

    Only a document's first chunk may be partial. Null or empty text yields one chunk containing the
    end token. Duplicate rows are chunked independently, and null document ids are preserved. Other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        _tokenize_and_chunk,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY, ids_crc32 BIGINT",
        encoder=encoder,
        capacity=capacity,
        id_bytes=id_bytes,
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are filled contiguously from offset 0. A new sequence is opened only when the pending
    chunks provably cannot fit in the remaining gaps.

    Ties in length are broken by `doc_id` and `piece`, so the result does not depend on the cluster.
    Duplicate rows are placed separately, and empty input gives empty output. Other columns pass
    through, except that existing `sequence_id` and `offset` columns are overwritten. Fails if a
    length is null or outside the range 1 to `capacity`.
    """
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    )
    keyed_chunks = chunks.select(
        F.monotonically_increasing_id().alias("key"),
        length.otherwise(F.raise_error(F.lit("a piece does not fit a sequence"))).alias(
            "size"
        ),
        F.struct("*").alias("row"),
    )
    keyed_chunks = materialize(keyed_chunks, "pieces")
    ranked = with_totals_before(
        keyed_chunks.select("key", "size", "row.doc_id", "row.piece"),
        [F.desc("size"), "doc_id", "piece", "key"],
        {"rank": F.lit(1)},
    )
    placements = _places(
        materialize(ranked.select("key", "size", "rank"), "ranks"), capacity
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return keyed_chunks.join(placements, "key").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate `pack` output into one row per sequence with `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed_chunks.groupBy("sequence_id").agg(parts).withColumn("ids", ids)
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _tokenize_and_chunk(
    batches: Batches, encoder: Encoder, capacity: int, id_bytes: int
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        encoded = encoder.encode(batch["text"])
        token_counts = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
        chunk_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        stop = (
            token_counts[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        )
        start = np.maximum(0, stop - capacity)
        spans = zip(doc_idx, start * ID_TYPE.itemsize, stop * ID_TYPE.itemsize)
        chunks = [encoded[doc][low:high] for doc, low, high in spans]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": pa.array(
                    [_downcast_ids(ids, id_bytes) for ids in chunks], pa.binary()
                ),
                "ids_crc32": list(map(zlib.crc32, chunks)),
            }
        )


def _downcast_ids(ids: bytes, id_bytes: int) -> bytes:
    values = np.frombuffer(ids, ID_TYPE)
    if int(values.max()) >= 256**id_bytes:
        raise ValueError(f"the id {values.max()} does not fit {id_bytes} bytes")
    return values.astype(f"<u{id_bytes}").tobytes()


def _places(ranked: DataFrame, capacity: int) -> DataFrame:
    """Compute the `sequence_id` and `offset` for each chunk `key`.

    Between steps, `state` holds the `key`, `size` and `rank` of each pending chunk and each gap.
    Gaps have a null key and use their sequence id as their rank.
    """
    # Two chunks larger than half the capacity cannot share a sequence, so each opens its own.
    is_large = 2 * F.col("size") > capacity
    large_chunks = ranked.filter(is_large)
    placements = large_chunks.selectExpr("key", "rank AS sequence_id", "0L AS offset")
    gaps = large_chunks.select((capacity - F.col("size")).alias("size"), "rank").filter(
        "size > 0"
    )
    state = ranked.filter(~is_large).unionByName(gaps, allowMissingColumns=True)
    num_sequences = large_chunks.count()

    while step := _plan_next_step(state, capacity):
        new_gaps = state.sparkSession.range(
            num_sequences, num_sequences + step.new_sequences
        )
        new_gaps = new_gaps.select(
            F.lit(capacity).alias("size"), F.col("id").alias("rank")
        )
        num_sequences += step.new_sequences
        result = _apply_packing_step(
            state.unionByName(new_gaps, allowMissingColumns=True), step, capacity
        )
        result = materialize(result, "step")
        new_placements = result.filter("sequence_id IS NOT NULL").select(
            *placements.columns
        )
        placements = placements.unionByName(new_placements)
        state = result.filter("sequence_id IS NULL AND size > 0").select(*state.columns)
    return placements


@dataclass(frozen=True)
class _PackingStep:
    shortest: int
    longest: int
    new_sequences: int
    max_per_gap: int


def _plan_next_step(state: DataFrame, capacity: int) -> _PackingStep | None:
    """Plan the next step from chunk and gap size histograms. Return None if no chunks remain."""
    chunk_counts, gap_counts = histograms = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy(F.isnull("key"), "size").count().collect():
        histograms[int(is_gap), size] = count
    lengths = np.flatnonzero(chunk_counts).tolist()
    sizes = np.arange(capacity + 1)
    if not lengths:
        return None

    def slot_lower_bound(count: int, length: int) -> int:
        return -((gap_counts @ (sizes // length) - count) // (capacity // length))

    def size_lower_bound(length: int) -> int:
        return -((gap_counts - chunk_counts)[length:] @ sizes[length:] // capacity)

    new_sequences = max(
        0,
        *(
            max(slot_lower_bound(chunk_counts[n:].sum(), n), size_lower_bound(n))
            for n in lengths
        ),
    )

    gap_counts[capacity] += new_sequences
    slots = sizes // lengths[-1]
    feasible_limits = (
        n for n in sizes[1:] if gap_counts @ np.minimum(slots, n) >= chunk_counts.sum()
    )
    return _PackingStep(
        lengths[0],
        lengths[-1],
        int(new_sequences),
        int(next(feasible_limits, capacity)),
    )


def _apply_packing_step(
    state: DataFrame, step: _PackingStep, capacity: int
) -> DataFrame:
    """Return the state after one step, with `sequence_id` and `offset` set on placed chunks."""
    is_gap = F.col("key").isNull()
    size = F.col("size")
    slots = F.least(
        F.greatest(F.floor(size / step.longest), F.lit(1)), F.lit(step.max_per_gap)
    )
    candidates = state.filter(size >= step.shortest).withColumn(
        "seat", F.explode(F.sequence(F.lit(1), F.when(is_gap, slots).otherwise(1)))
    )
    sort_keys = [F.desc("size"), is_gap.desc(), "rank", "seat"]
    with_heights = with_totals_before(
        candidates, sort_keys, {"height": F.when(is_gap, 1).otherwise(-1)}
    )

    # The stack height crosses each level at most twice per size, so window partitions stay small.
    level_window = Window.partitionBy(F.col("height") + is_gap.cast("int")).orderBy(
        *sort_keys
    )
    gap_sequence_id = F.when(is_gap, F.col("rank"))
    matched = with_heights.withColumn(
        "host", F.coalesce(gap_sequence_id, F.lag(gap_sequence_id).over(level_window))
    )

    is_placed = ~is_gap & F.col("host").isNotNull()
    # Each unmatched chunk gets its own window partition.
    sequence_window = Window.partitionBy(
        "host", F.when(F.col("host").isNull(), F.col("rank"))
    )
    running_window = sequence_window.orderBy(is_gap.desc(), "rank").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    free_space = F.sum(F.when(is_gap, size).otherwise(-size))
    return matched.filter("seat = 1").select(
        "key",
        F.when(is_gap, free_space.over(full_window)).otherwise(size).alias("size"),
        "rank",
        F.when(is_placed, F.col("host")).alias("sequence_id"),
        F.when(is_placed, capacity - free_space.over(running_window) - size).alias(
            "offset"
        ),
    )
