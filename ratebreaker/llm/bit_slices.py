"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons per machine word.

Fingerprints are transposed into bit planes: plane `p` holds bit `p` of every fingerprint, so each
word covers a *block* of 64, one per *lane*. Carry-save adders accumulate the 64 distances to a
block in bit-sliced counters, one word per counter bit. The counters are initialized to overflow
once a distance exceeds the radius, and a block is pruned when all of its counters have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest

import numpy as np

from ratebreaker.llm.batches import concat_ranges, slice_by_weight

_PLANES_PER_STEP = 8
_BLOCKS_PER_CHUNK = 16_384
_LANE_PREFIX_MASKS = np.array(
    [(1 << num_lanes) - 1 for num_lanes in range(65)], np.uint64
)
_NO_LANES = _LANE_PREFIX_MASKS[0]
_ALL_LANES = _LANE_PREFIX_MASKS[64]


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    as_bytes = np.ascontiguousarray(words, "<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. Inverse of `unpack_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, begin: np.ndarray, end: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find all `(i, j)` with `begin[i] <= j < end[i]` whose fingerprints are within `radius`.

    Yields the index pairs in chunks of at most about a million.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    planes = pack_bits(unpack_bits(padded).T).reshape(64, -1)
    block_counts = np.where(begin < end, (end + 63) // 64 - begin // 64, 0)
    for chunk in slice_by_weight(block_counts, _BLOCKS_PER_CHUNK):
        rows = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        blocks = concat_ranges(begin[chunk] // 64, block_counts[chunk])
        lane_begin, lane_end = (
            np.clip(bound[rows] - 64 * blocks, 0, 64) for bound in (begin, end)
        )
        lane_masks = _LANE_PREFIX_MASKS[lane_end] & ~_LANE_PREFIX_MASKS[lane_begin]
        matches, lane_masks = _match_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield rows[matches[match_idx]], 64 * blocks[matches[match_idx]] + lane_idx


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query indices and lane masks for the matches within `radius` among `lane_masks`."""
    counter_bits = radius.bit_length()
    initial_count = 2**counter_bits - 1 - radius
    counters = [lane_masks * (initial_count >> bit & 1) for bit in range(counter_bits)]
    active_idx = np.arange(len(queries))
    for first_plane in range(0, 64, _PLANES_PER_STEP):
        active_queries, active_blocks = queries[active_idx], blocks[active_idx]
        differences = [
            planes[plane][active_blocks] ^ (active_queries >> plane & 1) * _ALL_LANES
            for plane in range(first_plane, first_plane + _PLANES_PER_STEP)
        ]
        lane_masks = lane_masks & ~_add_to_counters(counters, differences)
        remaining_idx = np.flatnonzero(lane_masks)
        active_idx, lane_masks = active_idx[remaining_idx], lane_masks[remaining_idx]
        counters = [counter[remaining_idx] for counter in counters]
    return active_idx, lane_masks


def _add_to_counters(
    counters: list[np.ndarray], addends: list[np.ndarray]
) -> np.ndarray:
    """Add one-bit addends to the bit-sliced counters in place and return the overflow masks."""
    for bit, total in enumerate(counters):
        carries = []
        for left, right in zip_longest(
            addends[::2], addends[1::2], fillvalue=_NO_LANES
        ):
            partial_sum = total ^ left
            carries.append(total & left | partial_sum & right)
            total = partial_sum ^ right
        counters[bit], addends = total, carries
    return reduce(np.bitwise_or, addends)
