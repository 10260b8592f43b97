"""Online logistic context mixing (Mahoney, 2005), vectorized across texts.

Each byte is coded as eight binary decisions. Several *predictors* each map a context of the byte
to a *slot*, whose training counts give the odds of the next bit. A *mixer* takes a weighted sum of
their log-odds, with a gate selecting the weights by bit position and the text's recent log loss.
An adaptive *refiner* then calibrates the result, correcting for over- or underconfidence at that
magnitude of log-odds. Both are updated by gradient descent after every eight bytes. Their state is
reset for each text and trained over its full length, so a score depends only on the counts and
the text itself. A *run* is a byte 6-gram: the byte being coded and the five before it.

Log-odds are signed in favour of the observed bit. Every step is symmetric in their sign, so this
does not leak the target, and the probabilities of all 256 possible next bytes sum to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd

from ratebreaker.llm.batches import concat_ranges, slice_by_weight

# The contexts: the last two bytes, the last four, and the last five of the current word.
_ORDER_MASKS = np.array([[2**16 - 1], [2**32 - 1], [2**40 - 1]], np.uint64)
_START_WEIGHTS = np.array([0.15, 0.35, 0.5], np.float32)
_PREDICTORS = len(_ORDER_MASKS)
# The gate buckets the log loss of the last eight bytes, in nats, by these bounds.
_GATE_BOUNDS = np.array([8, 16, 32], np.float32)
_GATES = len(_GATE_BOUNDS) + 1
_MIXER_RATE = np.float32(0.004)
_REFINER_RATE = np.float32(0.001)
_MIXED_RANGE, _CORE_RANGE, _SLOPE_RANGE = map(
    tuple, np.float32([[-16, 16], [-1, 1], [0.25, 2]])
)

# A slot counts the 16 values of a nibble. The low nibble has a separate slot per high nibble.
# A slot key packs the full context, the predictor, and either 0 or the high nibble plus one, so
# contexts never collide. A *cell* key is the slot key followed by one of the 16 nibble values.
_PREDICTOR_TAGS = np.arange(_PREDICTORS, dtype=np.uint64)[:, None] << 9
_BYTES = np.arange(256, dtype=np.uint64)
_CELL_PAIRS = np.stack([_BYTES >> 4, _BYTES + 16], axis=1)
# Contexts are at most five bytes long, so a six-byte run fully determines its cells.
_RUN_MASK = 2**48 - 1
_PRIOR_COUNT = 0.4
_ODDS_UNIT = np.float32(0.1)
_WEIGHT_RATE = _MIXER_RATE * _ODDS_UNIT**2
_BEND_RATE = 10 * _REFINER_RATE

# These sizes keep the working arrays in the CPU cache. They do not affect results.
_RUNS_AT_ONCE = 2**16
_LANES_AT_ONCE = 512
_MEMO_BITS = 20
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_STEPS = np.arange(8)[:, None]
_LEAD_IN = b"\n" * 7 + b" "
_EACH_BYTE = 0x0101010101010101


class ContextOdds:
    """Lookup table of `log_odds`, indexed by unique slot key."""

    def __init__(self, slots: np.ndarray, odds: np.ndarray) -> None:
        self._slots = pd.Index(slots)
        self._odds = np.append(odds.view(np.uint32), np.zeros(16, np.uint32))

    def lacks(self, slots: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the slots missing from this table."""
        return self._rows(slots) < 0

    def of_cells(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's four log-odds packed into a uint32, or zero if its slot is missing."""
        return self._odds.take(self._rows(cells >> 4) * 16 + (cells & 15))

    def _rows(self, slots: np.ndarray) -> np.ndarray:
        return self._slots.get_indexer(slots.ravel()).reshape(slots.shape)


class ContextCounter:
    """Aggregates counts by run, since texts have far fewer distinct runs than bytes."""

    def __init__(self) -> None:
        self._runs = np.empty(0, np.uint64)
        self._repeats = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self._runs)

    def add(self, texts: Sequence[bytes]) -> None:
        """Update the counts with every byte of `texts`."""
        runs, counts = np.unique(_runs(texts), return_counts=True)
        runs = np.append(self._runs, runs)
        counts = np.append(self._repeats, counts)
        # Both parts are already sorted, so a stable sort only has to merge them.
        order = runs.argsort(kind="stable")
        runs = runs[order]
        group_starts = np.flatnonzero(np.diff(runs.view(np.int64), prepend=-1))
        self._runs, self._repeats = runs[group_starts], np.add.reduceat(
            counts[order], group_starts
        )

    def by_cell(self) -> Iterator[pd.Series]:
        """Yield the counts per cell, in chunks with disjoint cell keys."""
        for predictor_cells in _compute_cells(self._runs):
            for nibble_cells in predictor_cells.T:
                codes, cells = _factorize(nibble_cells)
                yield pd.Series(
                    np.bincount(codes, self._repeats).astype(np.int64), cells
                )


class MissingSlotFinder:
    """Finds slots that are needed to score texts but are missing from an odds table."""

    def __init__(self, odds: ContextOdds) -> None:
        self._gaps = _RunCache(partial(_flag_missing_slots, odds), 1)

    def of_texts(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the distinct missing slots for each text."""
        runs = _runs(texts)
        chunks = np.split(runs, range(_RUNS_AT_ONCE, len(runs), _RUNS_AT_ONCE))
        flags = np.concatenate([self._gaps.of_runs(chunk) for chunk in chunks])
        positions = np.flatnonzero(flags != 0)
        slots = _slots(runs[positions])
        is_missing = flags[positions].view(bool)[:, : 2 * _PREDICTORS]
        bounds = positions.searchsorted(np.cumsum([0, *map(len, texts)]))
        return [np.unique(slots[a:b][is_missing[a:b]]) for a, b in pairwise(bounds)]


def count_contexts(texts: Sequence[bytes]) -> pd.Series:
    """Count the occurrences of each cell in `texts`."""
    counter = ContextCounter()
    counter.add(texts)
    return pd.concat(counter.by_cell())


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Return int8-quantized log-odds of each cell's four bits, given all 16 counts per slot."""
    counts, columns = counts.reshape(-1, 16), []
    for width in (8, 4, 2, 1):
        log_counts = np.log(
            counts.reshape(len(counts), -1, 2, width).sum(axis=3) + _PRIOR_COUNT
        )
        columns.append((log_counts - log_counts[:, :, ::-1]).repeat(width))
    return (
        np.rint(np.stack(columns, axis=1) / _ODDS_UNIT).clip(-127, 127).astype(np.int8)
    )


def code_lengths(texts: Sequence[bytes], *odds: ContextOdds) -> np.ndarray:
    """Return each text's code length in bits, given odds tables with disjoint slots.

    A batch takes as many steps as its longest text, and each step has a fixed overhead. Texts are
    therefore batched by length, and one call with many texts is cheaper than several small calls.
    """
    histories, starts, lengths = _build_byte_histories(texts)
    longest_first = np.argsort(-lengths, kind="stable")
    cache = _RunCache(partial(_lookup_run_odds, odds), _PREDICTORS)
    nats = np.zeros(len(texts))
    for batch_idx in np.split(
        longest_first, range(_LANES_AT_ONCE, len(texts), _LANES_AT_ONCE)
    ):
        mixer = _Mixer(lengths[batch_idx])
        for inputs in _iter_mixer_inputs(
            histories, starts[batch_idx], lengths[batch_idx], cache
        ):
            mixer.code(inputs)
        nats[batch_idx] = mixer.nats
    return nats / np.log(2)


def _iter_mixer_inputs(
    histories: np.ndarray, starts: np.ndarray, lengths: np.ndarray, cache: _RunCache
) -> Iterator[np.ndarray]:
    """Yield log-odds for spans of steps with the same active lanes. `lengths` must be descending."""
    offsets = np.arange(0, lengths.max(initial=0), 8)
    lanes_per_step = np.searchsorted(-lengths, -offsets)
    shifts = 8 * _STEPS.astype(np.uint64)
    for chunk in slice_by_weight(8 * lanes_per_step, _RUNS_AT_ONCE):
        lane_counts = lanes_per_step[chunk]
        positions = starts[concat_ranges(0, lane_counts)] + offsets[chunk].repeat(
            lane_counts
        )
        prev_bytes, next_bytes = (
            histories[positions + n].astype(np.uint64) for n in (0, 8)
        )
        # Build a run for each of the next eight bytes, with its history in the higher bits.
        runs = ((prev_bytes << shifts << 8) | (next_bytes >> (56 - shifts))) & _RUN_MASK
        odds = cache.of_runs(runs.ravel()).reshape(8, -1, _PREDICTORS)
        odds = odds.swapaxes(1, 2).copy().view(np.int8)
        for width, num_steps in zip(
            *map(reversed, np.unique(8 * lane_counts, return_counts=True))
        ):
            span_odds = odds[..., : num_steps * width]
            odds = odds[..., num_steps * width :]
            yield span_odds.reshape(8, _PREDICTORS, num_steps, width).transpose(
                2, 0, 1, 3
            )


class _RunCache:
    """Fixed-size, direct-mapped cache of the `width` values that `lookup_fn` returns per run.

    Entries store the full run as their key, so a hash collision only causes a cache miss.
    """

    def __init__(
        self, lookup_fn: Callable[[np.ndarray], np.ndarray], width: int
    ) -> None:
        self._look_up = lookup_fn
        self._entries = np.full((2**_MEMO_BITS, 1 + width), _RUN_MASK + 1, np.uint64)

    def of_runs(self, runs: np.ndarray) -> np.ndarray:
        entries = self._entries.take(self._places(runs), axis=0)
        miss_idx = np.flatnonzero(entries[:, 0] != runs)
        codes, new_runs = _factorize(runs[miss_idx])
        new_entries = np.empty((len(new_runs), entries.shape[1]), np.uint64)
        new_entries[:, 0], new_entries[:, 1:] = new_runs, self._look_up(new_runs)
        entry_dtype = f"V{self._entries[0].nbytes}"
        self._entries.view(entry_dtype).put(
            self._places(new_runs), new_entries.view(entry_dtype)
        )
        entries.view(entry_dtype).put(
            miss_idx, new_entries.view(entry_dtype).take(codes)
        )
        return entries[:, 1:]

    @staticmethod
    def _places(runs: np.ndarray) -> np.ndarray:
        return (runs * _HASH_FACTOR >> (64 - _MEMO_BITS)).view(np.int64)


class _Mixer:
    """Adaptive mixer state for a batch of texts, with one *lane* of eight bit positions per text.

    `lengths` must be in descending order. `nats` holds each text's cumulative log loss.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        num_lanes = len(lengths)
        self._left = lengths.copy()
        self.nats = np.zeros(num_lanes)
        # Pack a predictor's eight per-bit weights into one element so they are fetched together.
        weights = np.tile(_START_WEIGHTS.repeat(8 * _GATES), num_lanes)
        self._weights = (weights * _ODDS_UNIT).view("V32")
        self._sets = (
            np.arange(0, len(self._weights), _GATES)
            .reshape(num_lanes, _PREDICTORS)
            .T.copy()
        )
        self._gates = np.ones(num_lanes, np.intp)
        self._slope = np.ones(8 * num_lanes, np.float32)
        self._bend = np.zeros(8 * num_lanes, np.float32)

    def code(self, inputs: np.ndarray) -> None:
        """Accumulate the active lanes' log loss, updating the model after each eight-byte step.

        `inputs` holds log-odds with axes (step, byte, predictor, lane * 8 + bit). A text may only
        end in the last step.
        """
        num_lanes = inputs.shape[3] // 8
        base_idx = self._sets[:, :num_lanes]
        gates = self._gates[:num_lanes]
        slope = self._slope[: 8 * num_lanes]
        bend = self._bend[: 8 * num_lanes]
        total_nats = self.nats[:num_lanes]
        self._left -= 8 * len(inputs)
        for step, odds in enumerate(inputs, 1):
            logits = self._mixed(odds.astype(np.float32, order="C"), base_idx + gates)
            losses = _refined_costs(logits, slope, bend).reshape(8, num_lanes, 8)
            if step == len(inputs):
                losses[_STEPS - 8 >= self._left[:num_lanes]] = 0
            nats = np.add.reduce(np.add.reduce(losses, 0), 1)
            gates = _GATE_BOUNDS.searchsorted(nats)
            total_nats += nats
        self._gates = gates

    def _mixed(self, odds: np.ndarray, weight_idx: np.ndarray) -> np.ndarray:
        packed_weights = self._weights.take(weight_idx)
        weights = packed_weights.view(np.float32)
        logits = np.einsum("pl,spl->sl", weights, odds).clip(*_MIXED_RANGE)
        weights += np.einsum("sl,spl->pl", _WEIGHT_RATE / (1 + np.exp(logits)), odds)
        self._weights.put(weight_idx, packed_weights)
        return logits


def _refined_costs(
    logits: np.ndarray, slope: np.ndarray, bend: np.ndarray
) -> np.ndarray:
    """Return each bit's calibrated log loss in nats, updating `slope` and `bend` in place."""
    clipped_logits = logits.clip(*_CORE_RANGE)
    error = np.exp(-(slope * logits + bend * clipped_logits))
    normalizer = 1 + error
    error /= normalizer
    slope += _REFINER_RATE * np.einsum("sl,sl->l", error, logits)
    bend += _BEND_RATE * np.einsum("sl,sl->l", error, clipped_logits)
    slope.clip(*_SLOPE_RANGE, out=slope)
    return np.log(normalizer)


def _lookup_run_odds(odds: Sequence[ContextOdds], runs: np.ndarray) -> np.ndarray:
    """Return the last byte's eight log-odds packed into a uint64, for each run and predictor."""
    cells = _compute_cells(runs).ravel()
    packed_odds = np.zeros(len(cells), np.uint32)
    for table in odds:
        missing_idx = np.flatnonzero(packed_odds == 0)
        packed_odds[missing_idx] = table.of_cells(cells[missing_idx])
    return packed_odds.view(np.uint64).reshape(_PREDICTORS, -1).T


def _flag_missing_slots(odds: ContextOdds, runs: np.ndarray) -> np.ndarray:
    """Flag the slots missing from `odds`, packed into a uint64 per run with one byte per slot."""
    is_missing = np.zeros((len(runs), 8), bool)
    is_missing[:, : 2 * _PREDICTORS] = odds.lacks(_slots(runs))
    return is_missing.view(np.uint64)


def _build_byte_histories(texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """Concatenate texts and return each position's 8-byte history, plus text starts and lengths."""
    joined = _LEAD_IN.join([b"", *texts, b""])
    histories = np.ndarray(len(joined) - 7, ">u8", joined, strides=1)
    lengths = np.fromiter(map(len, texts), np.int64)
    return histories, np.cumsum(lengths + 8) - (lengths + 8), lengths


def _runs(texts: Sequence[bytes]) -> np.ndarray:
    """Return the 6-gram ending at each byte of `texts`, packed with that byte in the low bits."""
    histories, starts, _ = _build_byte_histories(texts)
    is_text = np.ones(len(histories) - 9, bool)
    is_text[(starts[1:] - 1 - _STEPS).ravel()] = False
    return (histories[1:-8] & _RUN_MASK)[is_text]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the unique keys that the codes index."""
    return pd.factorize(keys, size_hint=min(len(keys), 2**16))


def _slots(runs: np.ndarray) -> np.ndarray:
    """Return the slot keys for each run's last byte, one row per run."""
    return (
        (_compute_cells(runs) >> 4).swapaxes(0, 1).reshape(len(runs), 2 * _PREDICTORS)
    )


def _compute_cells(runs: np.ndarray) -> np.ndarray:
    """Return the cell keys for each run's last byte, with axes (predictor, run, nibble)."""
    history = runs >> 8
    # The lowest set bit of `space_flags` marks the latest space. The current word is below it.
    space_xor = history ^ _EACH_BYTE * ord(" ")
    space_flags = (space_xor - _EACH_BYTE) & ~space_xor & _EACH_BYTE * 0x80
    contexts = history & _ORDER_MASKS
    contexts[-1] &= space_flags ^ (space_flags - 1)
    cells = (
        (contexts << 11 | _PREDICTOR_TAGS).repeat(2).reshape(_PREDICTORS, len(runs), 2)
    )
    cells |= _CELL_PAIRS.take((runs & 255).view(np.int64), axis=0)
    return cells.view(np.int64)
