"""Document scoring with language models trained on the corpus itself.

The main model mixes byte contexts (`context_mixing`), and a smoothed word unigram model provides a
baseline. Both are trained on every text, so the contexts and the vocabulary grow with the corpus.
Only the most frequent entries of each are broadcast, which also keeps hot keys from skewing the
join that looks up the rest. If all contexts fit in the broadcast, texts are scored without a
shuffle. Otherwise, they are shuffled once to join them with the odds of their rare contexts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.llm.batches import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    slice_by_weight,
    utf8_values,
)
from ratebreaker.llm.context_mixing import (
    ContextCounter,
    ContextOdds,
    MissingSlotFinder,
    code_lengths,
    log_odds,
)
from ratebreaker.llm.text import (
    lower_ascii,
    split_lowercase_words,
    text_or_empty,
    split_words,
)
from ratebreaker.storage.scratch import materialize

# End-of-text token. It never occurs inside a word.
_END = "\n"
# A task flushes its partial counts when it holds this many.
_COUNTS_AT_ONCE = 2**20
_TEXT_BYTES_AT_ONCE = 4 << 20
# Byte budget for one context-mixing batch, including texts and the odds of their rare contexts.
_MIXED_BYTES_AT_ONCE = 40 << 20
_BYTES_OF_A_RARE_SLOT = 200


@dataclass(frozen=True)
class LanguageModel:
    """The output of `train_language_model`. `rare_contexts` is None if all are broadcast."""

    frequent_contexts: Broadcast[ContextOdds]
    rare_contexts: DataFrame | None
    frequent_words: Broadcast[pa.Table]
    rare_words: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, broadcast_bytes: int = 16 << 20
) -> LanguageModel:
    """Count the contexts and tokens (ASCII-lowercased words plus an end token) of every `text`.

    The most frequent words are broadcast up to `broadcast_bytes`, and contexts up to twice that;
    the limit does not affect scores. Null texts are treated as empty, and duplicate rows are
    counted each time. Empty input yields a model with a uniform distribution over bytes.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(text_or_empty().alias("text"))
    raw_tokens = texts.select(
        F.explode(F.array_append(split_words(F.col("text")), _END)).alias("word")
    )
    vocabulary = (
        raw_tokens.groupBy("word")
        .count()
        .groupBy(lower_ascii(F.col("word")).cast("binary").alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = materialize(vocabulary, "vocabulary")
    is_frequent_word, _, n_tokens, vocabulary_size = _select_broadcast_rows(
        vocabulary, "word", broadcast_bytes
    )

    slots = materialize(_context_odds(texts), "contexts")
    is_frequent_slot, all_fit, _, _ = _select_broadcast_rows(
        slots, "odds", 2 * broadcast_bytes
    )
    return LanguageModel(
        sc.broadcast(
            _build_odds_table(slots.filter(is_frequent_slot).drop("count").toArrow())
        ),
        None if all_fit else slots.filter(~is_frequent_slot).drop("count"),
        sc.broadcast(vocabulary.filter(is_frequent_word).toArrow()),
        vocabulary.filter(~is_frequent_word),
        n_tokens,
        vocabulary_size,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document (`doc_id`, `text`) as a whole.

    Each output row has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score`
    (unigram log10 probability with add-0.5 smoothing), `score` (context-mixing log10 probability of
    the words joined by single spaces, plus the end token) and its equivalent `bits_per_byte`.

    A null or blank text is scored as just the end token. Duplicate rows and rows with a null id are
    scored normally, and identical texts get identical scores. Other columns are ignored.
    """
    partial_scores = map_batches(
        _with_rare_contexts(docs.select(F.col("doc_id").cast("bigint"), "text"), model),
        _score_batches,
        """doc_id LONG, n_bytes LONG, bits DOUBLE, n_tokens LONG, n_frequent LONG,
        frequent_logs DOUBLE, other_words ARRAY<BINARY>""",
        frequent_contexts=model.frequent_contexts,
        frequent_words=model.frequent_words,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    # Cast to decimal so that the sum does not depend on aggregation order.
    gain = F.log10(2 * F.col("count") + 1).cast("DECIMAL(18, 15)")
    rare_word_stats = (
        partial_scores.select("row", F.explode("other_words").alias("word"))
        .join(model.rare_words, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"), F.sum(gain).cast("double").alias("rare_logs")
        )
    )
    oov_log_prob = -math.log10(2 * model.tokens + model.distinct_tokens + 1)
    base_score = (
        F.col("n_tokens") * oov_log_prob
        + F.col("frequent_logs")
        + F.zeroifnull("rare_logs")
    )
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _select_broadcast_rows(
    counts: DataFrame, value: str, max_bytes: int
) -> tuple[Column, bool, int, int]:
    """Build a predicate for the most frequent rows that fit in `max_bytes`.

    Returns the predicate, whether all rows fit, the sum of `count` and the total number of rows.
    """
    magnitude = F.length(F.bin("count"))
    buckets = counts.groupBy(magnitude.alias("magnitude")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("rows"),
        F.sum(F.length(value) + 12).alias("size"),
    )
    buckets = sorted(buckets.collect(), reverse=True)
    cumulative_sizes = np.cumsum([bucket.size for bucket in buckets])
    over_budget = [
        bucket.magnitude
        for bucket, size in zip(buckets, cumulative_sizes)
        if size > max_bytes
    ]
    total_count = sum(bucket.total for bucket in buckets)
    n_rows = sum(bucket.rows for bucket in buckets)
    return magnitude > max(over_budget, default=0), not over_budget, total_count, n_rows


def _context_odds(texts: DataFrame) -> DataFrame:
    """Compute the `count` and `odds` of each context `slot` used by the texts."""
    partial_counts = map_batches(texts, _count, "slot LONG, value LONG, count LONG")
    count_exprs = [
        F.sum(F.when(F.col("value") == n, F.col("count")).otherwise(0))
        for n in range(16)
    ]
    slot_counts = partial_counts.groupBy("slot").agg(
        F.array(*count_exprs).alias("counts")
    )
    return map_batches(
        slot_counts, _counts_to_odds, "slot LONG, count LONG, odds BINARY"
    )


def _with_rare_contexts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `rare` column of each text's non-broadcast slots and odds, if the model has any."""
    if model.rare_contexts is None:
        return texts
    texts_with_slots = map_batches(
        texts,
        _find_missing_slots,
        "doc_id LONG, text BINARY, slots ARRAY<LONG>",
        frequent_contexts=model.frequent_contexts,
    )
    texts_with_slots = materialize(
        texts_with_slots.withColumn("row", F.monotonically_increasing_id()), "asking"
    )
    rare_odds = (
        texts_with_slots.select("row", F.explode("slots").alias("slot"))
        .join(model.rare_contexts, "slot")
        .groupBy("row")
        .agg(F.collect_list(F.struct("slot", "odds")).alias("rare"))
    )
    return texts_with_slots.join(rare_odds, "row", "left").select(
        "doc_id", "text", "rare"
    )


def _encode_texts(batch: pa.RecordBatch) -> list[bytes]:
    return [
        b" ".join(split_lowercase_words(text)) + _END.encode()
        for text in utf8_values(batch["text"])
    ]


def _count(batches: Batches) -> Batches:
    def emit_counts() -> Batches:
        for counts in filter(len, counter.by_cell()):
            cells = counts.index.to_numpy()
            yield pa.record_batch(
                {"slot": cells >> 4, "value": cells & 15, "count": counts.values}
            )

    counter = ContextCounter()
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_AT_ONCE // 2):
        counter.add(_encode_texts(batch))
        if len(counter) >= _COUNTS_AT_ONCE:
            yield from emit_counts()
            counter = ContextCounter()
    yield from emit_counts()


def _counts_to_odds(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        counts = batch["counts"].flatten().to_numpy().reshape(-1, 16)
        odds = [
            slot_odds.tobytes()
            for slot_odds in log_odds(counts).reshape(len(counts), -1)
        ]
        yield pa.record_batch(
            {"slot": batch["slot"], "count": counts.sum(axis=1), "odds": odds}
        )


def _build_odds_table(table: pa.Table) -> ContextOdds:
    """Build a lookup table from `slot` and `odds` rows, deduplicated by slot."""
    slots, first_indices = np.unique(table["slot"].to_numpy(), return_index=True)
    odds = table["odds"].take(first_indices).cast(pa.binary(64)).combine_chunks()
    return ContextOdds(
        slots, np.frombuffer(odds.buffers()[1] or b"", np.int8, 64 * len(slots))
    )


def _find_missing_slots(
    batches: Batches, frequent_contexts: Broadcast[ContextOdds]
) -> Batches:
    finder = MissingSlotFinder(frequent_contexts.value)
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_AT_ONCE // 4):
        slots = pa.array(finder.of_texts(_encode_texts(batch)), pa.list_(pa.int64()))
        text = batch["text"].cast(pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": text, "slots": slots})


def _score_batches(
    batches: Batches,
    frequent_contexts: Broadcast[ContextOdds],
    frequent_words: Broadcast[pa.Table],
) -> Batches:
    for batch in _rebatch_for_mixing(batches):
        odds_tables = [frequent_contexts.value]
        if "rare" in batch.schema.names:
            odds_tables.append(
                _build_odds_table(pa.Table.from_struct_array(batch["rare"].flatten()))
            )
        chunks = list(split_batches_by_bytes([batch], "text", _TEXT_BYTES_AT_ONCE))
        encoded = list(map(_encode_texts, chunks))
        bits = code_lengths([text for texts in encoded for text in texts], *odds_tables)
        for chunk, texts, chunk_bits in zip(
            chunks, encoded, np.split(bits, np.cumsum([*map(len, chunks)]))
        ):
            byte_stats = {"n_bytes": list(map(len, texts)), "bits": chunk_bits}
            token_stats = _look_up(texts, frequent_words.value)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **byte_stats, **token_stats}
            )


def _rebatch_for_mixing(batches: Batches) -> Batches:
    """Split batches so that each fits in `_MIXED_BYTES_AT_ONCE`, excluding its last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        if "rare" in batch.schema.names:
            slot_counts = (
                pc.list_value_length(batch["rare"])
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
            )
            row_sizes += _BYTES_OF_A_RARE_SLOT * slot_counts
        for chunk in slice_by_weight(row_sizes, _MIXED_BYTES_AT_ONCE):
            yield batch[chunk]


def _look_up(
    encoded_texts: list[bytes], vocabulary: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's token count, frequent-token count and total gain, and unmatched tokens."""
    delimited_texts = [
        (text[:-1] + b" " + text[-1:]).lstrip(b" ") for text in encoded_texts
    ]
    tokens_by_text = pc.split_pattern(pa.array(delimited_texts, pa.binary()), " ")
    offsets = tokens_by_text.offsets.to_numpy().astype(np.int64)
    tokens = tokens_by_text.flatten()
    gains = _token_log_gains(tokens, vocabulary)
    unmatched_indices = np.flatnonzero(gains == 0)
    unmatched_offsets = unmatched_indices.searchsorted(offsets)
    return {
        "n_tokens": np.diff(offsets),
        "n_frequent": np.diff(offsets - unmatched_offsets),
        "frequent_logs": np.add.reduceat(gains, offsets[:-1]),
        "other_words": pa.ListArray.from_arrays(
            unmatched_offsets, tokens.take(unmatched_indices)
        ),
    }


def _token_log_gains(tokens: pa.Array, vocabulary: pa.Table) -> np.ndarray:
    """Return each token's log10 probability ratio relative to an out-of-vocabulary token."""
    encoded = tokens.dictionary_encode()
    indices = pc.index_in(vocabulary["word"], value_set=encoded.dictionary)
    counts = np.zeros(len(encoded.dictionary), np.int64)
    counts[indices.drop_null().to_numpy()] = (
        vocabulary["count"].filter(indices.is_valid()).to_numpy()
    )
    return np.log10(2 * counts + 1).take(encoded.indices.to_numpy())
