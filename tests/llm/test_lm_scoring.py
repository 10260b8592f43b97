from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from ratebreaker.llm import context_mixing
from ratebreaker.llm import lm_scoring as scoring
from ratebreaker.llm.context_mixing import (
    ContextOdds,
    code_lengths,
    count_contexts,
    log_odds,
)
from ratebreaker.llm.lm_scoring import score_documents, train_language_model
from ratebreaker.llm.queries import lm_scoring
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    generate_prose,
    read_stored_rows,
)

TRAINING = [*(generate_prose(200, n) for n in range(40)), *EDGE_CASE_TEXTS]


def coded(text):
    return " ".join(split_lowercase_words(text)).encode() + b"\n"


def reference_unigram_scores(training_texts, texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score, rel=1e-10
        )


def build_context_odds(texts):
    counts = count_contexts(texts)
    cells = counts.index.to_numpy()
    slots, row_indices = np.unique(cells >> 4, return_inverse=True)
    table = np.zeros((len(slots), 16), np.int64)
    table[row_indices, cells & 15] = counts
    return ContextOdds(slots, log_odds(table))


@pytest.fixture(scope="module")
def odds():
    return build_context_odds(list(map(coded, TRAINING)))


@pytest.mark.parametrize(
    "start", [b"", b"ka ti", generate_prose(100, "start").encode()]
)
def test_next_byte_probabilities_sum_to_one(odds, start):
    prefix_bits, *extended_bits = code_lengths(
        [start, *(start + bytes([byte]) for byte in range(256))], odds
    )
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=1e-3)


def test_unseen_prose_compresses_better_than_shuffled_bytes(odds):
    text = coded(generate_prose(500, "unseen"))
    shuffled = bytes(random.Random(0).sample(text, len(text)))
    prose_bits_per_byte, shuffled_bits_per_byte = code_lengths(
        [text, shuffled], odds
    ) / len(text)
    assert prose_bits_per_byte < 2 and shuffled_bits_per_byte > 2 * prose_bits_per_byte


def test_mixer_downweights_inaccurate_predictors(odds):
    phrase = b"kaak tuut niin "
    bits_1, bits_2, bits_100, bits_101 = code_lengths(
        [phrase * n for n in (1, 2, 100, 101)], odds
    )
    assert bits_101 - bits_100 < 0.9 * (bits_2 - bits_1)


def test_mixer_retains_learned_weights_over_long_text(odds):
    phrase = b"kaak tuut niiin "
    bits_per_repeat = np.diff(code_lengths([phrase * n for n in range(200, 600)], odds))
    assert bits_per_repeat.max() < 1.02 * bits_per_repeat[0]


def test_repeated_context_lookups_are_cached(odds):
    def count_cell_lookups(repeats):
        spy = Mock(wraps=odds)
        code_lengths([coded(generate_prose(100, "unseen")) * repeats] * 300, spy)
        return sum(call.args[0].size for call in spy.of_cells.call_args_list)

    assert count_cell_lookups(20) < 1.2 * count_cell_lookups(1)


def test_scores_are_independent_of_batching_and_cache_size(odds, monkeypatch):
    texts = [b"", *(coded(generate_prose(7 * n, f"unseen {n}")) for n in range(1, 20))]
    unbatched_bits = [code_lengths([text], odds)[0] for text in texts]
    for name, size in {
        "_MEMO_BITS": 3,
        "_LANES_AT_ONCE": 6,
        "_RUNS_AT_ONCE": 100,
    }.items():
        monkeypatch.setattr(context_mixing, name, size)
    assert code_lengths(texts, odds).tolist() == unbatched_bits


def test_non_adjacent_long_texts_are_scored_in_one_call(odds, monkeypatch):
    mock_code_lengths = Mock(
        side_effect=lambda texts, _: np.array([len(text) for text in texts], float)
    )
    monkeypatch.setattr(scoring, "code_lengths", mock_code_lengths)
    sizes = [5 << 20, 10, 6 << 20]
    batch = pa.record_batch(
        {"doc_id": [0, 1, 2], "text": ["a" * size for size in sizes]}
    )
    vocabulary = pa.table({"word": [b"\n"], "count": [1]})
    scores = scoring._score_batches([batch], Mock(value=odds), Mock(value=vocabulary))
    assert pa.Table.from_batches(scores)["bits"].to_pylist() == [
        size + 1 for size in sizes
    ]
    assert mock_code_lengths.call_count == 1


def test_partial_counts_sum_to_total_counts(monkeypatch):
    monkeypatch.setattr(scoring, "_COUNTS_AT_ONCE", 1000)
    actual = Counter()
    for batch in scoring._count(pa.table({"text": TRAINING}).to_batches(1)):
        for row in batch.to_pylist():
            actual[16 * row["slot"] + row["value"]] += row["count"]
    assert actual == count_contexts(list(map(coded, TRAINING))).to_dict()


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_distributed_scores_match_single_process_scores(spark, odds, broadcast_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING[0],
        generate_prose(20_000, "long"),
        generate_prose(50, "other", "cc"),
    ]
    rows = [(None, "one"), *enumerate(texts), (len(texts) - 1, texts[-1])]
    model = train_language_model(
        make_documents_df(spark, enumerate(TRAINING)), broadcast_bytes
    )
    scores_df = score_documents(make_documents_df(spark, rows), model)
    actual = collect_sorted_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert [row[1:4] for row in actual] == list(
        reference_unigram_scores(TRAINING, [text for _, text in rows])
    )
    bits = code_lengths([coded(text) for _, text in rows], odds)
    assert [row[4] for row in actual] == pytest.approx(-bits * math.log10(2), rel=1e-5)


def test_unrelated_context_counts_do_not_affect_score(spark):
    # The synthetic noise has over a million contexts, none of which occur in the scored text.
    noise = "".join(
        random.Random(0).choices("bcdefghjlmopqrsvwxyz0123456789", k=600_000)
    )
    docs_df = make_documents_df(spark, [(0, generate_prose(300, "unseen"))])
    scores = []
    for unrelated_text in (noise[:1], noise):
        model = train_language_model(
            make_documents_df(spark, enumerate([*TRAINING[:40], unrelated_text]))
        )
        scores.append(score_documents(docs_df, model).first().score)
    assert scores[1] == pytest.approx(scores[0], rel=1e-6)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = train_language_model(make_documents_df(spark, []))
    scores_df = score_documents(make_documents_df(spark, [(1, "Any text")]), model)
    assert collect_sorted_rows(
        scores_df, "n_known", "base_score", "round(bits_per_byte, 4)"
    ) == [(0, 0, 8)]
    assert score_documents(make_documents_df(spark, []), model).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, tiny_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_stored_rows(tiny_dir, "documents")
        )
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    actual = sorted(lm_scoring(spark, tiny_dir).collect())
    assert {row.doc_id: row.held_out for row in actual} == held_out
    assert actual[0].train_tokens == sum(
        len(split_lowercase_words(text)) + 1 for text in training_texts
    )
    unigram_scores = [(row.n_tokens, row.n_known, row.base_score) for row in actual]
    assert unigram_scores == list(
        reference_unigram_scores(training_texts, texts.values())
    )
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 3
