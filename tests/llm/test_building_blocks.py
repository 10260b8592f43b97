"""Tests for the batch slicing, tiling and tokenization shared by several operators."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebreaker.llm.batches import slice_by_weight
from ratebreaker.llm.corpus import load_corpus_encoder
from ratebreaker.llm.tiles import partition_into_tiles, read_tiles
from ratebreaker.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids, generate_prose


def test_slices_cover_all_rows_and_stay_near_target_weight():
    weights = np.array([0, 3, 3, 50, 1, 0, 9, 9])
    chunks = [weights[row_slice].tolist() for row_slice in slice_by_weight(weights, 10)]
    assert chunks == [[0, 3, 3, 50], [1, 0, 9], [9]]
    assert slice_by_weight(weights[:0], 10) == []


def test_tiles_are_bounded_and_cover_each_non_clique_bucket_pair_once(spark):
    rows = [(n, 0, 7 if n < 150 else n % 5, 1 if n < 100 else None) for n in range(170)]
    df = spark.createDataFrame(rows, "id LONG, table INT, bucket LONG, clique INT")
    pair_counts, max_tile_rows = Counter(), 0
    for tiles in read_tiles(
        iter(partition_into_tiles(df, block_rows=10).toArrow().to_batches(7))
    ):
        ids, max_tile_rows = tiles.rows["id"].to_pylist(), max(
            max_tile_rows, *np.diff(tiles.bounds)
        )
        for left_id, begin, end in zip(ids, tiles.begin, tiles.end):
            pair_counts.update(
                tuple(sorted((left_id, right_id))) for right_id in ids[begin:end]
            )
    expected_pairs = {
        (a[0], b[0]) for a, b in combinations(rows, 2) if a[2] == b[2] and b[3] is None
    }
    assert set(pair_counts.values()) == {1}
    assert {pair for pair in pair_counts if pair[1] >= 100} == expected_pairs
    assert len(pair_counts) - len(expected_pairs) < 100 * 99 / 2 / 5
    assert max_tile_rows < 40


@pytest.fixture(scope="module")
def encoder(spark):
    return load_corpus_encoder(spark, end_id=2)


FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 '.,1é😀",
    " ",
    " ",
    "s",
    "ll",
    "word",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map("".join)
)
def test_encoding_with_word_cache_matches_reference_tokenizer(encoder, text):
    assert encoder.encode(pa.array([text])) == [reference_token_ids(text, 2)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_edge_case_and_long_texts_with_each_vocabulary(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(20_000, "long"), "x" * 50_000]
    encoded = Encoder.from_file(spark, resolve_tokenizer_path(name), 0).encode(
        pa.array(texts)
    )
    assert encoded == [reference_token_ids(text, 0, name) for text in texts]


def test_unset_tokenizer_dir_raises_error_naming_the_variable(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
