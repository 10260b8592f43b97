from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ratebreaker.llm.bit_slices import find_hamming_pairs
from ratebreaker.llm.duplicates import deduplicate_by_component
from ratebreaker.llm.queries import simhash_near_dedup
from ratebreaker.llm.simhash import (
    hamming_components,
    simhash_components,
    select_table_masks,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    generate_prose,
    read_stored_rows,
)


def fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(ids, fingerprints, radius=4):
    values = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while (
        labels != (next_labels := np.where(adjacency, labels, max(ids)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def make_near_duplicate_fingerprints(count):
    """Generate fingerprints by flipping up to six bits of earlier ones, so many pairs are near the radius."""
    rng, values = random.Random(0), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.array(values, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_the_radius(radius):
    values = make_near_duplicate_fingerprints(333)
    begin, end = np.sort(np.random.default_rng(0).integers(0, 334, (2, 333)), axis=0)
    actual = [
        pair
        for pairs in find_hamming_pairs(values, begin, end, radius)
        for pair in zip(*pairs)
    ]
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    assert actual == [
        (i, j) for i, j in np.argwhere(within_radius) if begin[i] <= j < end[i]
    ]


@pytest.mark.parametrize(
    "fingerprints, tables", [(10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_any_four_differing_bits_are_excluded_by_some_table_mask(fingerprints, tables):
    masks = select_table_masks(fingerprints, max_distance=4, bucket_rows=2048)
    assert len(masks) == tables
    for bits in combinations(range(0, 64, 3), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_oversized_buckets_preserve_connected_components(spark):
    values = np.concatenate(
        [make_near_duplicate_fingerprints(500), np.zeros(250, np.uint64)]
    )
    ids = np.random.default_rng(0).permutation(len(values)).tolist()
    rows = list(zip(ids, values.view(np.int64).tolist()))
    fingerprints_df = spark.createDataFrame(rows, "doc_id LONG, fingerprint LONG")
    actual = collect_sorted_rows(
        hamming_components(fingerprints_df, 4, block_rows=16), "doc_id", "component_id"
    )
    assert actual == sorted(zip(ids, reference_component_labels(ids, values)))


def test_edge_case_documents_are_fingerprinted_and_deduplicated(spark):
    long_text = generate_prose(20_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three four five",
        long_text,
        long_text.upper(),
        long_text + " more",
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    components_df = simhash_components(docs_df)

    values = list(map(fingerprint, texts))
    labels = reference_component_labels(range(len(texts)), values)
    expected = [*zip(range(len(texts)), values, labels), (3, values[3], 3)]
    rows = collect_sorted_rows(components_df, "doc_id", "fingerprint", "component_id")
    actual = [
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in rows
    ]
    assert actual == [(None, values[3], None), *sorted(expected)]
    assert (labels[:3], labels[-3:]) == ([0] * 3, [len(texts) - 3] * 3)

    deduplicated_df = deduplicate_by_component(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        *sorted(set(labels)),
    ]


def test_different_texts_with_same_id_are_deduplicated_independently(spark):
    long_text = generate_prose(20_000, "long")
    other_text = generate_prose(80, "other")
    variants = (f"{long_text} {generate_prose(30, n)}" for n in range(20))
    original_fingerprint = fingerprint(long_text)
    near_duplicate = next(
        text
        for text in variants
        if 0 < (fingerprint(text) ^ original_fingerprint).bit_count() <= 4
    )
    docs_df = make_documents_df(
        spark, [(1, long_text), (5, near_duplicate), (5, other_text), (9, other_text)]
    )
    components_df = simhash_components(docs_df)
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (1, 1),
        (5, 1),
        (5, 5),
        (9, 5),
    ]
    assert collect_sorted_rows(
        deduplicate_by_component(docs_df, components_df), "doc_id", "text"
    ) == [(1, long_text), (5, other_text)]


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_dir):
    rows = read_stored_rows(tiny_dir, "documents")
    ids = [row["doc_id"] for row in rows]
    values = [fingerprint(row["text"]) for row in rows]
    expected = zip(
        ids,
        (f"{value:016x}" for value in values),
        reference_component_labels(ids, values),
    )
    assert collect_sorted_rows(simhash_near_dedup(spark, tiny_dir)) == sorted(expected)
