from __future__ import annotations

import math

import numpy as np
import pytest

from ratebreaker.llm.embedding_dedup import HyperplaneLSH, embedding_components
from ratebreaker.llm.queries import embedding_near_dedup
from tests.builders import collect_sorted_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns


def collect_components(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    return collect_sorted_rows(
        embedding_components(with_clashing_columns(df), **options)
    )


def brute_force_components(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    labels = np.arange(len(normalized))
    while (
        labels
        != (new_labels := np.where(adjacency, labels, len(normalized)).min(axis=1))
    ).any():
        labels = new_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(normalized))
    ]


def test_degrees_and_components_match_brute_force_with_large_duplicate_clusters(spark):
    normal = np.random.default_rng(0).standard_normal
    angles = np.arange(12) * 0.25
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    centroid = normal(16)
    groups = [
        normal((200, 16)),
        np.tile(normal(16), (150, 1)),
        centroid + 0.02 * normal((250, 16)),
        centroid + 0.35 * normal((100, 16)),
        chain,
    ]
    vectors = np.random.default_rng(1).permutation(np.concatenate(groups))
    actual = collect_components(
        spark, list(enumerate(vectors.tolist())), recall=1 - 1e-7, bucket_rows=16
    )
    assert actual == brute_force_components(vectors)


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [8.999999, -3.0, -3.0, -1.0]),
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        *[(40, [1.0, 0.0, 0.0])] * 2,
    ]
    assert collect_components(spark, rows, recall=1 - 1e-7) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        *[(40, 1, 40, True)] * 2,
    ]


def test_distinct_vectors_with_same_id_are_matched_independently(spark):
    rows = [(1, [1.0, 0.0]), (5, [1.0, 0.1]), (5, [0.1, 1.0]), (9, [0.0, 1.0])]
    expected = [(1, 1, 1, True), (5, 1, 1, False), (5, 1, 5, True), (9, 1, 5, False)]
    assert collect_components(spark, rows, recall=1 - 1e-7) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_components(spark, []) == []


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**9])
def test_lsh_meets_target_recall_at_threshold_across_dataset_sizes(vectors):
    lsh = HyperplaneLSH.sized_for(
        vectors, threshold=0.9, recall=0.99, bucket_rows=256, seed=0
    )
    bases = np.linalg.qr(np.random.default_rng(2).standard_normal((2000, 64, 2)))[0]
    left = bases[..., 0]
    right = bases @ [0.9, math.sqrt(1 - 0.9**2)]
    assert (lsh.buckets(left) == lsh.buckets(right)).any(axis=1).mean() > 0.975
    assert vectors / 2**lsh.bits <= 256


def test_query_matches_brute_force(spark, tiny_dir):
    rows = sorted(
        read_stored_rows(tiny_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert collect_sorted_rows(
        embedding_near_dedup(spark, tiny_dir)
    ) == brute_force_components(vectors)
