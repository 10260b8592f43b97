from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratebreaker.llm.corpus import MIXING_CONFIG
from ratebreaker.llm.mixing import MixingConfig, mix, build_mixing_plan
from ratebreaker.llm.queries import SOURCE_SIZES_SQL, source_mixing
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_documents_df,
    split_words,
)
from tests.shuffles import collect_shuffle_metrics


def reference_allocation(sizes, weights, volume, epochs):
    """Allocate by weight, redistributing the excess from capped sources until convergence."""
    targets, remaining = {}, volume * sum(sizes.values())
    while unallocated := [name for name in sizes if name not in targets]:
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, unallocated))
            for name in unallocated
        }
        capped = {
            name: epochs * sizes[name]
            for name in unallocated
            if shares[name] > epochs * sizes[name]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "～", "😀", "", None], [9, 1, 5, 2, 3, 1, 4], k=600
    )
    regular_rows = [
        (n, "w " * rng.randint(1, 60), None, source) for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (1000 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_row = (None, "w " * 500, None, "hot")
    null_text_row = (2000, None, None, "silent")
    return [
        *regular_rows,
        *edge_case_rows,
        *regular_rows[:20],
        null_id_row,
        null_text_row,
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return build_mixing_plan(make_documents_df(spark, rows), MIXING_CONFIG).collect()


def test_targets_are_allocated_by_weight_and_capped(rows, plan):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted_sources)}
    assert len(plan) == len(rows)
    assert {row.source: row.source_size for row in plan} == sizes
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(
        reference_allocation(sizes, weights, volume=1.5, epochs=2)
    )


def test_copy_counts_round_sampling_rate_and_approximate_target(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        rate = source_rows[0].target / max(1, source_rows[0].source_size)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, plan):
    docs_df = make_documents_df(spark, rows[::-1], partitions=5)
    mixed_df = mix(docs_df, MIXING_CONFIG)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_heavily_duplicated_row_does_not_skew_shuffle_or_output(spark):
    docs_df = spark.range(0, 9000, 1, 12).selectExpr(
        "if(id % 10 = 0, id, 1) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    mixed_df = mix(docs_df, MIXING_CONFIG).select(
        "doc_id", F.spark_partition_id().alias("task")
    )
    shuffle_sizes = [
        sizes
        for row_count, sizes in collect_shuffle_metrics(mixed_df)
        if row_count == 9000
    ]
    assert shuffle_sizes and all(
        max(sizes) < 0.7 * sum(sizes) for sizes in shuffle_sizes
    )
    result = mixed_df.collect()
    rows_per_task = Counter(row.task for row in result if row.doc_id == 1)
    assert (len(result), rows_per_task.total()) == (13_500, 12_150)
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs_df = make_documents_df(
        spark, [(n, "w w", None, source) for n, source in enumerate(["a", "b", None])]
    )
    plan_df = build_mixing_plan(
        docs_df, MixingConfig({"a": 1, None: 3}, volume=10, max_epochs=3)
    )
    expected = [(None, 6, 3), ("a", 6, 3), ("b", 0, 0)]
    assert collect_sorted_rows(plan_df, "source", "target", "copies") == expected


def test_empty_input_returns_no_rows(spark):
    assert mix(make_documents_df(spark, []), MIXING_CONFIG).isEmpty()


def test_query_source_sizes_match_reference_sql(spark, tiny_dir):
    assert_columns_match_sql(source_mixing(spark, tiny_dir), SOURCE_SIZES_SQL, tiny_dir)
