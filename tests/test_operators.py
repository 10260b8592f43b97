"""Test the operators that split hot keys against simple reference implementations."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratebreaker.operators.components import find_connected_components
from ratebreaker.operators.lookup import lookup, with_group_aggregates
from ratebreaker.operators.ordered import (
    as_of,
    estimate_range_bounds,
    top_n_per_key,
    collapse_runs,
    with_blocks,
)
from ratebreaker.operators.prefix_sums import with_totals_before
from ratebreaker.operators.quantiles import median, quantile, rank_distinct_values
from ratebreaker.operators.screening import bloom_semi_join
from ratebreaker.operators.similarity import find_similar_pairs
from ratebreaker.session import session_settings
from tests.builders import collect_sorted_rows


@pytest.fixture(autouse=True)
def real_shuffles(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 24,000 rows, half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 24_000, numPartitions=16).withColumn("key", key)


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in collect_sorted_rows(df, "spark_partition_id()", "*")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_lookup_reduces_skew_and_preserves_rows(skewed, key):
    skewed = skewed.withColumn("key", F.expr(key))
    counts_df = skewed.filter("key != 1").groupBy("key").count()
    joined_df = lookup(skewed, counts_df, ["key"], size="count", how="left")
    reference_df = skewed.join(counts_df, "key", "left")
    assert collect_sorted_rows(joined_df, "id", "count") == collect_sorted_rows(
        reference_df, "id", "count"
    )
    assert largest_task_share(joined_df) < 0.35 < 0.5 < largest_task_share(reference_df)


def test_with_group_aggregates_reduces_skew(skewed):
    totals_df = with_group_aggregates(
        skewed, ["key"], F.sum, {"total": "id"}, spread="id"
    )
    expected = collect_sorted_rows(skewed, "id", "sum(id) OVER (PARTITION BY key)")
    assert collect_sorted_rows(totals_df, "id", "total") == expected
    assert largest_task_share(totals_df) < 0.35


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key_matches_row_number(skewed, count):
    ranked_rows = collect_sorted_rows(
        skewed, "id", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    top_n_df = top_n_per_key(skewed, ["key"], ["id"], count)
    assert collect_sorted_rows(top_n_df, "id", "place") == [
        row for row in ranked_rows if row[1] <= count
    ]


def test_prefix_sums_accumulate_across_blocks(skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    prefix_sums_df = with_totals_before(
        df, ["id"], {"before": F.col("id") % 7 - 2}, within=["key"]
    )
    running_total = "sum(id % 7 - 2) OVER (PARTITION BY key ORDER BY id)"
    assert collect_sorted_rows(prefix_sums_df, "id", "before") == collect_sorted_rows(
        df, "id", f"{running_total} - (id % 7 - 2)"
    )
    assert largest_task_share(prefix_sums_df) < 0.35


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_semi_join(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
    )
    [(true_positives, false_positives)] = collect_sorted_rows(
        filtered_df, "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    )
    assert true_positives == 20_000 and false_positives < 20


def test_blocks_are_balanced_and_ordered(skewed):
    blocks = collect_sorted_rows(
        with_blocks(skewed, "id", estimate_range_bounds(skewed, "id", blocks=8)),
        "id",
        "block",
    )
    assert blocks == sorted(blocks, key=lambda row: row[1])
    sizes = Counter(block for _, block in blocks)
    assert len(sizes) == 8
    assert max(sizes.values()) < 1.5 * min(sizes.values())


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_runs_are_merged_across_blocks(spark, rng, block_length):
    rows = [(rng.choice("aab"), n, rng.choice([1] * 8 + [2, None])) for n in range(400)]
    expected = []
    for key in "ab":
        key_rows = [(n, value) for row_key, n, value in rows if row_key == key]
        groups = itertools.groupby(key_rows, lambda row: row[1] or ("null", row[0]))
        runs = [[n for n, _ in run] for _, run in groups]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            if len(run) >= 2:
                expected.append((key, run[0], run[-1], next_run[0], len(run), sum(run)))

    blocks_df = table(spark, rows, "key", "n", "value").selectExpr(
        "*", f"n DIV {block_length} AS block", "n AS total"
    )
    runs_df = collapse_runs(
        blocks_df, ["key"], "n", "value", {"total": F.sum}, min_length=2
    )
    columns = ["key", "run_first", "run_last", "run_next", "run_length", "total"]
    assert collect_sorted_rows(runs_df, *columns) == expected


def test_as_of_join_finds_latest_match_across_blocks(spark, rng):
    facts = [(rng.choice("ab"), time, time) for time in rng.sample(range(50, 400), 25)]
    probes = [(key, time) for key in "abc" for time in range(420)]
    joined_df = as_of(
        table(spark, probes + probes[:9], "key", "time"),
        table(spark, facts, "key", "time", "fact"),
        ["key"],
        "time",
        "fact",
        block=F.floor(F.col("time") / 10),
    )
    assert collect_sorted_rows(joined_df) == [
        (
            key,
            time,
            max((t for k, t, _ in facts if k == key and t <= time), default=None),
        )
        for key, time in probes
    ]


def test_quantiles_are_exact(spark, rng):
    groups = {
        size: sorted(rng.randrange(40) for _ in range(size))
        for size in (1, 2, 10, 31, 100)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    probability = Fraction(7, 100)
    ranked_df = rank_distinct_values(
        table(spark, rows, "size", "value"), ["size"], "value"
    )
    assert collect_sorted_rows(
        ranked_df.groupBy("size").agg(quantile("value", probability), median("value"))
    ) == [
        (size, values[math.ceil(probability * size) - 1], statistics.median(values))
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("chunk_links", [4, 100_000])
def test_connected_components_handle_long_chains_cycles_and_stars(
    spark, rng, chunk_links
):
    chain = [f"c{n}" for n in rng.sample(range(1000), 150)]
    cycle = ["ｚ", "📟", "é", ""]
    star = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle),
        *(("s7", s) for s in star),
    ]
    edges += [("alone", "alone"), *edges[:5]]
    components_df = find_connected_components(
        table(spark, edges, "one", "other"), "one", "other", chunk_links
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(nodes))
        for nodes in (chain, cycle, star)
        for node in nodes
        if node != min(nodes)
    )


@pytest.mark.parametrize(
    ("min_common", "share"), [(3, Fraction(1, 2)), (1, Fraction(2, 3))]
)
def test_similar_pairs_match_brute_force(spark, rng, min_common, share):
    sets = []
    for size in (1, 3, 4, 6, 13, 24, 25, 40, 120, 200, 201, 260):
        population = range(size + size // 3 + 2)
        sets += [frozenset(rng.sample(population, size)) for _ in range(10)]
    sets = list(dict.fromkeys(sets))
    expected = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(enumerate(sets), 2)
        if len(a & b) >= max(min_common, share * len(a | b))
    ]
    sets_df = table(
        spark, [(n, sorted(s)) for n, s in enumerate(sets)], "set_id", "elements"
    )
    pairs_df = find_similar_pairs(sets_df, min_common, share)
    assert len(expected) > 20
    assert (
        collect_sorted_rows(
            pairs_df, "least(smaller, larger)", "greatest(smaller, larger)"
        )
        == expected
    )
