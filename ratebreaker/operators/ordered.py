"""Order-dependent operators that avoid sending all rows of a key to a single task.

A standard window function sorts all rows of a key in one task. These operators instead split
each key's rows into contiguous ranges (*blocks*), process the blocks in parallel, and merge the
results using one or two summary rows per block. The caller supplies a `block` column that is
non-decreasing in sort order, such as the date of a timestamp, or adds one using `with_blocks`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.session import get_shuffle_partitions

Aggregate = Callable[[str], Column]

# Blocks are hash-partitioned, so some tasks get several. Smaller blocks reduce the skew.
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 500


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their one-based row number in `place`.

    For small `n`, Spark applies the limit per input partition before shuffling a hot key. If `n`
    may be large, such as a threshold, rank with `prefix_sums.with_totals_before` instead.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def estimate_range_bounds(
    df: DataFrame, order: str, blocks: int | None = None, row_count: int | None = None
) -> list[float]:
    """Estimate boundaries that split a numeric column into blocks of roughly equal size.

    Defaults to a few blocks per task. Sampling is sufficient because the boundaries affect only
    load balancing, not correctness.
    """
    blocks = blocks or _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    if blocks == 1:
        return []
    row_count = df.count() if row_count is None else row_count
    sample_df = df.sample(
        min(1.0, _SAMPLES_PER_BLOCK * blocks / max(1, row_count)), seed=0
    )
    probabilities = [i / blocks for i in range(1, blocks)]
    return sorted(set(sample_df.approxQuantile(order, probabilities, 0.05 / blocks)))


def with_blocks(df: DataFrame, order: str, bounds: Sequence[float]) -> DataFrame:
    """Bucketize a numeric column. `block` counts the ascending `bounds` at or below its value."""
    if not bounds:
        return df.withColumn("block", F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    bucketized_df = Bucketizer(
        splits=splits, inputCol=order, outputCol="block"
    ).transform(df)
    return bucketized_df.withColumn("block", F.col("block").cast("int"))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the maximum `value` over the preceding rows with the same key.

    The result is null for the first row of each key. Keys must not be null.
    """
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*keys).orderBy("block").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "block").orderBy(*order).rowsBetween(*frame)
    )
    prefix_max_df = (
        df.groupBy(*keys, "block")
        .agg(F.max(value).alias(output_col))
        .withColumn(output_col, F.max(output_col).over(preceding_blocks))
    )
    joined_df = df.join(prefix_max_df, [*keys, "block"], "left")
    return joined_df.withColumn(
        output_col, F.greatest(output_col, F.max(value).over(preceding_rows))
    )


def as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    block: Column,
) -> DataFrame:
    """Return the maximum `value` in `right_df` as of each distinct key and time in `left_df`.

    When `value` is a struct whose first field is the record's time, this finds the latest record
    at or before each time. Join the result back to `left_df` on `keys` and `time_col`.
    """
    probe_df = (
        left_df.select(*keys, time_col).distinct().withColumn("_is_probe", F.lit(True))
    )
    fact_df = right_df.select(
        *keys, time_col, F.col(value).alias("_fact"), F.lit(False).alias("_is_probe")
    )
    combined_df = probe_df.unionByName(fact_df, allowMissingColumns=True).withColumn(
        "block", block
    )
    filled_df = with_preceding_max(
        combined_df, keys, [time_col, "_is_probe"], F.col("_fact"), value
    )
    return filled_df.filter("_is_probe").select(*keys, time_col, value)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    measures: Mapping[str, Aggregate],
    min_length: int = 1,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value` into one row (gaps and islands).

    `order` must be unique within a key. Null values never compare equal. Returns the keys, the
    value, `run_first`, `run_last`, `run_next` (the start of the key's next run), `run_length`,
    and each column in `measures` aggregated by its function, which must be `min`, `max` or `sum`.
    Runs shorter than `min_length` are dropped.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("run_first")
    single_row_runs = df.withColumns(
        {"run_first": F.col(order), "run_last": F.col(order)}
    ).withColumns(
        {
            "run_length": F.lit(1),
            "run_next": F.lead("run_first").over(block_window),
            "_opens_block": F.row_number().over(block_window) == 1,
        }
    )
    agg_funcs = {
        "run_first": F.min,
        "run_last": F.max,
        "run_length": F.sum,
        "run_next": lambda name: F.max_by(name, "run_last"),
        "_opens_block": F.max,
        **measures,
    }
    partial_runs = _merge_adjacent_runs(
        single_row_runs, [*keys, "block"], value, F.lit(True), agg_funcs
    )

    # Only a block's first and last runs can span blocks. Set their block to null to merge them.
    is_boundary_run = F.col("_opens_block") | F.col("run_next").isNull()
    meets_min_length = F.col("run_length") >= min_length
    partial_runs = (
        partial_runs.filter(is_boundary_run | meets_min_length)
        .withColumn("block", F.when(~is_boundary_run, F.col("block")))
        .withColumn(
            "run_next", F.coalesce("run_next", F.lead("run_first").over(block_window))
        )
    )
    merged_runs = _merge_adjacent_runs(
        partial_runs, [*keys, "block"], value, F.col("_opens_block"), agg_funcs
    )
    return merged_runs.filter(meets_min_length).drop("block", "_opens_block")


def _merge_adjacent_runs(
    runs: DataFrame,
    partition_cols: Sequence[str],
    value: str,
    can_merge: Column,
    agg_funcs: Mapping[str, Aggregate],
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_cols).orderBy("run_first")
    continues_run = can_merge & (F.col(value) == F.lag(value).over(window_spec))
    flagged_df = runs.withColumn("_starts", ~continues_run.eqNullSafe(True))
    numbered_df = flagged_df.withColumn("_run", F.count_if("_starts").over(window_spec))
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return (
        numbered_df.groupBy(*partition_cols, "_run", value).agg(*agg_exprs).drop("_run")
    )
