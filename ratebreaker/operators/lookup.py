"""Salted joins that attach group-level values to rows when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.session import get_shuffle_partitions

_SALT_BUCKETS_PER_TASK = 2


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    value_cols: Mapping[str, Column | str],
    spread: str,
) -> DataFrame:
    """Add the group aggregate of each of `value_cols`. `agg_func` must be `min`, `max` or `sum`.

    A window function would send an entire group to one task. Instead, each group is salted by
    hashing the `spread` column, with one bucket per shuffle partition, and only the partial
    aggregates are combined. Keys must not be null. `df` is read twice, so it should be materialized.
    """
    salted_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(spread), get_shuffle_partitions(df.sparkSession))
    )
    partial_aggs = [agg_func(value).alias(name) for name, value in value_cols.items()]
    final_aggs = {
        name: agg_func(name).over(Window.partitionBy(*keys)) for name in value_cols
    }
    aggregated_df = (
        salted_df.groupBy(*keys, "_lane").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted_df.join(aggregated_df, [*keys, "_lane"]).drop("_lane")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df`, salting hot keys to mitigate skew.

    `lookup_df` is a materialized table with one row per key and that key's row count in `size`.
    Each hot key gets salt buckets in proportion to its row count, and its lookup row is replicated
    to each bucket. The number of hot keys is bounded by the maximum bucket count, so they can be
    broadcast at any data size. Spark's skew join optimization is not sufficient here: it is
    skipped when the join is followed by an aggregation on the same keys.

    `lookup_df` may omit infrequent keys, but a hot key is only salted if it is listed.
    """
    max_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    total_rows = lookup_df.agg(F.sum(size)).scalar()
    lookup_df = lookup_df.withColumn(
        "_lanes", F.ceil(F.col(size) / total_rows * max_buckets).cast("int")
    )
    hot_keys = lookup_df.filter(F.col("_lanes") > 1).select(*keys, "_lanes")

    # Null join keys never match, so those rows can go to any salt bucket.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    num_buckets = F.coalesce("_lanes", F.when(has_null_key, max_buckets).otherwise(1))
    # Salting by input partition ID also distributes duplicate rows and is stable on task retry.
    salted_df = df.join(F.broadcast(hot_keys), list(keys), "left")
    salted_df = salted_df.withColumn("_lane", F.spark_partition_id() % num_buckets)
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )
