"""Distributed prefix sums over any sort order, with rows balanced across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.storage.scratch import materialize


def with_totals_before(
    df: DataFrame,
    order: Sequence[Column | str],
    value_cols: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum of each of `value_cols` per `within` group, starting at 0.

    Rows are range-partitioned into blocks, so a large group spans many blocks. Each block computes
    local prefix sums and adds the total of the preceding blocks as an offset. The blocks are
    materialized so both steps see the same partitioning even if tasks are retried. Ties in `order`
    are summed row by row in an unspecified order. `df` is read twice, so it should be materialized.
    """
    group_key = F.struct(*within) if within else F.lit(0)
    partitioned_df = df.repartitionByRange(*within, *order)
    blocks = materialize(
        partitioned_df.withColumn("_block", F.spark_partition_id()), "blocks"
    )
    blocks = blocks.withColumn("_group", group_key)

    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy("_group").orderBy("_block").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy("_group", "_block").orderBy(*order).rowsBetween(*frame)
    )
    offset_exprs = [
        F.sum(F.sum(value)).over(preceding_blocks).alias(name)
        for name, value in value_cols.items()
    ]
    block_offsets = blocks.groupBy("_group", "_block").agg(
        F.count("*").over(preceding_blocks).alias("_earlier_blocks"),
        F.struct(*offset_exprs).alias("_inherited"),
    )
    # Only a block's first group can start in an earlier block, leaving at most one row per block.
    block_offsets = block_offsets.filter("_earlier_blocks > 0").drop("_earlier_blocks")
    prefix_sums = {
        name: F.zeroifnull(f"_inherited.{name}")
        + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in value_cols.items()
    }
    joined_df = blocks.join(F.broadcast(block_offsets), ["_group", "_block"], "left")
    return joined_df.withColumns(prefix_sums).drop("_group", "_block", "_inherited")
