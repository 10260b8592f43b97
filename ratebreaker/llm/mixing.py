"""Mix sources to target weights using systematic sampling.

Within a source, each document has an expected copy count of `target / source_size`. The cumulative
sum of these counts, shifted by one random offset per source, assigns each document an interval,
and the document is emitted once per integer in that interval. Its copy count is therefore the
expected count rounded up or down. Documents are sorted by size so that adjacent rounding errors
cancel: a source's sampled word count differs from its target by less than its longest document.

The sources table stays distributed, so high-cardinality sources such as web hosts are supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.llm.text import text_or_empty, split_words
from ratebreaker.operators.lookup import lookup
from ratebreaker.operators.prefix_sums import with_totals_before
from ratebreaker.session import get_shuffle_partitions
from ratebreaker.storage.scratch import materialize

# Decimal sums are exact, so results do not depend on partitioning.
_DECIMAL_TYPE = "DECIMAL(22, 12)"
_COPIES_PER_CHUNK = 100


@dataclass(frozen=True)
class MixingConfig:
    """Source weights and sampling limits for a data mix.

    `weights` maps sources to weights; missing sources get 0. If it is a sequence, it is cycled over
    the sources in code point order, nulls last. The total budget is `volume` times the corpus word
    count, allocated by weight. Each source is capped at `max_epochs` times its own word count, and
    any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "a recipe needs weights, no negative number, and positive epochs"
            )


def build_mixing_plan(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Compute how many copies of each document (`doc_id`, `text`, `source`) to sample.

    Returns one row per input row with `doc_id`, `source`, `size` (word count), `source_size`, the
    source's `target`, `copies`, and `row_key` (a hash of the three input columns). The plan is
    deterministic for a given input and seed, regardless of the cluster.

    Null text counts as zero words, and null sources form their own group. A source with no words
    or zero weight gets no copies. Duplicate rows and rows with a null id are sampled normally. Ties
    in size are broken by hash. Other columns are ignored.
    """
    size = F.size(split_words(text_or_empty())).cast("bigint").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", "source", size, _row_key().alias("row_key")), "sizes"
    )
    doc_sizes = doc_sizes.withColumn("group", F.struct("source"))
    expected_copies = F.least(
        F.try_divide("target", "source_size"), F.lit(config.max_epochs)
    )
    with_rates = lookup(
        doc_sizes, _compute_source_targets(doc_sizes, config), ["group"], "documents"
    ).withColumn(
        "expected",
        F.when(F.col("target") > 0, expected_copies).otherwise(0).cast(_DECIMAL_TYPE),
    )
    sort_keys = ["size", F.xxhash64("row_key", F.lit(config.seed))]
    cumulative = with_totals_before(
        with_rates, sort_keys, {"before": F.col("expected")}, within=["source"]
    )

    offset = F.pmod(F.xxhash64("source", F.lit(config.seed)), 2**32) / 2**32
    start = F.col("before") + offset.cast(_DECIMAL_TYPE)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("bigint")
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "row_key",
    )


def mix(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Resample `docs` according to `build_mixing_plan`, preserving all columns.

    Rows with the same id, text and source are treated as duplicates. To handle skew, they are
    deduplicated using salted keys, and their output copies are distributed across tasks in chunks.
    """
    join_keys = ["id", "row_key"]
    doc_id = F.zeroifnull("doc_id").alias("id")
    copy_counts = (
        build_mixing_plan(docs, config)
        .groupBy(doc_id, "row_key")
        .agg(F.count("*").alias("repeats"), F.sum("copies").alias("copies"))
    )
    copy_counts = materialize(copy_counts, "drawn")
    duplicate_counts = materialize(copy_counts.filter("repeats > 1"), "repeated")
    keyed_docs = docs.select(
        doc_id, _row_key().alias("row_key"), F.struct("*").alias("row")
    )

    unique_docs = lookup(keyed_docs, copy_counts, join_keys, "repeats").filter(
        "repeats = 1 AND copies > 0"
    )
    deduplicated = (
        lookup(keyed_docs, duplicate_counts, join_keys, "repeats")
        .filter("copies > 0")
        .dropDuplicates(join_keys)
    )
    chunks = (
        deduplicated.withColumn(
            "left", F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(docs.sparkSession), *join_keys, "left")
        .select("row", F.least("left", F.lit(_COPIES_PER_CHUNK)).alias("copies"))
    )
    sampled = unique_docs.select("row", "copies").unionByName(chunks)
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def _compute_source_targets(doc_sizes: DataFrame, config: MixingConfig) -> DataFrame:
    """Return a materialized table of `documents`, `source_size` and `target` per source.

    Uses water-filling: each target is the minimum of the source's cap and its weight times a shared
    scale factor. Sources saturate in order of cap / weight. Each source yields a candidate scale by
    assuming that all preceding sources are saturated. No candidate exceeds the true scale, and the
    candidate for the first unsaturated source equals it.
    """
    sources = doc_sizes.groupBy("group").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = materialize(sources, "sources")
    word_budget = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(config.max_epochs)).otherwise(
        0.0
    )
    sources = materialize(
        _with_weights(sources, config).withColumn("cap", cap), "sources"
    )

    total_weight = sources.agg(F.sum(weight)).scalar()
    cumulative = with_totals_before(
        sources.filter(weight > 0),
        [F.col("cap") / weight, "group"],
        {"capped_words": F.col("cap"), "capped_weight": weight},
    )
    candidate_scale = F.try_divide(
        word_budget - F.col("capped_words"), total_weight - F.col("capped_weight")
    )
    scale = (
        cumulative.select(candidate_scale.alias("level")).agg(F.max("level")).first()[0]
        or 0.0
    )
    target = F.least("cap", weight * scale).alias("target")
    return sources.select("group", "documents", "source_size", target)


def _with_weights(sources: DataFrame, config: MixingConfig) -> DataFrame:
    source = F.col("group.source")
    if isinstance(config.weights, Mapping):
        names = [name for name in config.weights if name is not None]
        weight_map = F.map_from_arrays(
            F.lit(names).cast("array<string>"),
            F.lit([float(config.weights[n]) for n in names]),
        )
        weight = F.when(source.isNull(), float(config.weights.get(None, 0)))
        return sources.withColumn(
            "weight", F.coalesce(weight, weight_map[source], F.lit(0.0))
        )
    ranked = with_totals_before(sources, [source.asc_nulls_last()], {"rank": F.lit(1)})
    weights = F.lit([float(weight) for weight in config.weights])
    return ranked.withColumn(
        "weight", weights[F.col("rank") % len(config.weights)]
    ).drop("rank")
