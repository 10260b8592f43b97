"""Connected-component grouping shared by fingerprint and embedding near-deduplication.

An *item* is a distinct fingerprint or vector. Its `id` is independent of row ids, so rows with
the same id but different content do not cause their components to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.operators.components import find_connected_components
from ratebreaker.operators.lookup import lookup, with_group_aggregates
from ratebreaker.storage.scratch import materialize


def with_components(items_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_row` of items connected by `links_df` (id, other)."""
    roots_df = find_connected_components(links_df, "id", "other").withColumnRenamed(
        "node", "id"
    )
    labelled_df = items_df.join(roots_df, "id", "left").withColumn(
        "least", F.coalesce("least", "id")
    )
    labelled_df = materialize(labelled_df, "roots")
    components_df = with_group_aggregates(
        labelled_df, ["least"], F.min, {"component_id": "first_row"}, spread="id"
    )
    return components_df.drop("least")


def document_key() -> Column:
    """Return `row_key`, a hash of id and text that distinguishes documents sharing an id."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_key")


def deduplicate_by_component(docs_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Keep the documents whose id equals their component id, dropping exact duplicates.

    Columns are unchanged. Documents with a null id belong to no component and are kept, as are
    different texts that share a component's minimum id. Only duplicated rows are aggregated, with
    salting; the rest just go through an anti join against the duplicate keys.
    """
    join_keys = ["id", "row_key"]
    doc_id = F.zeroifnull("doc_id").alias("id")
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("is_first")
    counts_df = components_df.groupBy(doc_id, "row_key", is_first).count()
    duplicates_df = materialize(counts_df.filter("NOT is_first OR count > 1"), "copies")
    canonical_duplicates_df = materialize(duplicates_df.filter("is_first"), "repeats")

    keyed_df = docs_df.select(doc_id, document_key(), F.struct("*").alias("row"))
    deduped_df = lookup(
        keyed_df, canonical_duplicates_df, join_keys, "count", "left_semi"
    ).dropDuplicates(join_keys)
    return (
        keyed_df.join(duplicates_df, join_keys, "left_anti")
        .unionByName(deduped_df)
        .select("row.*")
    )
