"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory containing the corpus tables. All but the last preserve the schema of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.llm.corpus import (
    PACKED_END_ID,
    MIXING_CONFIG,
    SEQUENCE_TOKENS,
    load_corpus_encoder,
    read_corpus_table,
)
from ratebreaker.llm.duplicates import deduplicate_by_component
from ratebreaker.llm.language_id import filter_known_languages, train_identifier
from ratebreaker.llm.mixing import mix
from ratebreaker.llm.packing import chunk_documents, pack
from ratebreaker.llm.quality import filter_quality_documents
from ratebreaker.llm.simhash import simhash_components
from ratebreaker.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus languages, even if `lang` is null."""
    return filter_known_languages(docs, train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id."""
    return deduplicate_by_component(
        docs, simhash_components(docs, shingle_words=4, max_distance=4)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words."""
    return mix(docs, MIXING_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with 16-bit token ids and sequence position."""
    encoder = load_corpus_encoder(spark, PACKED_END_ID)
    return pack(
        chunk_documents(docs, encoder, SEQUENCE_TOKENS, id_bytes=2), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result."""
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
