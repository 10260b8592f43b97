"""Queries that run each operator on a full corpus table, as functions of `(spark, data_dir)`.

Where result columns can be expressed in DuckDB SQL, the reference SQL is defined next to the query
and the tests compare the two.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.llm.corpus import (
    PACKED_END_ID,
    MIXING_CONFIG,
    RECORD_END_ID,
    SEQUENCE_TOKENS,
    load_corpus_encoder,
    read_corpus_table,
)
from ratebreaker.llm.embedding_dedup import embedding_components
from ratebreaker.llm.html_text import with_main_text
from ratebreaker.llm.language_id import train_identifier
from ratebreaker.llm.lm_scoring import score_documents, train_language_model
from ratebreaker.llm.mixing import build_mixing_plan
from ratebreaker.llm.packing import chunk_documents, pack
from ratebreaker.llm.quality import evaluate_quality
from ratebreaker.llm.simhash import simhash_components
from ratebreaker.llm.text import is_held_out
from ratebreaker.llm.token_records import read_token_records, write_token_records
from ratebreaker.llm.warc.pages import archive_pages, read_archived_pages
from ratebreaker.storage.scratch import create_scratch_folder

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its component and its keep flag."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count for each document, with its source's size and target."""
    plan = build_mixing_plan(
        read_corpus_table(spark, data_dir, "documents"), MIXING_CONFIG
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id,
       len({_WORDS_SQL}) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", 5)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id, offset and token id checksum for each document chunk."""
    encoder = load_corpus_encoder(spark, PACKED_END_ID, tokenizer_dir)
    chunks = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), encoder, SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component at Hamming distance <= 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = simhash_components(docs, shingle_words=4, max_distance=4)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using per-language cutoffs."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated = evaluate_quality(docs, labels, carry=F.col("doc_id"))
    return evaluated.selectExpr(
        "carry AS doc_id", "signals.*", "base_failed", "kept", "broken_rules"
    )


QUALITY_SIGNALS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER doc || ' ' || lead(word, 2) OVER doc AS three
    FROM numbered WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY ALL
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token id records, then read back and summarize each record."""
    path = create_scratch_folder(spark, "token-records").path
    encoder = load_corpus_encoder(spark, RECORD_END_ID, tokenizer_dir)
    write_token_records(read_corpus_table(spark, data_dir, "documents"), path, encoder)
    return read_token_records(spark, path).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read back each record's metadata."""
    path = create_scratch_folder(spark, "archives").path
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), path, captured_at=datetime.now(UTC)
    )
    return read_archived_pages(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


REVISITS_SQL = """
SELECT page_id,
       strlen(coalesce(html, '')) AS payload_bytes,
       nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type
FROM pages"""


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", 3)
    top_prediction = train_identifier(docs.filter(~held_out)).predict()
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), top_prediction.alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )
