"""Corpus table loading and settings shared by the corpus queries and pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.llm.mixing import MixingConfig
from ratebreaker.llm.tokens import Encoder, resolve_tokenizer_path
from ratebreaker.sources.tables import table_path
from ratebreaker.storage.files import Location

MIXING_CONFIG = MixingConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
PACKED_END_ID, RECORD_END_ID = 2, 0

_BYTES_WORTH_A_TASK = 1 << 20
_BYTES_OF_A_SPLIT = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table.

    A table stored as one small file would run as a single task, so repartition it for parallelism.
    """
    location = Location(spark, table_path(data_dir, table_name))
    df = spark.read.parquet(location.path)
    if (
        location.is_file()
        and 2 * _BYTES_WORTH_A_TASK <= location.size() <= _BYTES_OF_A_SPLIT
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def load_corpus_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the corpus tokenizer from `tokenizer_dir`, which defaults to TOKENIZER_DIR."""
    return Encoder.from_file(
        spark, resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir), end_id
    )
