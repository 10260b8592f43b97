"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratebreaker.llm.corpus import VOCABULARY_FILE
from ratebreaker.llm.tokens import resolve_tokenizer_path
from tests.comparison import assert_same_table

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "schor lem brü vell dorf ze".split(),
    "cc": "да ро ми ло же ств".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE  two\tÉclair",
    "no break or\x1cgap\x85here \x00 nul",
    "a a a a",
    "x y z\n\nx y z\n \nx y z\r\nlast # * $ % & | < >",
    "😀 😀 😀 😀 日本語 they'll  \n  \n end ",
    "12 34 !?",
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = """id key row carry group size copies block bucket table content count word score rank
signals stratum place component_id fingerprint target expected offset kept payload original
_block _group _lane _lanes""".split()


def generate_prose(num_words: int, seed: object, lang: str = "aa") -> str:
    """Generate sentences from random syllables, with occasional line breaks."""
    rng = random.Random(f"{seed}")
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts += [word, rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]]
    return "".join(parts).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples, optionally with lang and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in _CLASHING_COLUMNS})


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_columns_match_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(actual_df.select(*expected.column_names).toArrow(), expected)


@cache
def plain_tokenizer(name: str = VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = VOCABULARY_FILE
) -> bytes:
    """Encode text directly with the tokenizer and return its IDs plus `end_id` as uint32 bytes."""
    ids = plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()
