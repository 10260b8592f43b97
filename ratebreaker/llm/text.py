"""Shared helpers for word tokenization, lowercasing and holdout splits."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_lowercase_words(utf8: bytes | None) -> list[bytes]:
    """Executor-side `split_words(lower_ascii(...))`. Relies on `bytes` methods being ASCII-only."""
    return (utf8 or b"").lower().split()


def is_held_out(id_column: str, num_folds: int) -> Column:
    """Return whether an id hashes to the one fold of `num_folds` excluded from training."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(1)
