"""Text tokenization using a tokenizer file from the `tokenizers` library.

Token ids are packed into binary values as consecutive little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ratebreaker.llm.batches import utf8_values

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 1 << 20

# The word cache uses about 40 MB per Python worker. Evicted words are retokenized to the same ids.
_REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED = 32
_WORDS_PER_CALL = 100


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer for use in tasks, with the end token id to append to each text."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Encoder:
        """Load and broadcast a tokenizer file (a few megabytes). Only the driver needs the file."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text without truncation and append the end token.

        No other special tokens are added. Nulls are treated as empty strings.
        """
        end_token = np.array(self.end_id, ID_TYPE).tobytes()
        return [
            ids + end_token
            for ids in _load_text_encoder(self.definition.value).encode_all(
                utf8_values(texts)
            )
        ]


class _FullTextEncoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        return list(map(self._encode, texts))

    def _encode(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()


class _CachedWordEncoder(_FullTextEncoder):
    """An encoder that caches token ids per word, producing identical output several times faster.

    A byte-level tokenizer always starts a new token at a space or newline after a non-whitespace
    character, and at punctuation after a letter. A *word* here is the span between two such
    boundaries, and it encodes to the same ids regardless of context.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]

        # A word starts where a byte's bitmask overlaps the bitmask for the two preceding bytes.
        after_non_space, after_letter = 1, 2
        self._begins = np.zeros(256, np.uint8)
        self._begins[list(b" \n")], self._begins[list(b".,;:!?")] = (
            after_non_space,
            after_letter,
        )
        self._follows = np.full((256, 256), after_non_space, np.uint8)
        for character in map(chr, range(0x3001)):
            *leading_bytes, last_byte = character.encode()
            table_index = (
                leading_bytes[-1] if leading_bytes else slice(None),
                last_byte,
            )
            if character.isspace():
                self._follows[table_index] = 0
            elif character.isalpha() and len(leading_bytes) < 2:
                self._follows[table_index] |= after_letter

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        words, text_offsets = self._split(texts)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        self._learn(filterfalse(self._known.__contains__, unique_words))
        ids = pa.array(list(map(self._known.get, unique_words)), pa.binary()).take(
            words.indices
        )
        ids_per_text = pc.binary_join(
            pa.ListArray.from_arrays(text_offsets, ids), b""
        ).to_pylist()
        for word in unique_words:
            if len(word) > _LONGEST_REMEMBERED:
                del self._known[word]
        return [
            self._encode(text) if any(token in text for token in self._added) else ids
            for text, ids in zip(texts, ids_per_text)
        ]

    def _split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a dictionary-encoded array of all words, and each text's offsets into it."""
        data = np.frombuffer(b"".join([b"  ", *texts]), np.uint8)
        text_bounds = np.cumsum([2, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        pos = 2 + np.flatnonzero(self._begins[data[2:]] > 0)
        is_boundary[pos] = (
            self._begins[data[pos]] & self._follows[data[pos - 2], data[pos - 1]]
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_bounds) - 1, buffers)
        return words.dictionary_encode(), np.searchsorted(word_bounds, text_bounds)

    def _learn(self, words: Iterable[bytes]) -> None:
        """Tokenize and cache words, batching those whose boundaries survive concatenation."""
        batchable_words = []
        for word in words:
            if word[0] in b" \n" and not word.decode()[-1].isspace():
                batchable_words.append(word)
            else:
                self._known[word] = self._encode(word)
        for batch_start in range(0, len(batchable_words), _WORDS_PER_CALL):
            batch = batchable_words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._encode(b"".join(batch))
            token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, ID_TYPE)])
            token_offsets = np.searchsorted(
                token_ends, np.cumsum([0, *map(len, batch)]), "right"
            )
            spans = pairwise((token_offsets * ID_TYPE.itemsize).tolist())
            self._known.update(zip(batch, [ids[start:stop] for start, stop in spans]))


@lru_cache(maxsize=1)
def _load_text_encoder(definition: str) -> _FullTextEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    splits_at_spaces = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
    return (
        _CachedWordEncoder(definition)
        if splits_at_spaces
        else _FullTextEncoder(definition)
    )
