from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from ratebreaker.llm.corpus import load_corpus_encoder
from ratebreaker.llm.packing import chunk_documents, assemble_sequences, pack
from ratebreaker.llm.queries import best_fit_packing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


def pack_lengths(spark, lengths, capacity):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = spark.createDataFrame(rows, "doc_id LONG, piece INT, length LONG")
    return pack(with_clashing_columns(chunks_df), capacity).collect()


def validate_sequences(packed_rows, capacity):
    """Assert that sequences are contiguous and within capacity, and return their chunk lengths."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def sequential_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def reference_pieces(doc_id, text, capacity):
    ids = reference_token_ids(text, end_id=2)
    stops = list(range(len(ids) // 4, 0, -capacity))[::-1]
    for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
        yield doc_id, chunk_index, start, stop - start, ids[4 * start : 4 * stop]


def test_chunks_use_best_fit_with_ties_broken_by_rank(spark):
    packed_rows = pack_lengths(spark, [60, 70, 80, 100, 30, 30, 15], capacity=100)
    assert validate_sequences(packed_rows, 100) == [[60, 30], [70, 30], [80, 15], [100]]
    sequence_by_doc = {row.doc_id: row.sequence_id for row in packed_rows}
    assert (sequence_by_doc[4], sequence_by_doc[5]) == (
        sequence_by_doc[1],
        sequence_by_doc[0],
    )


@pytest.mark.parametrize("shortest, longest", [(1, 128), (1, 3), (43, 43), (25, 50)])
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, shortest, longest):
    lengths = random.Random(0).choices(range(shortest, longest + 1), k=1500)
    packed_rows = pack_lengths(spark, lengths, capacity=128)
    assert sorted(row.doc_id for row in packed_rows) == list(range(len(lengths)))
    assert len(validate_sequences(packed_rows, 128)) <= 1.03 * sequential_best_fit(
        lengths, 128
    )


def test_remaining_capacity_is_used_before_opening_new_sequence(spark):
    packed_rows = pack_lengths(spark, [*[100] * 1000, 60, 30, 10], capacity=100)
    assert validate_sequences(packed_rows, 100) == [[60, 30, 10], *[[100]] * 1000]


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    text_at_capacity = " a" * 15
    texts = [
        *EDGE_CASE_TEXTS,
        text_at_capacity,
        text_at_capacity + " a",
        generate_prose(5000, "long"),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    packed_df = pack(
        chunk_documents(
            make_documents_df(spark, rows), load_corpus_encoder(spark, 2), 16
        ),
        16,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in chunks
    ]
    assert Counter(actual) == Counter(
        chunk for row in rows for chunk in reference_pieces(*row, 16)
    )
    assert len(validate_sequences(chunks, 16)) == len(sequences)


def test_empty_input_returns_no_rows(spark):
    assert pack(
        chunk_documents(
            make_documents_df(spark, []), load_corpus_encoder(spark, 2), 16
        ),
        16,
    ).isEmpty()


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        pack_lengths(spark, [11], capacity=10)


def test_query_packs_all_document_chunks(spark, tiny_dir):
    rows = read_stored_rows(tiny_dir, "documents")
    chunks = [
        chunk
        for row in rows
        for chunk in reference_pieces(row["doc_id"], row["text"], 1024)
    ]
    packed_rows = best_fit_packing(spark, tiny_dir).collect()
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert len(validate_sequences(packed_rows, 1024)) <= 1 + sequential_best_fit(
        [chunk[3] for chunk in chunks], 1024
    )
