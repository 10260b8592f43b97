from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from ratebreaker.llm.corpus import load_corpus_encoder
from ratebreaker.llm.queries import token_records
from ratebreaker.llm.token_records import (
    CorruptRecord,
    serialize_record,
    read_token_records,
    unframe,
    write_token_records,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_prose,
    read_stored_rows,
)

ROWS = [
    (None, "no id"),
    (-(2**63), "least"),
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(20_000, "long"),
            *(generate_prose(30, n) for n in range(100)),
        ]
    ),
    *[(500, "repeated")] * 2,
    (500, "same id"),
    (2**63 - 2, "great"),
    (2**63 - 1, "greatest"),
]


def write(spark, rows, output_dir):
    write_token_records(
        make_documents_df(spark, rows),
        str(output_dir),
        load_corpus_encoder(spark, 0),
        2000,
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "with space"
    write(spark, ROWS[::-1], output_dir)
    return output_dir


def test_records_round_trip_in_order_with_token_offsets(spark, folder):
    # Simulate a partial file left by a task that failed mid-write.
    (folder / "0000001-00000-lost.records").write_bytes(b"half a rec")
    ids = [reference_token_ids(text, 0) for _, text in ROWS]
    offsets = accumulate((len(token_ids) // 4 for token_ids in ids), initial=0)
    actual = collect_sorted_rows(
        read_token_records(spark, str(folder)), "start", "doc_id", "ids"
    )
    assert actual == list(zip(offsets, (doc_id for doc_id, _ in ROWS), ids))
    assert len(list(folder.glob("*.index"))) > 5


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, folder):
    first_read, same_seed_read, other_seed_read = (
        read_token_records(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert first_read == same_seed_read != other_seed_read
    assert len(first_read) == len(ROWS) and set(first_read) == set(other_seed_read)


def test_writing_to_existing_output_raises(spark, folder):
    with pytest.raises(FileExistsError):
        write(spark, ROWS, folder)


def test_record_is_framed_with_length_and_masked_checksums():
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    body = struct.pack("<q?BHH", 7, True, 2, 65535, 0)
    length = struct.pack("<Q", 14)
    assert serialize_record(7, struct.pack("<II", 65535, 0)) == length + masked_crc32(
        length
    ) + body + masked_crc32(body)


def test_32_bit_ids_round_trip_and_corruption_is_detected():
    ids = np.array([1, 2**16, 2**32 - 1], "<u4").tobytes()
    record = serialize_record(None, ids)
    assert unframe(record) == (None, ids)
    # Simulate corruption with every single-bit flip and every possible truncation.
    flipped = (int.from_bytes(record) ^ 1 << bit for bit in range(8 * len(record)))
    truncated = (record[:size] for size in range(len(record)))
    for corrupted in [
        *(number.to_bytes(len(record)) for number in flipped),
        *truncated,
    ]:
        with pytest.raises(CorruptRecord):
            unframe(corrupted)


def test_reading_truncated_file_raises(spark, tmp_path):
    path = write(spark, [(1, "some text")], tmp_path)
    (file,) = tmp_path.glob("*.records")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, path).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert read_token_records(spark, write(spark, [], tmp_path)).isEmpty()


def test_query_returns_record_metadata_for_every_document(spark, tiny_dir):
    texts = sorted(
        (row["doc_id"], row["text"]) for row in read_stored_rows(tiny_dir, "documents")
    )
    ids = [reference_token_ids(text, 0) for _, text in texts]
    token_counts = [len(token_ids) // 4 for token_ids in ids]
    expected = zip(
        dict(texts),
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, ids),
    )
    assert collect_sorted_rows(token_records(spark, tiny_dir)) == list(expected)
