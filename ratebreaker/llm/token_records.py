"""Token ids stored as length-delimited binary records, with an offset index for shuffled reads.

A directory contains shards, each a pair of files. All numbers are little-endian.

    NAME.records  per document: body length (u64), masked checksum of the length (u32),
                  body, masked checksum of the body (u32)
    record body   doc_id (i64), doc_id presence flag (u8), bytes per token (u8: 2 or 4), token ids
    NAME.index    per document: record offset, record size, token offset within the shard (3 u64)

Checksums are CRC-32, masked with a rotation and a constant so that they stay effective on data
with embedded checksums. The Parquet table `manifest` lists the shards in order. Each task attempt
writes to unique file names and only successful attempts are added to the manifest, so task
failures and retries are safe without renaming files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebreaker.llm.batches import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    slice_by_weight,
)
from ratebreaker.llm.tokens import ID_TYPE, TEXT_BYTES_PER_BATCH, Encoder
from ratebreaker.operators.ordered import estimate_range_bounds, with_blocks
from ratebreaker.session import get_shuffle_partitions
from ratebreaker.storage.files import Location
from ratebreaker.storage.task_files import resolve_filesystem

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_BODY_HEAD = struct.Struct("<q?B")
_INDEX_ENTRY = struct.Struct("<QQQ")
_CRC_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 4 << 20


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails length or checksum validation."""


def write_token_records(
    docs: DataFrame, path: str, encoder: Encoder, shard_bytes: int = 256 << 20
) -> None:
    """Tokenize documents (`doc_id`, `text`) into a new shared directory, ordered by `doc_id`.

    A shard is closed once it reaches `shard_bytes`. Null or empty text encodes to just the end
    token. Null ids sort first, ties are ordered by text, and duplicate rows are preserved. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Location(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token records")
    folder.make_folder()

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    docs = docs.withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-(2.0**64)))
    )
    bounds = estimate_range_bounds(docs, "place", get_shuffle_partitions(spark))
    partitioned = with_blocks(docs, "place", bounds).repartitionById(
        len(bounds) + 1, "block"
    )
    shards = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text").select("doc_id", "text"),
        _write_shards,
        "name STRING, records BIGINT, tokens BIGINT",
        folder=folder.uri,
        encoder=encoder,
        shard_bytes=shard_bytes,
    )
    prior_shards = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    manifest = shards.withColumn(
        "first_token", F.zeroifnull(F.sum("tokens").over(prior_shards))
    )
    manifest.write.parquet((folder / "manifest").path)


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read token records as `doc_id`, `start` (the global token offset) and `ids`.

    If `shuffle_seed` is set, rows are returned in a random order determined only by the seed. Only
    the index is shuffled; records are then fetched by offset. Corrupt records raise an error.
    """
    folder = Location(spark, path)
    shards = spark.read.parquet((folder / "manifest").path).repartition(
        get_shuffle_partitions(spark)
    )
    entries = map_batches(
        shards,
        _read_index,
        "name STRING, offset LONG, size LONG, start LONG",
        folder=folder.uri,
    )
    if shuffle_seed is not None:
        entries = entries.orderBy(F.xxhash64("start", F.lit(shuffle_seed)), "start")
    return map_batches(
        entries,
        _fetch_records,
        "doc_id LONG, start LONG, ids BINARY",
        folder=folder.uri,
    )


def serialize_record(doc_id: int | None, ids: bytes) -> bytes:
    """Serialize a document as a record, storing token ids as uint16 if they all fit."""
    values = np.frombuffer(ids, ID_TYPE)
    width = 2 if values.max(initial=0) < 2**16 else 4
    body = _BODY_HEAD.pack(doc_id or 0, doc_id is not None, width)
    body += values.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(body))
    return length + _checksum(length) + body + _checksum(body)


def unframe(record: bytes) -> tuple[int | None, bytes]:
    """Verify both checksums and deserialize a record produced by `serialize_record`."""
    length = record[: _LENGTH.size]
    body = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if length != _LENGTH.pack(len(body)) or not record.startswith(
        length + _checksum(length)
    ):
        raise CorruptRecord("the length of a token record is damaged")
    if not record.endswith(_checksum(body)):
        raise CorruptRecord("the body of a token record is damaged")
    doc_id, has_id, width = _BODY_HEAD.unpack_from(body)
    ids = np.frombuffer(body, f"<u{width}", offset=_BODY_HEAD.size)
    return doc_id if has_id else None, ids.astype(ID_TYPE).tobytes()


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def _write_shards(
    batches: Batches, folder: str, encoder: Encoder, shard_bytes: int
) -> Batches:
    file_system, root = resolve_filesystem(folder)
    documents = (
        document
        for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH)
        for document in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
    )
    for shard_number, first_doc in enumerate(documents):
        name = f"{TaskContext.get().partitionId():07}-{shard_number:05}-{uuid.uuid4().hex[:12]}"
        index, offset, token_count = [], 0, 0
        with file_system.open_output_stream(
            f"{root}/{name}.records", None, _BUFFER_BYTES
        ) as file:
            for doc_id, ids in chain([first_doc], documents):
                size = file.write(serialize_record(doc_id, ids))
                index.append(_INDEX_ENTRY.pack(offset, size, token_count))
                offset, token_count = (
                    offset + size,
                    token_count + len(ids) // ID_TYPE.itemsize,
                )
                if offset >= shard_bytes:
                    break
        with file_system.open_output_stream(f"{root}/{name}.index", None) as file:
            file.write(b"".join(index))
        yield pa.record_batch(
            {"name": [name], "records": [len(index)], "tokens": [token_count]}
        )


def _read_index(batches: Batches, folder: str) -> Batches:
    file_system, root = resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_stream(
            f"{root}/{shard['name']}.index", None
        ) as file:
            index = file.read()
        if len(index) != shard["records"] * _INDEX_ENTRY.size:
            raise CorruptRecord(
                f"the index of {shard['name']} does not match the manifest"
            )
        offset, size, token_offset = np.frombuffer(index, "<i8").reshape(-1, 3).T
        name = pa.repeat(shard["name"], len(offset))
        start = token_offset + shard["first_token"]
        yield pa.record_batch(
            {"name": name, "offset": offset, "size": size, "start": start}
        )


def _fetch_records(batches: Batches, folder: str) -> Batches:
    for batch in batches:
        for row_slice in slice_by_weight(batch["size"].to_numpy(), _BUFFER_BYTES):
            doc_ids, ids = zip(
                *map(unframe, _read_record_bytes(batch[row_slice], folder))
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch["start"][row_slice],
                    "ids": pa.array(ids, pa.binary()),
                }
            )


def _read_record_bytes(entries: pa.RecordBatch, folder: str) -> Iterator[bytes]:
    """Yield the raw record for each index entry, coalescing contiguous records into one read."""
    file_system, root = resolve_filesystem(folder)
    names = entries["name"].to_numpy(zero_copy_only=False)
    starts = entries["offset"].to_numpy()
    stops = starts + entries["size"].to_numpy()
    run_boundaries = 1 + np.flatnonzero(
        (names[1:] != names[:-1]) | (starts[1:] != stops[:-1])
    )
    for run_start, run_end in pairwise([0, *run_boundaries, len(entries)]):
        with file_system.open_input_file(f"{root}/{names[run_start]}.records") as file:
            data = file.read_at(
                stops[run_end - 1] - starts[run_start], starts[run_start]
            )
        for start, stop in pairwise(
            [0, *(stops[run_start:run_end] - starts[run_start])]
        ):
            yield data[start:stop]
