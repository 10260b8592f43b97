"""The `warc` data source: `spark.read.format("warc")` and `df.write.format("warc")`.

Each row is one record. Common header fields are exposed as columns, and predicates on them are
pushed down and evaluated before a record's block is read. `headers` contains all fields, keyed by
lowercase name. Spark does not push column pruning down to Python sources, so to skip all blocks,
pass the reader a schema without `http_headers` and `payload`.

Files are not splittable, since a payload may itself look like WARC records. Archives are
conventionally capped at 1 GB, and small files are grouped, up to `partition_bytes` per task.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebreaker.llm.batches import Batches, split_batches_by_bytes, slice_by_weight
from ratebreaker.llm.warc.records import (
    CorruptArchive,
    Headers,
    encode_record,
    payload_digest,
    read_records,
    split_http,
)
from ratebreaker.storage.shipping import ship_library
from ratebreaker.storage.task_files import resolve_filesystem

# Header fields exposed as columns, keyed by column name.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = (
    "".join(f"{column} STRING, " for column in _HEADER_FIELDS)
    + "content_length BIGINT, headers MAP<STRING, STRING>, file STRING"
)
SCHEMA = f"{HEADER_SCHEMA}, http_headers STRING, payload BINARY"

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_BUFFER_BYTES = 4 << 20


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources.

    Also sets `spark` as the thread's active session, which is where Spark looks up the format.
    """
    ship_library(spark)
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(api.DataSource):
    """Reads a WARC file or directory, and appends WARC files to a directory.

    Options: `partition_bytes` for reading; `file_bytes` and `compression` (gzip, none) for writing.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 128 << 20))
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "archives are only appended to, with compression gzip or none"
            )
        file_bytes = int(self.options.get("file_bytes", 256 << 20))
        return WarcWriter(self.options["path"], file_bytes, compression == "gzip")


class WarcReader(api.DataSourceReader):
    """Reads WARC records as rows.

    An empty directory yields no rows. A missing path or corrupt record raises an error.
    """

    def __init__(self, path: str, schema: pa.Schema, partition_bytes: int) -> None:
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[api.InputPartition]:
        file_system, root = resolve_filesystem(self._path)
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            listing = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file for file in listing if file.path.endswith((".warc", ".warc.gz"))
            ]
        files.sort(key=lambda file: file.path)
        groups = slice_by_weight(
            np.array([file.size for file in files]), self._partition_bytes
        )
        return [
            api.InputPartition([file.path for file in files[g]])
            for g in groups or [slice(0)]
        ]

    def read(self, partition: api.InputPartition) -> Batches:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _is_wanted(self, headers: Headers) -> bool:
        columns = _headers_to_columns(headers)
        return all(
            _evaluate_condition(condition, columns) for condition in self._filters
        )

    def _rows(self, path: str) -> Iterator[dict]:
        include_blocks = bool({"http_headers", "payload"} & set(self._schema.names))
        with io.BufferedReader(
            resolve_filesystem(self._path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for headers, block in read_records(
                    file, self._is_wanted, include_blocks
                ):
                    row = {
                        **_headers_to_columns(headers),
                        "headers": list(headers.items()),
                        "file": path,
                    }
                    if include_blocks:
                        row["http_headers"], row["payload"] = split_http(headers, block)
                    yield row
            except (CorruptArchive, EOFError) as error:
                raise CorruptArchive(f"{path}: {error}") from error


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows as WARC records. Only `record_type`, `record_id`, `date`, `payload` are required.

    Missing digests are computed, and revisit records store the digest without the payload. Tasks
    write `.draft` staging files, which readers ignore. Only files from attempts that Spark accepts
    are renamed on job commit, so failed or retried tasks do not produce duplicate records.
    """

    path: str
    file_bytes: int
    compress: bool

    def write(self, iterator: Batches) -> _StagedFiles:
        file_system, root = resolve_filesystem(self.path)
        file_system.create_dir(root)
        records = (
            encode_record(*_build_header_and_block(row), self.compress)
            for batch in split_batches_by_bytes(iterator, "payload", _BUFFER_BYTES)
            for row in batch.to_pylist()
        )
        staged_paths = []
        for first_record in records:
            staged_paths.append(
                f"{root}/{uuid.uuid4().hex}.warc{'.gz' * self.compress}.draft"
            )
            with file_system.open_output_stream(
                staged_paths[-1], None, _BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _StagedFiles(staged_paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        file_system, root = resolve_filesystem(self.path)
        file_system.create_dir(root)
        for staged_path in chain.from_iterable(message.paths for message in messages):
            file_system.move(staged_path, staged_path.removesuffix(".draft"))


def _headers_to_columns(headers: Headers) -> dict[str, object]:
    columns = {
        column: headers.get(name.lower()) for column, name in _HEADER_FIELDS.items()
    }
    return {**columns, "content_length": int(headers["content-length"])}


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return is_supported and ".".join(condition.attribute) in (
        *_HEADER_FIELDS,
        "content_length",
    )


def _evaluate_condition(
    condition: api.Filter, columns: dict[str, object]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_condition(condition.child, columns)
        return None if child_result is None else not child_result
    value = columns[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition)](value, condition.value)


def _build_header_and_block(row: dict) -> tuple[Headers, bytes]:
    if not all(row.get(column) for column in ("record_type", "record_id", "date")):
        raise ValueError("every record needs a record_type, a record_id and a date")
    payload = row["payload"] or b""
    row = {
        **row,
        "payload_digest": row.get("payload_digest") or payload_digest(payload),
    }
    headers = {
        name: row[column]
        for column, name in _HEADER_FIELDS.items()
        if row.get(column) is not None
    }
    reserved_names = {"content-length", *map(str.lower, headers)}
    for name, value in row.get("headers") or []:
        if value is not None and name.lower() not in reserved_names:
            headers[name] = value
    http_headers = row.get("http_headers")
    http_prefix = (
        b"" if http_headers is None else http_headers.encode("latin-1") + b"\r\n\r\n"
    )
    return headers, (
        http_prefix if row["record_type"] == "revisit" else http_prefix + payload
    )
