"""Builders for test tables and streams. Times are epoch microseconds unless named otherwise."""

from __future__ import annotations

import itertools
import json
import os
import time
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratebreaker.functions.time import MICROS
from ratebreaker.sources.streams import FileSource
from ratebreaker.sources.tables import SCHEMAS, table_path
from ratebreaker.streaming.job import RunOptions, StreamJob
from ratebreaker.streaming.start_position import EARLIEST

# 2025-03-03 00:00:00 UTC in epoch seconds.
START = 1_740_960_000

DRAIN = RunOptions(EARLIEST, state_partitions=2, idle_batches=False)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_record_ids = itertools.count(1)


def at(seconds: float) -> int:
    """Return the timestamp that is `seconds` after `START`."""
    return START * MICROS + round(seconds * MICROS)


def make_record(token: str | None, seconds: float, **overrides: object) -> dict:
    """Build a well-formed device record with no fetch lag. A `None` token omits `device_token`."""
    message = (
        {"data": ["ping"]}
        if token is None
        else {"device_token": token, "data": ["ping"]}
    )
    return {
        "record_id": next(_record_ids),
        "shard": "shard-0",
        "sender_key": f"sender-{token}",
        "event_time": at(seconds),
        "fetched_at": at(seconds),
        "payload": json.dumps(message, separators=(",", ":")),
        **overrides,
    }


def parse_token(row: dict) -> str | None:
    """Extract a record's device token using Python's JSON parser."""
    try:
        token = json.loads(row["payload"])["device_token"]
    except (TypeError, ValueError, KeyError):
        return None
    if token is None or isinstance(token, str):
        return token
    return json.dumps(token, separators=(",", ":"), ensure_ascii=False)


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    columns = dict(column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable, table: str = "stream_records"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


@cache
def load_records(data_dir: str) -> list[dict]:
    table = pq.read_table(table_path(data_dir, "stream_records"))
    target_types = {
        f.name: pa.int64() if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    return table.cast(pa.schema(target_types)).to_pylist()


def window_of(row: dict, seconds: int = 600) -> int:
    """Return the start, in epoch seconds, of the tumbling window containing `fetched_at`."""
    return row["fetched_at"] // (seconds * MICROS) * seconds


def count_by_token_and_window(
    rows: Iterable[dict], seconds: int = 600
) -> Counter[tuple[str, int]]:
    """Count records per token and window, skipping those without a token."""
    keys = ((parse_token(row), window_of(row, seconds)) for row in rows)
    return Counter(key for key in keys if key[0] is not None)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions (default: all columns) as sorted tuples, nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class MicroBatchSource:
    """A file-based streaming source that reads each delivered batch as one micro-batch."""

    def __init__(self, folder: Path, table: str = "stream_records") -> None:
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.source = FileSource(str(folder), files_per_trigger=1)
        self._stamps = itertools.count(int(time.time()))

    def deliver(self, *batches: Iterable[dict | tuple]) -> None:
        for rows in batches:
            mtime = next(self._stamps)
            temp_path = self.folder / ".draft"
            pq.write_table(make_arrow_table(self.table, rows), temp_path)
            os.utime(temp_path, (mtime, mtime))
            temp_path.rename(self.folder / f"{mtime}.parquet")

    def feed(self, job: StreamJob, *batches: Iterable[dict | tuple]) -> None:
        """Write the batches and run the job until it has consumed them."""
        self.deliver(*batches)
        job.run(self.source, DRAIN)
