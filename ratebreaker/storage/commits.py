"""Atomic writes for plain Parquet tables.

Each write goes to its own directory and becomes visible once a commit marker references it::

    <root>/0000000007-<random>/table=<name>/part-*.parquet
    <root>/_commits/0000000007

Nothing is overwritten, so readers never see a partial write, a failed write is never
referenced, and a job can read the table that it is about to replace.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratebreaker.session import session_settings
from ratebreaker.storage.files import Location, ManagedFolder

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class NoCommitsError(LookupError):
    """Raised when a table is read before its first commit."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already used the same commit number."""


@dataclass(frozen=True)
class Commit:
    """An atomic write of one or more tables, with their schemas and custom metadata (`notes`)."""

    number: int
    folder: Location
    schemas: dict[str, StructType]
    notes: dict[str, Any]

    def location(self, table: str) -> Location:
        """Return the directory containing a table's files."""
        return self.folder / _table_folder(table)

    def read(self, table: str) -> DataFrame:
        """Read the rows that this commit wrote to a table."""
        return read_commits([self], table)


class Transaction(Commit):
    """An in-progress commit. It can read its own writes to derive further tables."""

    def write(self, table: str, df: DataFrame, *partition_by: str) -> None:
        """Write one table."""
        self.location(table).write_parquet(df, *partition_by)
        self.schemas[table] = df.schema

    def split(
        self, df: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Write several tables in one pass over `df`.

        `destination` gives each row's target table, and `tables` maps table names to columns.
        """
        output_cols = dict.fromkeys(
            name for columns in tables.values() for name in columns
        )
        # A task sorts all its rows by table unless the concurrent writer limit exceeds the table count.
        with session_settings(
            df.sparkSession, {_MAX_FILE_WRITERS_KEY: str(len(tables) + 1)}
        ):
            self.folder.write_parquet(
                df.select(*output_cols, destination.alias("table")), "table"
            )
        for table, columns in tables.items():
            self.location(table).make_folder()
            self.schemas[table] = StructType([df.schema[name] for name in columns])

    def drop(self, table: str) -> None:
        """Drop an intermediate table written by this transaction."""
        del self.schemas[table]
        self.folder.remove(_table_folder(table))


class CommitFolder:
    """A log of numbered commits. Subclasses define how commits are combined into a table."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self._markers = self.root / "_commits"
        self._found: dict[int, Commit] = {}
        self._written: dict[int, ManagedFolder] = {}

    def numbers(self) -> list[int]:
        """Return all commit numbers in ascending order."""
        return [int(name) for name in self._markers.names("[0-9]*")]

    def find(self, number: int) -> Commit | None:
        """Return the completed commit with this number, or None. Requires no directory listing."""
        if number not in self._found and self._marker(number).exists():
            manifest = json.loads(self._marker(number).read_text())
            schemas = {
                name: StructType.fromJson(schema)
                for name, schema in manifest["tables"].items()
            }
            folder = self.root / manifest["folder"]
            self._found[number] = Commit(number, folder, schemas, manifest["notes"])
        return self._found.get(number)

    def paths(
        self, tables: Sequence[str], since: int = 0, before: float = math.inf
    ) -> list[str]:
        """Return the data directories of `tables` for commits in the range [`since`, `before`).

        The number of listing calls does not depend on the number of commits. A marker is read only
        when an interrupted write has left a second directory with the same commit number.
        """
        numbers = {number for number in self.numbers() if since <= number < before}
        attempts = Counter(map(_parse_commit_number, self.root.names("[0-9]*")))
        return [
            (self.root / folder / _table_folder(table)).path
            for table in tables
            for folder in self.root.folders_holding(_table_folder(table))
            if (number := _parse_commit_number(folder)) in numbers
            and (
                attempts[number] == 1 or self.find(number).folder.path.endswith(folder)
            )
        ]

    def latest(self) -> Commit:
        """Return the latest commit."""
        numbers = self.numbers()
        if not numbers:
            raise NoCommitsError(f"nothing has been committed to {self.root.path}")
        return self.find(numbers[-1])

    @contextmanager
    def transaction(self, number: int | None = None) -> Iterator[Transaction]:
        """Commit the block's table writes atomically, unless it raises.

        `number` defaults to the next number after the latest commit.
        """
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        folder = ManagedFolder(self.root, f"{number:010d}")
        transaction = Transaction(number, folder, schemas={}, notes={})
        yield transaction
        tables = {
            name: schema.jsonValue() for name, schema in transaction.schemas.items()
        }
        manifest = {"folder": folder.name, "tables": tables, "notes": transaction.notes}
        try:
            self._marker(number).create_text(json.dumps(manifest))
        except FileExistsError as exc:
            folder.remove()
            raise ConcurrentWriteError(
                f"commit {number} of {self.root.path} exists"
            ) from exc
        self._written[number] = folder

    def discard(self, tables: Sequence[str], before: int) -> None:
        """Delete the data of `tables` from older commits that are no longer read.

        Only commits written by this instance are affected. Those from earlier runs are retained.
        """
        self._found = {
            number: commit for number, commit in self._found.items() if number >= before
        }
        for number in [number for number in self._written if number < before]:
            folder = self._written.pop(number)
            for table in tables:
                folder.remove(_table_folder(table))

    def _marker(self, number: int) -> Location:
        return self._markers / f"{number:010d}"


def read_commits(commits: Sequence[Commit], table: str) -> DataFrame:
    """Read a table's rows from one or more commits in a single scan."""
    reader = commits[0].folder.spark.read.schema(commits[0].schemas[table])
    return reader.parquet(*(commit.location(table).path for commit in commits))


def _table_folder(table: str) -> str:
    return f"table={table}"


def _parse_commit_number(folder: str) -> int:
    return int(folder.partition("-")[0])
