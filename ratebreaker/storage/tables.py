"""Commit-based tables for three write modes: full overwrite, append and partition overwrite."""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebreaker.config import InvalidSettings
from ratebreaker.storage.commits import Commit, CommitFolder, Transaction

ROWS = "rows"

_SHAPE = "_shape"


class Snapshots(CommitFolder):
    """Tables that are fully replaced by each commit. Earlier snapshots remain readable."""

    def publish(self, df: DataFrame) -> DataFrame:
        """Commit `df` as the current snapshot and return the written rows."""
        with self.transaction() as transaction:
            transaction.write(ROWS, df)
        return transaction.read(ROWS)

    def read(self, table: str = ROWS) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.latest().read(table)


class BatchLog(CommitFolder):
    """Append-only tables with one commit per micro-batch, such as changelogs and outboxes."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch exactly once and return the committed rows with their `batch_id`."""
        existing_commit = self.find(batch_id)
        if existing_commit:
            # A stateful query saves its state only if the replayed batch is computed in full.
            df.write.format("noop").mode("append").save()
            return existing_commit.read(ROWS)
        batch_df = df.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
        with self.transaction(batch_id) as transaction:
            transaction.write(ROWS, batch_df)
        return transaction.read(ROWS)

    def read(self, table: str = ROWS, since: int = 0) -> DataFrame:
        """Read the batches from id `since` onward, excluding any committed after this call."""
        schema = self.latest().schemas[table]
        return self.spark.read.schema(schema).parquet(*self.paths([table], since))

    def read_if_any(self, table: str = ROWS) -> DataFrame | None:
        """Read an optional table, or return None if no batch has written to it."""
        paths = self.paths([table])
        return self.spark.read.parquet(*paths) if paths else None


class DayPartitionedTables(CommitFolder):
    """Tables partitioned by `day`. A commit replaces some partitions and retains the rest.

    Each commit records the path of every partition, so readers do not need earlier commits. `shape`
    holds the parameters the table was built with; a writer with different values is rejected.
    """

    DAY_COLUMN = "day"

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        shape: Mapping[str, int] | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._shape = dict(shape or {})

    def notes(self) -> dict:
        """Return the latest commit's metadata after validating `shape`. Empty for a new table."""
        metadata = self.latest().notes if self.numbers() else {}
        if metadata.get(_SHAPE, self._shape) != self._shape:
            raise InvalidSettings(
                f"{self.root.path} was built with {metadata[_SHAPE]} and cannot go on with "
                f"{self._shape}; use a new folder"
            )
        return metadata

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Start a transaction from the current partitions. Modify them with `replace_days`."""
        with self.transaction() as transaction:
            transaction.notes.update({**self.notes(), _SHAPE: self._shape})
            yield transaction

    def replace_days(
        self,
        transaction: Transaction,
        table: str,
        df: DataFrame,
        clear_days: Collection[date] = (),
    ) -> set[date]:
        """Clear `clear_days`, replace the partitions present in `df` and return the days written."""
        transaction.write(table, df, self.DAY_COLUMN)
        self.empty_days(transaction, table, clear_days)
        folder = transaction.location(table).path.removeprefix(f"{self.root.path}/")
        partition_names = transaction.location(table).names(f"{self.DAY_COLUMN}=*")
        paths_by_day = {
            name.partition("=")[2]: f"{folder}/{name}" for name in partition_names
        }
        transaction.notes[table].update(paths_by_day)
        return set(map(date.fromisoformat, paths_by_day))

    def empty_days(
        self, transaction: Transaction, table: str, days: Collection[date]
    ) -> None:
        """Remove the partitions for `days` from the table's metadata."""
        partitions = transaction.notes.get(table, {}).items()
        transaction.notes[table] = {
            day: path for day, path in partitions if date.fromisoformat(day) not in days
        }

    def day_folders(
        self, table: str = ROWS, as_of: Commit | None = None
    ) -> dict[date, str]:
        """Return each day's partition path as of the given commit (the latest by default)."""
        partitions = (as_of or self.latest()).notes[table].items()
        return {
            date.fromisoformat(day): (self.root / folder).path
            for day, folder in partitions
        }

    def read(
        self,
        table: str = ROWS,
        days: Collection[date] | None = None,
        as_of: Commit | None = None,
    ) -> DataFrame:
        """Read all partitions, or only those for `days` if given."""
        commit = as_of or self.latest()
        fields = [
            field for field in commit.schemas[table] if field.name != self.DAY_COLUMN
        ]
        paths_by_day = self.day_folders(table, commit)
        paths = [
            path for day, path in paths_by_day.items() if days is None or day in days
        ]
        return self.spark.read.schema(StructType(fields)).parquet(*paths)
