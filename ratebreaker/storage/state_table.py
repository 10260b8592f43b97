"""Current-state table with one row per breaker."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.operators.state import (
    VERSION_BY_WINDOW,
    get_latest_records,
    filter_unexpired,
)
from ratebreaker.storage.commits import Commit, CommitFolder, ConcurrentWriteError

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_PRECEDENCE = "_seniority"
_MAX_ATTEMPTS = 10


class StateTable(CommitFolder):
    """A merge-on-read table with one row per `id`, maintained by conditional upserts.

    A row replaces the stored one only if its `version` is strictly greater, so stale and
    duplicate writes are ignored and replaying a micro-batch is idempotent. An upsert writes only
    the changed rows, and readers merge them into the latest snapshot. After `max_changes` upserts
    the next one compacts them into a new snapshot, which keeps reads fast without rewriting the
    whole table on every trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        version: Sequence[Column | str] = VERSION_BY_WINDOW,
        max_changes: int = 20,
    ) -> None:
        super().__init__(spark, path)
        self.version = version
        self.max_changes = max_changes
        self._live: list[Commit] = []

    def upsert(self, updates_df: DataFrame) -> None:
        """Atomically insert new ids and replace rows that have an older version.

        If another job commits first, retry on top of its commit, for up to ten attempts in total.
        """
        _retry_on_conflict(lambda: self._upsert_onto(self._live_commits(), updates_df))

    def purge_expired(self, as_of: int) -> None:
        """Write a snapshot without the rows that have expired by `as_of` (epoch seconds)."""

        def purge() -> None:
            commits = self._live_commits() or [self.latest()]
            self._replace(
                commits,
                filter_unexpired(self._winners(self._stored_rows(commits)), as_of),
            )

        _retry_on_conflict(purge)

    def leftovers(self) -> list[str]:
        """Return the snapshot and change directories that the current state no longer uses."""
        commits = self._live_commits() or [self.latest()]
        return self.paths([_SNAPSHOT, _CHANGES], before=commits[0].number)

    def read(self) -> DataFrame:
        """Read the full state as of the latest commit, including expired rows."""
        commits = self._live_commits() or [self.latest()]
        df = self._stored_rows(commits)
        return (self._winners(df) if len(commits) > 1 else df).drop(_PRECEDENCE)

    def _upsert_onto(self, commits: list[Commit], updates_df: DataFrame) -> None:
        number = commits[-1].number + 1 if commits else 0
        updates_df = updates_df.withColumn(_PRECEDENCE, F.lit(-number).cast("bigint"))
        if len(commits) > self.max_changes:
            self._replace(
                commits,
                self._winners(updates_df.unionByName(self._stored_rows(commits))),
            )
        else:
            with self.transaction(number) as transaction:
                transaction.write(
                    _CHANGES if commits else _SNAPSHOT, self._winners(updates_df)
                )

    def _replace(self, commits: list[Commit], snapshot_df: DataFrame) -> None:
        with self.transaction(commits[-1].number + 1) as transaction:
            transaction.write(_SNAPSHOT, snapshot_df)
        # Readers may still be using the snapshot that was just replaced, but not older ones.
        self.discard([_SNAPSHOT, _CHANGES], before=commits[0].number)

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, ["id"], [*self.version, _PRECEDENCE])

    def _live_commits(self) -> list[Commit]:
        """Return the latest snapshot commit and all subsequent change commits.

        The commit log is listed only once, so the cost per trigger does not grow with its length.
        """
        if not self._live:
            newest_first = map(self.find, reversed(self.numbers()))
            snapshot = next(
                (entry for entry in newest_first if _SNAPSHOT in entry.schemas), None
            )
            self._live = [snapshot] if snapshot else []
        while self._live and (commit := self.find(self._live[-1].number + 1)):
            self._live = (
                [commit] if _SNAPSHOT in commit.schemas else [*self._live, commit]
            )
        return self._live

    def _stored_rows(self, commits: list[Commit]) -> DataFrame:
        snapshot, *changes = commits
        paths = [snapshot.location(_SNAPSHOT).path]
        paths += [commit.location(_CHANGES).path for commit in changes]
        return self.spark.read.schema(snapshot.schemas[_SNAPSHOT]).parquet(*paths)


def _retry_on_conflict(commit_fn: Callable[[], None]) -> None:
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(ConcurrentWriteError):
            return commit_fn()
    commit_fn()
