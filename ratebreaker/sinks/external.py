"""Executor-side sink that sends rows to a key-value store, queue or remote function."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row

from ratebreaker.config import InvalidSettings, require_positive
from ratebreaker.storage.shipping import ship_library

Send = Callable[[list[dict[str, Any]]], None]


@dataclass(frozen=True)
class ExternalSink:
    """Sink that sends rows in chunks using a caller-supplied connection factory.

    Delivery is at-least-once: a retried task or replayed micro-batch resends its rows. Errors
    fail the task and eventually the job, so rows are never silently dropped.

    Attributes:
        connect: Opens a connection on an executor and yields a function that sends one chunk.
        connections: Maximum number of concurrent connections to the external system.
        chunk_rows: Maximum number of rows per call.
    """

    connect: Callable[[], AbstractContextManager[Send]]
    connections: int = 16
    chunk_rows: int = 100

    def __post_init__(self) -> None:
        require_positive(connections=self.connections, chunk_rows=self.chunk_rows)

    @classmethod
    def named(cls, factory_name: str, *args: str) -> ExternalSink:
        """Create a sink that connects by calling the `module:function` factory with `args`.

        The module must also be importable on the executors.
        """
        try:
            return cls(partial(pkgutil.resolve_name(factory_name), *args))
        except (ImportError, AttributeError, TypeError, ValueError) as error:
            raise InvalidSettings(
                f"{factory_name!r} names no function: {error}"
            ) from error

    def deliver(self, df: DataFrame) -> None:
        """Send all rows. Rows with the same `id` share a connection, ordered by `window_begin`."""
        ship_library(df.sparkSession)
        partitioned_df = df.repartition(self.connections, "id")
        partitioned_df.sortWithinPartitions("window_begin").foreachPartition(
            self._send_all
        )

    def _send_all(self, rows: Iterator[Row]) -> None:
        chunk = list(islice(rows, self.chunk_rows))
        if not chunk:
            return
        with self.connect() as send:
            while chunk:
                send([row.asDict() for row in chunk])
                chunk = list(islice(rows, self.chunk_rows))
