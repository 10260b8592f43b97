"""File-based connector for `ExternalSink` that writes to a shared directory and needs no server.

Use it for dry runs or as a reference implementation for real connectors. Output is append-only.
Readers that select the latest row per id are unaffected by stale writes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ratebreaker.sinks.external import Send
from ratebreaker.storage.files import Location
from ratebreaker.storage.task_files import resolve_filesystem

CONNECT = f"{__name__}:connect"


@contextmanager
def connect(folder: str) -> Iterator[Send]:
    """Yield a function that writes rows to a new JSON Lines file, committed on successful exit."""
    file_system, root = resolve_filesystem(folder)
    file_system.create_dir(root)
    file_name = f"{uuid.uuid4().hex}.json"
    with file_system.open_output_stream(f"{root}/_{file_name}") as file:
        yield lambda rows: file.write(
            "".join(f"{json.dumps(row)}\n" for row in rows).encode()
        )
    file_system.move(f"{root}/_{file_name}", f"{root}/{file_name}")


def read_delivered_rows(folder: Location, schema: str) -> DataFrame:
    """Read all rows delivered to `folder`, including duplicates."""
    return folder.spark.read.schema(schema).json(
        [folder.path] if folder.exists() else []
    )
