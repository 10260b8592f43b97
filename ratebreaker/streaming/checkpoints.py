"""Read the metadata that a streaming query checkpoints before running each micro-batch."""

from __future__ import annotations

import json
from urllib.parse import unquote

from ratebreaker.storage.files import Location


def get_late_event_watermark(checkpoint: Location, batch_id: int) -> int:
    """Return a batch's late-event watermark in epoch milliseconds, or 0 if none is set.

    This is the previous batch's state eviction watermark. Windows up to it accept no more rows.
    """
    return (
        _read_offsets(checkpoint, batch_id - 1)[0]["batchWatermarkMs"]
        if batch_id
        else 0
    )


def get_batch_files(checkpoint: Location, batch_id: int) -> list[str]:
    """Return a batch's input file paths. The query must have a single file source."""
    end_offset = _read_offsets(checkpoint, batch_id)[1]["logOffset"]
    start_offset = (
        _read_offsets(checkpoint, batch_id - 1)[1]["logOffset"] + 1 if batch_id else 0
    )
    paths = []
    for offset in range(start_offset, end_offset + 1):
        log_file = checkpoint / f"sources/0/{offset}"
        entries = _entries(
            log_file
            if log_file.exists()
            else checkpoint / f"sources/0/{offset}.compact"
        )
        paths += [
            unquote(entry["path"]) for entry in entries if entry["batchId"] == offset
        ]
    return paths


def _read_offsets(checkpoint: Location, batch_id: int) -> list[dict]:
    return _entries(checkpoint / f"offsets/{batch_id}")


def _entries(log_file: Location) -> list[dict]:
    _version, *lines = log_file.read_text().splitlines()
    return [json.loads(line) for line in lines]
