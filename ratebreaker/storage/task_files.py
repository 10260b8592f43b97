"""File access from Python tasks, on any file system supported by Arrow."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to an Arrow file system and the path within it."""
    return (
        fs.FileSystem.from_uri(uri)
        if urlsplit(uri).scheme
        else (fs.LocalFileSystem(), uri)
    )
