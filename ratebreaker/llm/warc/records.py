"""Serialize and parse WARC records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field stores the member's compressed and uncompressed sizes.
_SIZED_MEMBER_HEADER = struct.Struct("<4s6x6sII")
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_MEMBER_TRAILER = struct.Struct("<II")
_MAX_LINE_BYTES = 16 << 20


class CorruptArchive(ValueError):
    """Raised when an archive is truncated or contains invalid WARC records."""


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, percent-encoding control characters in its headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        _escape_control_chars(f"{name}: {value}") for name, value in fields.items()
    ]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    deflated = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    size = _SIZED_MEMBER_HEADER.size + len(deflated) + _MEMBER_TRAILER.size
    gzip_header = _SIZED_MEMBER_HEADER.pack(
        _WITH_EXTRA_FIELD, _SKIP_LENGTHS, size, len(record)
    )
    return (
        gzip_header + deflated + _MEMBER_TRAILER.pack(zlib.crc32(record), len(record))
    )


def read_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers (with lowercase names) and block of each record matching `predicate`.

    Headers are parsed first. Unneeded blocks are skipped with a seek in uncompressed files and in
    gzip members that declare their size. Other members must be decompressed to find their end.
    """
    file_size = file.seek(0, io.SEEK_END)
    position = file.seek(0)
    while position < file_size:
        prefix = file.read(_SIZED_MEMBER_HEADER.size).ljust(_SIZED_MEMBER_HEADER.size)
        magic, extra_field, member_size, _ = _SIZED_MEMBER_HEADER.unpack(prefix)
        file.seek(position)
        stream = gzip.GzipFile(fileobj=file) if magic.startswith(_GZIP_MAGIC) else file
        if (magic, extra_field) != (
            _WITH_EXTRA_FIELD,
            _SKIP_LENGTHS,
        ) or not member_size:
            yield from _read_sequentially(stream, predicate, include_blocks)
            return
        if position + member_size > file_size:
            raise CorruptArchive("the last record is cut off")
        headers = _read_headers(stream)
        if headers and predicate(headers):
            yield headers, _read_block(stream, headers) if include_blocks else None
        position = file.seek(position + member_size)


def split_http(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP headers (None if not an HTTP message) and raw payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    http_headers, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(payload)


def payload_digest(payload: bytes) -> str:
    """Compute the WARC-Payload-Digest value in the conventional Base32 SHA-1 format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_control_chars(line: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)


def _read_sequentially(
    stream: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    while headers := _read_headers(stream):
        is_match, block = predicate(headers), None
        if is_match and include_blocks:
            block = _read_block(stream, headers)
        elif length := int(headers["content-length"]):
            stream.seek(length - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise CorruptArchive("the last record is cut off")
        if is_match:
            yield headers, block


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchive(f"a record begins with {line[:20]!r}")
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchive("a record has no valid Content-Length")
    return headers


def _read_block(stream: BinaryIO, headers: Headers) -> bytes:
    length = int(headers["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise CorruptArchive("the last record is cut off")
    return block
