"""Executor-side I/O for a single WARC file (ISO 28500): write it, split it into gzip members, and read a member."""

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

INDEX_SUFFIX = ".idx"
GZIP_FORMAT = zlib.MAX_WBITS | 16

_BLANK_LINE = b"\r\n\r\n"
# Some servers end header lines with LF instead of CRLF, and crawlers store responses verbatim.
_HTTP_HEAD_END = re.compile(rb"\n\r?\n")
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(Exception):
    """Raised when an archive contains a malformed or truncated record."""


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks never expose a partial file."""
    filesystem, target_path = locate(path)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f"_draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null fields and percent-encoding line breaks in values."""
    newline_escapes = {ord("\r"): "%0D", ord("\n"): "%0A"}
    lines = [
        f"{name}: {value}".translate(newline_escapes)
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with its version")
    raw_header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n") or len(raw_header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
        raw_header += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no length")
    return bytes(raw_header + line), fields


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member, buffering only one compressed record at a time."""
    while header := _read_header(stream):
        raw_header, fields = header
        compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
        parts = [compressor.compress(raw_header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("the last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def split_into_members(
    source: str, target: str, level: int
) -> tuple[int, int, str | None]:
    """Rewrite ``source`` to ``target`` in a single pass, with one gzip member per record and a sidecar index.

    Returns the record count, the bytes written, and the error message if corruption stopped the read (otherwise None).
    """
    filesystem, path = locate(source)
    record_count, offset, error_message = 0, 0, None
    with (
        io.BufferedReader(
            filesystem.open_input_stream(path, compression=None), _CHUNK_BYTES
        ) as raw,
        new_file(target + INDEX_SUFFIX) as index,
        new_file(target) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        try:
            for fields, member in _members(stream, level):
                entry = {
                    "archive": posixpath.basename(target),
                    "offset": offset,
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return record_count, offset, error_message


def read_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its header fields and payload. For HTTP messages, the payload is the raw body."""
    stream = io.BytesIO(zlib.decompress(member, GZIP_FORMAT))
    _, fields = _read_header(stream)
    block = stream.read(int(fields["content-length"]))
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, block
    header_end = _HTTP_HEAD_END.search(block)
    return fields, block[header_end.end() :] if header_end else b""
