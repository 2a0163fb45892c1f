"""Split a web archive (WARC), plain or gzipped per record, into records, tolerating corruption."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = rb"WARC/1\.[01]\r\n"
_MEMBER_START = re.compile(re.escape(_GZIP_MAGIC))
_RECORD_START = re.compile(_MEMBER_START.pattern + b"|" + _VERSION_PATTERN)
_HEADER = re.compile(_VERSION_PATTERN + rb"(?:[^\r\n]++\r\n)*+\r\n")
_TRAILER = b"\r\n\r\n"

_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A byte range of the stored archive: one record, or unreadable data between records."""

    offset: int
    length: int
    readable: bool
    record_id: str | None = None
    target_uri: str | None = None


def split_records(archive: memoryview) -> Iterator[Record]:
    """Yield ranges covering every byte once, resuming at the next record after corrupt data."""
    # Gzip stores incompressible data verbatim, which must not be mistaken for a plain record.
    first_match = _RECORD_START.search(archive)
    start_pattern = (
        _MEMBER_START
        if first_match and first_match[0] == _GZIP_MAGIC
        else _RECORD_START
    )
    offset = 0
    while offset < len(archive):
        starts = (match.start() for match in start_pattern.finditer(archive, offset))
        record = next(
            filter(None, (_parse_record_at(archive, start) for start in starts)), None
        )
        resume_offset = record.offset if record else len(archive)
        if resume_offset > offset:
            yield Record(offset, resume_offset - offset, readable=False)
        if record is None:
            return
        yield record
        offset = record.offset + record.length


def _parse_record_at(archive: memoryview, offset: int) -> Record | None:
    remaining = archive[offset:]
    is_gzipped = remaining[: len(_GZIP_MAGIC)] == _GZIP_MAGIC
    prefix, length = (
        _inflate(remaining) if is_gzipped else (remaining[:_MAX_HEADER_BYTES], 0)
    )
    if not (match := _HEADER.match(prefix)):
        return None
    header = bytes(match[0])
    if not is_gzipped:
        content_length = _get_header_field(header, b"Content-Length") or ""
        if not re.fullmatch("[0-9]{1,18}", content_length):
            return None
        length = len(header) + int(content_length) + len(_TRAILER)
        if remaining[length - len(_TRAILER) : length] != _TRAILER:
            return None
    fields = _get_header_field(header, b"WARC-Record-ID"), _get_header_field(
        header, b"WARC-Target-URI"
    )
    return Record(offset, length, True, *fields)


def _inflate(compressed: memoryview) -> tuple[bytes, int]:
    """Return a gzip member's decompressed prefix and compressed length; ``(b"", 0)`` if corrupt."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    for offset in range(0, len(compressed), _INFLATE_CHUNK_BYTES):
        chunk = compressed[offset : offset + _INFLATE_CHUNK_BYTES]
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            break
        if decompressor.eof:
            return prefix, offset + len(chunk) - len(decompressor.unused_data)
    return b"", 0


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\n" + name + rb":([^\r]*)", header)
    return match and match[1].strip().decode(errors="replace")
