"""Read and write WARC records, with support for skipping content blocks without reading them.

An uncompressed record is skipped using its Content-Length. A compressed record is a gzip member,
skipped using the length in its `sl` extra field. Only members without it must be decompressed.
"""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with one extra field, `sl`, holding the member's compressed and uncompressed sizes.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS_SUBFIELD = b"\x0c\x00sl\x08\x00"

_END_OF_HEADER = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_MAX_HEADER_BYTES = 1 << 24
_PEEK_BYTES = 1 << 10
_READ_BYTES = 1 << 16


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Format a WARC or HTTP header, omitting nulls and percent-encoding control characters."""
    lines = [
        first_line,
        *(f"{name}: {v}" for name, v in fields.items() if v is not None),
    ]
    escaped = (
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return "\r\n".join([*escaped, "\r\n"]).encode()


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores the member's length."""
    header = format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    record = b"".join([header, block, b"\r\n\r\n"])
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEADER_BYTES + len(deflated) + len(trailer)
    gzip_header = struct.pack(
        _MEMBER_HEADER_FORMAT,
        _GZIP_FEXTRA_PREFIX,
        _SKIP_LENGTHS_SUBFIELD,
        size,
        len(record),
    )
    return b"".join([gzip_header, deflated, trailer])


class Record:
    """A WARC record with a parsed header and a lazily read block.

    The block can only be read before advancing to the next record.

    Attributes:
        offset: File offset of the record, or of the gzip member that contains it.
        fields: Header fields keyed by lowercase name. Repeated fields are joined with commas.
    """

    def __init__(self, stream: "_Stream", offset: int) -> None:
        version, self.fields = _parse_header(stream.read_header(_MAX_HEADER_BYTES))
        length = self.fields.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdecimal():
            raise ValueError(f"no WARC record at offset {offset}")
        self.offset = offset
        self.length = self.unread = int(length)
        self._stream = stream
        self._http: tuple[int | None, dict[str, str]] | None = None

    def http_header(self) -> tuple[int | None, dict[str, str]]:
        """Return the HTTP status and header fields, or `(None, {})` for a non-HTTP block."""
        if self._http is None:
            self._http = None, {}
            if (
                self.fields.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                header = self._stream.read_header(min(self.unread, _MAX_HEADER_BYTES))
                self.unread -= len(header)
                first_line, fields = _parse_header(header)
                status = re.match(r"HTTP/\S+ +([0-9]{3})", first_line)
                self._http = status and int(status[1]), fields
        return self._http

    def payload(self) -> bytes:
        """Return the block, or the body of its HTTP message. Content-Encoding is not decoded."""
        _, fields = self.http_header()
        body, self.unread = self._stream.read(self.unread), 0
        return (
            _decode_chunked_body(body)
            if fields.get("transfer-encoding") == "chunked"
            else body
        )


def read_records(
    file: BinaryIO, start: int = 0, end: float = float("inf")
) -> Iterator[Record]:
    """Yield the records that start in a byte range, skipping forward from the file's first record.

    Scanning for a record boundary instead could match inside a payload that is itself an archive.
    A gzip file without skip lengths is not splittable, so its first range reads the whole file.
    """
    prefix = file.read(_MEMBER_HEADER_BYTES)
    if not prefix.startswith(_GZIP_MAGIC):
        for record in _read_stream_records(_Stream(file, 0)):
            if record.offset >= end:
                return
            if record.offset >= start:
                yield record
    elif _parse_member_size(prefix):
        yield from _read_compressed_records(file, start, end)
    elif start == 0:
        yield from _read_compressed_records(file, 0, float("inf"))


def _read_compressed_records(
    file: BinaryIO, start: int, end: float
) -> Iterator[Record]:
    offset, file_size = 0, file.seek(0, 2)
    while offset < min(end, file_size):
        file.seek(offset)
        size = _parse_member_size(file.read(_MEMBER_HEADER_BYTES))
        if size and offset + size > file_size:
            raise ValueError(f"the record at offset {offset} is cut short")
        if not size:
            member = _GzipMemberReader(file, offset)
            yield from (
                record for record in _read_stream_records(member) if offset >= start
            )
            size = member.end - offset
        elif offset >= start:
            yield Record(_GzipMemberReader(file, offset), offset)
        offset += size


def _parse_member_size(gzip_header: bytes) -> int | None:
    flags, extra, size, _ = struct.unpack(
        _MEMBER_HEADER_FORMAT, gzip_header.ljust(_MEMBER_HEADER_BYTES)
    )
    return (
        size
        if (flags, extra) == (_GZIP_FEXTRA_PREFIX, _SKIP_LENGTHS_SUBFIELD)
        else None
    )


def _read_stream_records(stream: "_Stream") -> Iterator[Record]:
    while stream.skip_blank_lines():
        record = Record(stream, stream.offset)
        yield record
        stream.skip(record.unread)


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    first_line, *lines = unfolded.split("\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not validly chunked.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    size_pattern = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
    chunks, offset = [], 0
    while offset < len(body) and (match := size_pattern.match(body, offset)):
        size = int(match[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunks.append(body[match.end() : match.end() + size])
        offset = match.end() + size + 2
    return body


class _Stream:
    """Buffered reader for an uncompressed file, starting at a given offset."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        file.seek(offset)
        self._file = file
        self._held = bytearray()

    @property
    def offset(self) -> int:
        return self._file.tell() - len(self._held)

    def skip_blank_lines(self) -> bool:
        """Advance to the next record and return whether one exists."""
        while True:
            self._held = self._held.lstrip(b"\r\n")
            if self._held or not self._fill(_PEEK_BYTES):
                return bool(self._held)

    def read_header(self, max_bytes: int) -> bytes:
        """Read through the next blank line, up to `max_bytes` bytes."""
        while not (match := _END_OF_HEADER.search(self._held, 0, max_bytes)):
            if len(self._held) >= max_bytes or not self._fill(
                max(_PEEK_BYTES, len(self._held))
            ):
                return self.read(max_bytes)
        return self.read(match.end())

    def read(self, size: int) -> bytes:
        while len(self._held) < size:
            if not self._fill(size - len(self._held) + _PEEK_BYTES):
                raise ValueError(
                    f"the record at or before offset {self.offset} is cut short"
                )
        data = bytes(self._held[:size])
        del self._held[:size]
        return data

    def skip(self, size: int) -> None:
        if size > len(self._held):
            # Read the last byte to detect a truncated file.
            self._file.seek(self.offset + size - 1)
            self._held, size = bytearray(), 1
        self.read(size)

    def _fill(self, size: int) -> bool:
        self._held += (data := self._file.read(size))
        return bool(data)


class _GzipMemberReader(_Stream):
    """Reader that decompresses a single gzip member on demand."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        super().__init__(file, offset)
        self._start = offset
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    @property
    def offset(self) -> int:
        return self._start

    @property
    def end(self) -> int:
        """Offset of the next member. Valid only after this member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)

    def skip(self, size: int) -> None:
        for skipped in range(0, size, _READ_BYTES):
            self.read(min(_READ_BYTES, size - skipped))

    def _fill(self, size: int) -> bool:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(size, _READ_BYTES)
            )
            if data := self._inflater.decompress(compressed, size):
                self._held += data
                return True
            if not compressed:
                raise ValueError(f"the record at offset {self._start} is cut short")
        return False
