"""Serialize and parse WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 2**24
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
# A gzip header with one extra field, `sl`, holding the member's compressed and uncompressed sizes. Any gzip reader
# accepts it, and readers that support the field can skip the member without decompressing it.
_GZIP_HEADER_PREFIX = (
    b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sH", 12, b"sl", 8)
)
_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + 8


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters so they cannot split a header."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        "WARC/1.1",
        *(
            _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), field)
            for field in fields
        ),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + 2 * _LINE_END
    )


def gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _GZIP_HEADER_PREFIX
        + struct.pack("<II", _HEADER_BYTES + len(body), len(record))
        + body
    )


class Record:
    """A WARC record with parsed `headers` (names lowercased) and a content block that is read on demand."""

    def __init__(self, stream: BinaryIO, version_line: bytes):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version_line[:40]!r}")
        self.headers: dict[str, str] = {}
        name = ""
        while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
            "\r\n"
        ):
            if line[0] in " \t" and name:
                self.headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                self.headers[name] = value.strip()
        if not line or not self.headers.get("content-length", "").isdecimal():
            raise ValueError(
                "a record's headers are cut off or have no valid Content-Length"
            )
        self._stream, self.n_unread = stream, int(self.headers["content-length"])

    def read_payload(self) -> bytes:
        """Return the content block, or just the raw body if the block is an HTTP message."""
        block = self._stream.read(self.n_unread)
        if len(block) < self.n_unread:
            raise ValueError("a record is cut off")
        self.n_unread = 0
        if not self.headers.get("content-type", "").startswith("application/http"):
            return block
        header_end = re.search(rb"\r?\n\r?\n", block)
        return block[header_end.end() :] if header_end else b""

    def skip_rest(self) -> None:
        self._stream.seek(self.n_unread, io.SEEK_CUR)
        if self._stream.readline(len(_LINE_END)) not in (_LINE_END, b"\n"):
            raise ValueError("a record is cut off or longer than its Content-Length")


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            record = Record(stream, line)
            yield record
            record.skip_rest()


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            if not compressed:
                raise ValueError("a gzip member is cut off")
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file. Advancing to the next record skips any unread payload.

    Skipping is a seek for uncompressed files and gzip members that declare their size. Other gzip data is decompressed.
    """
    position, file_size = 0, file.seek(0, io.SEEK_END)
    while position < file_size:
        file.seek(position)
        header = file.read(_HEADER_BYTES)
        file.seek(position)
        if not header.startswith(_GZIP_HEADER_PREFIX):
            yield from _iter_records(
                gzip.GzipFile(fileobj=file, mode="rb")
                if header[:2] == b"\x1f\x8b"
                else file
            )
            return
        compressed_size = int.from_bytes(
            header[len(_GZIP_HEADER_PREFIX) :][:4], "little"
        )
        if not len(header) < compressed_size <= file_size - position:
            raise ValueError("a gzip member is cut off")
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        record = Record(member, member.readline(_MAX_LINE_BYTES))
        yield record
        if not record.n_unread:
            # Read to the end of the member to verify its checksum.
            member.read()
        position += compressed_size
