"""Serialize and parse WARC 1.1 records (ISO 28500).

Each record is written as one gzip member, with the member's size in the ``sl`` extra field that
archiving tools use for skipping. This lets a reader decompress the headers and seek past the rest.
Uncompressed archives and archives without that field can also be read.
"""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, ``sl``, excluding that field's 8-byte payload.
_GZIP_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_MEMBER_HEADER_BYTES = 24
_MEMBER_TRAILER_BYTES = 8
_LINE_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})
_HEADER_BUFFER_BYTES = 512


@dataclass
class Record:
    """A record's headers, keyed by lowercase name, and a stream positioned at its content block."""

    headers: dict[str, str]
    stream: BinaryIO
    owns_stream: bool = False

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, before advancing to the next record."""
        size = int(self.headers["content-length"])
        # Read the gzip member to the end so that its checksum is verified.
        block = (
            self.stream.read()[:size] if self.owns_stream else self.stream.read(size)
        )
        if len(block) < size:
            raise EOFError("the last record is cut off")
        return block


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member. Line breaks in headers are percent-encoded."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".translate(_LINE_BREAKS) for name, value in fields.items()
    ]
    record = b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)
    compressor = zlib.compressobj(compression_level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    member_size = _MEMBER_HEADER_BYTES + len(body) + _MEMBER_TRAILER_BYTES
    header = _GZIP_MEMBER_PREFIX + struct.pack("<II", member_size, len(record))
    return header + body + struct.pack("<II", zlib.crc32(record), len(record))


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records in a seekable file, skipping content blocks the caller does not read."""
    while True:
        start = file.tell()
        prefix = file.read(_MEMBER_HEADER_BYTES)
        file.seek(start)
        if (prefix[:4], prefix[10:16]) != (
            _GZIP_MEMBER_PREFIX[:4],
            _GZIP_MEMBER_PREFIX[10:],
        ):
            break
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BUFFER_BYTES)
        yield Record(_read_headers(member), member, owns_stream=True)
        _skip_to_record_end(file, start + int.from_bytes(prefix[16:20], "little"))

    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )
    while headers := _read_headers(stream):
        end = stream.tell() + int(headers["content-length"])
        yield Record(headers, stream)
        _skip_to_record_end(stream, end)


def _skip_to_record_end(stream: BinaryIO, end: int) -> None:
    """Seek to the end of a record, raising ``EOFError`` if the file is truncated."""
    if stream.tell() != end:
        stream.seek(end - 1)
        if not stream.read(1):
            raise EOFError("the last record is cut off")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, joining repeated ones with commas. Return ``{}`` at EOF."""
    version = next((line for line in stream if not line.isspace()), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:40]!r}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return headers


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise EOFError("the last record is cut off")
        buffer[: len(data)] = data
        return len(data)
