"""Serialize and parse WARC 1.1 records (ISO 28500), one record at a time.

Each record is a separate gzip member whose header stores the member's length in the conventional
``sl`` extra field. This lets a reader decompress only a record's headers and seek past the rest.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_DEFLATED_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME = re.compile(r"[\w.-]+", re.ASCII)


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def encode_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member. Control characters in header values are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": str(len(block))}.items():
        if not _FIELD_NAME.fullmatch(name):
            raise WarcError(f"{name!r} cannot be the name of a header")
        lines.append(
            f"{name}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value)}"
        )
    record = b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])
    deflater = zlib.compressobj(compression_level, wbits=-15)
    body = deflater.compress(record) + deflater.flush()
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_size = struct.calcsize(_MEMBER_HEADER_FORMAT) + len(body) + len(trailer)
    header = (_DEFLATED_WITH_EXTRA, _SKIP_LENGTHS_FIELD, member_size, len(record))
    return struct.pack(_MEMBER_HEADER_FORMAT, *header) + body + trailer


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        self.inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(4096)
            if data := self.inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise WarcError("The archive ends inside a record")
        return 0


@dataclass
class Record:
    """A WARC record with parsed headers, keyed by lowercase name, and a lazily read content block."""

    fields: dict[str, str]
    length: int
    stream: BinaryIO
    is_read: bool = False

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, before advancing to the next record."""
        block, self.is_read = self.stream.read(self.length), True
        self._check_end()
        return block

    def skip_block(self) -> None:
        """Seek past the content block without loading it into memory."""
        self.stream.seek(self.length, io.SEEK_CUR)
        self._check_end()

    def _check_end(self) -> None:
        if self.stream.read(4) != b"\r\n\r\n":
            raise WarcError("A record does not end where its Content-Length says")


def _read_headers(stream: BinaryIO) -> Record | None:
    version = stream.readline(16)
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcError(f"Expected a record, but found {version!r}")
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise WarcError("A record has no Content-Length")
    return Record(fields, int(fields.pop("content-length")), stream)


def _parse_member_size(header: bytes) -> int | None:
    """Return the member size from a gzip header's ``sl`` extra field, or None if it is absent."""
    if len(header) < struct.calcsize(_MEMBER_HEADER_FORMAT):
        return None
    magic, extra_field, member_size, _ = struct.unpack(_MEMBER_HEADER_FORMAT, header)
    return (
        member_size
        if (magic, extra_field) == (_DEFLATED_WITH_EXTRA, _SKIP_LENGTHS_FIELD)
        else None
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, skipping any content blocks left unread."""
    file_size, position = file.seek(0, io.SEEK_END), 0
    while True:
        file.seek(position)
        header = file.read(struct.calcsize(_MEMBER_HEADER_FORMAT))
        file.seek(position)
        if not (member_size := _parse_member_size(header)):
            break
        position += member_size
        if position > file_size:
            raise WarcError("The archive ends inside a record")
        if record := _read_headers(io.BufferedReader(_GzipMember(file), 512)):
            yield record

    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    )
    while record := _read_headers(stream):
        yield record
        if not record.is_read:
            record.skip_block()
