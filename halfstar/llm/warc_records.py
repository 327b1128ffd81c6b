"""Encode and parse WARC 1.1 records (ISO 28500) stored as one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 16 << 10
MAX_HEADER_BYTES = 16 << 20
COMPRESSION_LEVEL = 4

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class FramingError(ValueError):
    """Raised when a gzip member does not contain exactly one complete record."""


@dataclass
class Record:
    """A WARC record with the file offset and size of its gzip member. Header names are lowercase."""

    offset: int
    size: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the conventional WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(digest: str) -> tuple[str, bytes]:
    """Parse a labelled base32 or hex digest into its algorithm and bytes. Raise ``ValueError`` if it is invalid."""
    label, _, value = digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise ValueError(f"unknown digest algorithm {label!r}")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest and omitting None-valued headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE,
        COMPRESSION_LEVEL,
        _GZIP_WINDOW,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream records from a file sequentially, keeping one in memory at a time.

    A corrupt member yields a record with ``error`` set, and reading resumes at the next gzip header.
    """
    offset, pending = 0, b""
    while pending := pending or file.read(READ_BYTES):
        member = _GzipMember(file, pending)
        record = Record(offset)
        try:
            _populate_record(record, io.BufferedReader(member, READ_BYTES))
            offset, pending = offset + member.size, member.rest
        except (FramingError, zlib.error) as error:
            record.error = str(error)
            offset, pending = _seek_member(file, offset + 1), b""
        record.size = offset - record.offset
        yield record


class _GzipMember(io.RawIOBase):
    """A readable stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, pending: bytes):
        self._file = file
        self._pending = pending
        self._taken = len(pending)
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    @property
    def rest(self) -> bytes:
        """The bytes read from the file past the end of this member."""
        return self._inflater.unused_data

    @property
    def size(self) -> int:
        """The member's compressed size in bytes. Only valid once the member has been fully read."""
        return self._taken - len(self.rest)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            if not self._pending:
                self._pending = self._file.read(READ_BYTES)
                self._taken += len(self._pending)
                if not self._pending:
                    raise FramingError("the file ends inside a gzip member")
            data = self._inflater.decompress(self._pending, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


def _populate_record(record: Record, member: BinaryIO) -> None:
    record.headers = _parse_headers(_read_head(member))
    length = record.headers.get("content-length", "")
    if not length.isdecimal():
        raise FramingError("no valid Content-Length")
    block = _read_exactly(member, int(length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise FramingError("the gzip member does not end where Content-Length says")
    record.payload = block
    if record.headers.get("content-type", "").startswith("application/http"):
        http_head, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_headers(http_head)
    record.error = _get_digest_error(record.headers, "warc-block-digest", block)
    # Skip revisit and truncated records: their payload digest covers content stored elsewhere or not at all.
    if (
        record.headers.get("warc-type") != "revisit"
        and "warc-truncated" not in record.headers
    ):
        record.error = record.error or _get_digest_error(
            record.headers, "warc-payload-digest", record.payload
        )


def _read_head(member: BinaryIO) -> bytes:
    head = bytearray(member.read(len(b"WARC/")))
    if head != b"WARC/":
        raise FramingError("not a WARC record")
    while not head.endswith(_BLANK_LINE):
        line = member.readline(MAX_HEADER_BYTES - len(head))
        if not line:
            raise FramingError("the headers do not end")
        head += line
    return bytes(head)


def _read_exactly(member: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length cannot allocate memory beyond the actual data."""
    chunks = []
    while length:
        chunks.append(member.read(min(length, 64 * READ_BYTES)))
        if not chunks[-1]:
            raise FramingError("the block is shorter than its Content-Length")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def _get_digest_error(headers: Mapping[str, str], name: str, data: bytes) -> str | None:
    if name not in headers:
        return None
    try:
        algorithm, expected_digest = parse_digest(headers[name])
    except ValueError:
        return f"{name} is unreadable"
    return (
        None
        if hashlib.new(algorithm, data).digest() == expected_digest
        else f"{name} does not match"
    )


def _seek_member(file: BinaryIO, offset: int) -> int:
    """Seek to the first gzip header at or after ``offset``, or to EOF if there is none, and return the position."""
    while True:
        file.seek(offset)
        chunk = file.read(READ_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < READ_BYTES:
            return file.seek(offset + (magic_index if magic_index >= 0 else len(chunk)))
        offset += len(chunk) - len(_GZIP_MAGIC) + 1
