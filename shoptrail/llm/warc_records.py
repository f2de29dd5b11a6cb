"""Encode and parse WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n|\Z")
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 24
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A parsed WARC record. Header names are lowercased, and ``fault`` names any corruption."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    fault: str | None = None

    @property
    def payload(self) -> bytes:
        """The block with any HTTP headers stripped. Header lines may end in a bare LF."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return (
            self.block[_END_OF_HTTP_HEAD.search(self.block).end() :]
            if is_http
            else self.block
        )


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding length and block digest. Omit None headers."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        _BLANK_LINE.join([f"WARC/1.1{lines}".encode(), block, b""]), wbits=_GZIP
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, keeping only one in memory at a time.

    A corrupt region yields one record with a fault, and reading resumes at the next valid member.
    """
    pending, is_resyncing = b"", False
    while pending := pending or archive.read(_CHUNK_BYTES):
        record = Record(archive.tell() - len(pending))
        member = _GzipMember(archive, pending)
        try:
            record.fault = _parse(io.BufferedReader(member), record) or _verify(record)
            pending, is_resyncing = member.skip_rest(), False
            yield record
        except zlib.error:
            if not is_resyncing:
                yield Record(record.offset, fault="gzip")
            pending, is_resyncing = _find_next_member(archive, record.offset + 1), True


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, unread: bytes) -> None:
        self._archive = archive
        self._unread = unread
        self._inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def skip_rest(self) -> bytes:
        """Skip to the end of the member and return any bytes read past it."""
        while self._inflate(_CHUNK_BYTES):
            pass
        return self._inflater.unused_data

    def _inflate(self, size: int) -> bytes:
        data = b""
        while not data and not self._inflater.eof:
            if not (compressed := self._unread or self._archive.read(_CHUNK_BYTES)):
                raise zlib.error("The archive ends within a member.")
            data = self._inflater.decompress(compressed, size)
            self._unread = self._inflater.unconsumed_tail
        return data


def _parse(stream: io.BufferedReader, record: Record) -> str | None:
    if not stream.readline(_MAX_LINE_BYTES).startswith(b"WARC/"):
        return "version"
    name = ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            record.headers[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            record.headers[name := raw_name.lower()] = value.strip()

    length = record.headers.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        return "length"
    # Read in chunks so that an incorrect Content-Length cannot trigger a huge allocation.
    chunks, remaining = [], int(length)
    while chunk := stream.read(min(remaining, _CHUNK_BYTES)):
        chunks.append(chunk)
        remaining -= len(chunk)
    record.block = b"".join(chunks)
    return None if stream.read(len(_BLANK_LINE) + 1) == _BLANK_LINE else "length"


def _verify(record: Record) -> str | None:
    get_header = record.headers.get
    if not _verify_digest(get_header("warc-block-digest", ""), record.block):
        return "block digest"
    has_payload = get_header("warc-type") != "revisit"
    if has_payload and not _verify_digest(
        get_header("warc-payload-digest", ""), record.payload
    ):
        return "payload digest"
    return None


def _verify_digest(expected: str, data: bytes) -> bool:
    """Check ``data`` against a base32 or hex digest. Absent digests and unknown algorithms pass."""
    label, _, value = expected.lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32.rstrip("="))


def _find_next_member(archive: BinaryIO, start: int) -> bytes:
    """Scan from ``start`` and return the buffered bytes from the next gzip header on, if any."""
    archive.seek(start)
    window = b""
    while chunk := archive.read(_CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (header_offset := window.find(_GZIP_MAGIC)) >= 0:
            return window[header_offset:]
    return b""
