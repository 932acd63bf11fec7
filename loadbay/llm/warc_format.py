"""Sequential reading and writing of WARC 1.1 records (ISO 28500), one gzip member per record."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """The archive is truncated or malformed, so the remaining bytes cannot be parsed reliably."""


@dataclass(frozen=True)
class Record:
    """A WARC record starting at byte ``offset`` of its file. Header names are lowercased."""

    offset: int
    headers: Mapping[str, str]
    block: bytes

    def http_parts(self) -> tuple[Mapping[str, str], bytes]:
        """Split the block into HTTP headers and payload. Non-HTTP blocks have no headers."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(head.partition(b"\r\n")[2]), payload

    def damage(self) -> str | None:
        """Verify the declared digests and describe the first mismatch, if any.

        The payload digest of a revisit is skipped, since it covers another record's payload.
        """
        digest_inputs = {"warc-block-digest": self.block}
        if self.headers.get("warc-type") != "revisit":
            digest_inputs["warc-payload-digest"] = self.http_parts()[1]
        for name, content in digest_inputs.items():
            if name in self.headers and not _matches(self.headers[name], content):
                return f"{name} does not match"
        return None


def labelled_digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def format_fields(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section, including the terminating blank line."""
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a header must not hold a line break")
    return "\r\n".join(lines).encode() + _BLANK_LINE


def compress_record(headers: Mapping[str, str], block: bytes, level: int = 4) -> bytes:
    """Compress a record into one gzip member, adding the block digest and length headers."""
    block_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    head = format_fields("WARC/1.1", {**headers, **block_headers})
    return zlib.compress(b"".join([head, block, _BLANK_LINE]), level, _GZIP_WBITS)


def read_records(stream: BinaryIO, chunk_bytes: int = 2**16) -> Iterator[Record]:
    """Stream records one at a time. Memory use is bounded by each record's declared length."""
    reader = _GzipMemberReader(stream, chunk_bytes)
    while (offset := reader.begin()) is not None:
        version, _, fields = reader.read_head().partition(b"\r\n")
        headers = _parse_fields(fields)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no WARC header at byte {offset}")
        block = reader.read(int(headers["content-length"]))
        if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"the record at byte {offset} does not have its stated length"
            )
        yield Record(offset, headers, block)


class _GzipMemberReader:
    """Lazily decompresses concatenated gzip members, one at a time."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int):
        self._stream = stream
        self._chunk_bytes = chunk_bytes
        self._compressed = b""
        self._taken = 0
        self._inflated = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def begin(self) -> int | None:
        """Start the next member and return its byte offset, or None at EOF."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._fill()
        return self._taken - len(self._compressed) if self._compressed else None

    def read_head(self) -> bytes:
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if self._inflater.eof or len(self._inflated) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError(
                    f"a header before byte {self._taken} has no end"
                )
            self._inflate()
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        """Read up to ``size`` bytes. A short read means the member ended with a valid checksum."""
        while len(self._inflated) < size and not self._inflater.eof:
            self._inflate()
        content = bytes(self._inflated[:size])
        del self._inflated[:size]
        return content

    def _fill(self) -> None:
        if not self._compressed:
            self._compressed = self._stream.read(self._chunk_bytes)
            self._taken += len(self._compressed)

    def _inflate(self) -> None:
        self._fill()
        if not self._compressed:
            raise CorruptArchiveError("the file ends inside a record")
        try:
            self._inflated += self._inflater.decompress(
                self._compressed, self._chunk_bytes
            )
        except zlib.error as error:
            raise CorruptArchiveError(f"{error} before byte {self._taken}") from error
        inflater = self._inflater
        self._compressed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )


def _parse_fields(fields: bytes) -> dict[str, str]:
    unfolded = (
        fields.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    parts = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.strip().lower(): value.strip(" \t") for name, _, value in parts}


def _matches(expected_digest: str, content: bytes) -> bool:
    """Verify a digest in base32 or hex, as writers use both. Unknown algorithms never match."""
    label, _, value = expected_digest.upper().partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
