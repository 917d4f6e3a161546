"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is truncated, malformed or fails digest verification."""


class WarcRecord(NamedTuple):
    """A verified record. Header names are lowercase, and ``offset`` is the file offset of its gzip member."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def encode_record(headers: dict[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest and omitting headers set to None."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (headers | block_headers).items()
        if value is not None
    ]
    return compress_gzip_member(
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def compress_gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a single gzip member with no timestamp."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding only one record and one file chunk in memory at a time."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.open_next()) is not None:
        try:
            if parsed := _read_headers_and_block(reader):
                yield _build_verified_record(offset, *parsed)
        except (WarcError, zlib.error) as error:
            raise WarcError(f"record at byte {offset}: {error}") from None


class _GzipMemberReader:
    """Sequential reader for the gzip members of a stream that decompresses only the bytes requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._fetched = 0
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def open_next(self) -> int | None:
        """Open the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fetched - len(self._pending) if self._fetch() else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes from the current member, or fewer if the member ends."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            if not self._fetch():
                raise WarcError("the file ends inside a gzip member")
            chunks.append(inflater.decompress(self._pending, size))
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def _fetch(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_CHUNK_BYTES)
            self._fetched += len(self._pending)
        return bool(self._pending)


def _read_headers_and_block(
    reader: _GzipMemberReader,
) -> tuple[dict[str, str], bytes] | None:
    """Return the headers and content block of the current member, or None if the member is empty."""
    buffer = reader.read(_CHUNK_BYTES)
    if not buffer:
        return None
    while (
        BLANK_LINE not in buffer
        and len(buffer) < _MAX_HEADER_BYTES
        and (chunk := reader.read(len(buffer)))
    ):
        buffer += chunk
    raw_headers, separator, body = buffer.partition(BLANK_LINE)
    if not (raw_headers.startswith(b"WARC/1.") and separator):
        raise WarcError("no WARC header")
    headers = _parse_headers(raw_headers)
    length = parse_length(headers.get("content-length"))
    if length is None:
        raise WarcError("no valid Content-Length")
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise WarcError("the record does not end where its Content-Length says")
    return headers, body[:length]


def parse_length(field: str | None) -> int | None:
    """Parse a length field, returning None if it is missing or invalid."""
    return (
        int(field)
        if field and field.isascii() and field.isdigit() and len(field) < 19
        else None
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> WarcRecord:
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = _parse_headers(raw_headers)
    _check_digest("block", headers, block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if (
        headers.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest("payload", headers, payload)
    return WarcRecord(offset, headers, http_headers, payload)


def _check_digest(digest_type: str, headers: dict[str, str], content: bytes) -> None:
    """Verify ``content`` against its ``algorithm:value`` digest header, if any. The value may be hex or Base32."""
    digest_header = headers.get(f"warc-{digest_type}-digest")
    if digest_header is None:
        return
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"unknown digest algorithm {algorithm!r}")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise WarcError(f"the {digest_type} does not match its digest")
