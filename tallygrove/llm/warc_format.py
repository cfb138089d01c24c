"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping

HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\r\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE
)
MAX_BLOCK_BYTES = 2**31 - 1


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, without the `sha1:` prefix."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def encode_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            HTTP_RESPONSE_HEADER,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return an HTTP response body, decoding any chunked encoding. Chunk extensions and trailers are skipped."""
    header, separator, body = block.partition(b"\r\n\r\n")
    if not separator:
        raise WarcFormatError("bad_http_head")
    if not CHUNKED_ENCODING_PATTERN.search(header):
        return body
    chunks, offset = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : offset - 2])
    raise WarcFormatError("bad_chunking")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(fragments: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and block. The input may be split at any byte."""
    stream = io.BufferedReader(_ConcatenatedStream(fragments))
    line = b"\n"
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("bad_record_start")
        fields = _read_fields(stream)
        length = parse_int64(fields.get("content-length"))
        if length is None or not 0 <= length <= MAX_BLOCK_BYTES:
            raise WarcFormatError("bad_content_length")
        if len(block := stream.read(length)) < length:
            raise WarcFormatError("truncated_archive")
        yield fields, block
    if not line.endswith(b"\n"):
        raise WarcFormatError("truncated_archive")


def _read_fields(stream: io.BufferedReader) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over consecutive byte fragments that holds only the current fragment in memory."""

    def __init__(self, fragments: Iterable[bytes]):
        self.pieces = filter(None, fragments)
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        fragment = self.rest or memoryview(next(self.pieces, b""))
        size = min(len(buffer), len(fragment))
        buffer[:size], self.rest = fragment[:size], fragment[size:]
        return size
