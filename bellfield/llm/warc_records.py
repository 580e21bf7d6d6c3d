"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from bellfield.errors import InvalidInputError

MAX_LINE_BYTES = 1 << 20
# The largest binary value that Spark can hold. A record that declares a larger length is treated as corrupt.
MAX_BLOCK_BYTES = (1 << 31) - 1
_BLANK_LINE = b"\r\n\r\n"
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(InvalidInputError):
    """Raised when a record is malformed or truncated. The message is the status to report."""


def record_bytes(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _BLANK_LINE,
        ]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its content block."""
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError("broken_file")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = parse_int_field(fields, "content-length")
        if (
            length is None
            or not 0 <= length <= MAX_BLOCK_BYTES
            or len(block := stream.read(length)) < length
        ):
            raise CorruptRecordError("broken_file")
        yield fields, block


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a field as a 64-bit integer. Return None if it is missing, malformed or out of range."""
    try:
        number = int(fields[name]) if name in fields else None
    except ValueError:
        return None
    return number if number is None or -(1 << 63) <= number < 1 << 63 else None


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding, omitting the body if ``payload`` is None."""
    if payload is None:
        return _RESPONSE_HEAD
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            _RESPONSE_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message without its chunk framing, extensions and trailers."""
    headers, _, body = message.partition(_BLANK_LINE)
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset - 2])
    raise CorruptRecordError("broken_chunks")
