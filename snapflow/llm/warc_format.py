"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_NUMBER = re.compile(r"[0-9]{1,18}")

_READ_BYTES = 2**24


class FramingError(ValueError):
    """Raised when a WARC record or chunked HTTP body is malformed."""


def base32_sha1(data: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Return a header field as an integer, or None if it is missing or not numeric."""
    return int(fields[name]) if _NUMBER.fullmatch(fields.get(name, "")) else None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("no record starts here")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.strip().lower()] = value.strip(" \t")
        yield fields, _read_exactly(stream, get_int_field(fields, "content-length"))


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunked transfer framing, chunk extensions and trailers."""
    header_end = _HEADER_END.search(message)
    if header_end is None:
        return b""
    offset = header_end.end()
    if offset == len(message) or not _CHUNKED.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while chunk_header := _CHUNK_START.match(message, offset):
        chunk_end = chunk_header.end() + int(chunk_header[1], 16)
        if chunk_end == chunk_header.end():
            return b"".join(chunks)
        if chunk_end > len(message) or not (
            line_end := _LINE_END.match(message, chunk_end)
        ):
            break
        chunks.append(message[chunk_header.end() : chunk_end])
        offset = line_end.end()
    raise FramingError("broken chunk")


def _read_exactly(stream: BinaryIO, size: int | None) -> bytes:
    """Read exactly ``size`` bytes, using bounded reads so that a corrupt length cannot cause a huge allocation."""
    if size is None:
        raise FramingError("a record has no length")
    parts = []
    while size and (part := stream.read(min(size, _READ_BYTES))):
        parts.append(part)
        size -= len(part)
    if size:
        raise FramingError("a record is cut short")
    return b"".join(parts)
