"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa

VERSION = "WARC/1.1"

_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\n[ \t]+")
_CHUNK_SIZE_RE = re.compile(rb"\s*([0-9A-Fa-f]+) *(?:;[^\n]*|\r)?\n")
_CHARSET_RE = re.compile(rb"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}


class MalformedRecordError(ValueError):
    pass


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: Sequence[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or None."""
        name = name.lower()
        for key, value in self.fields:
            if key.lower() == name:
                return value
        return None


def parse_record(data: bytes) -> Message:
    first_line, fields, body = record = _parse_message(data)
    length = record.get("Content-Length") or ""
    if not first_line.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecordError("not a WARC record")
    if len(body) < int(length):
        raise MalformedRecordError("the record is cut off")
    return Message(first_line, fields, body[: int(length)])


def serialize_record(fields: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None or empty."""
    headers = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return b"".join(
        [
            f"{VERSION}\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def split_archive(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed stream. After a malformed record, reading resumes at the next one."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = re.search(
                rb"(?im)^content-length:\s*([0-9]{1,18})\s*$", b"".join(header_lines)
            )
            yield b"".join(
                [
                    *header_lines,
                    *_read_record_block(
                        stream, int(length_match[1]) if length_match else 0
                    ),
                ]
            )


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body."""
    if not block.startswith(b"HTTP/"):
        raise MalformedRecordError("not an HTTP response")
    return _parse_message(block)


def decode_body(response: Message) -> str:
    """Dechunk, decompress and decode the body using the charset declared in the header or page, defaulting to UTF-8."""
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = b"".join(_iter_chunks(body))
    for encoding in reversed(
        re.findall(r"[\w-]+", (response.get("Content-Encoding") or "").lower())
    ):
        body = (
            _decompress(body, encoding) if encoding in (*_CODECS, "deflate") else body
        )
    charset_match = _CHARSET_RE.search(
        (response.get("Content-Type") or "").encode()
    ) or _CHARSET_RE.search(body, 0, 1024)
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        ).removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def compute_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def has_digest_mismatch(expected_digest: str | None, data: bytes) -> bool:
    """Return True if a hex or base32 digest does not match ``data``. Missing or unsupported digests return False."""
    algorithm, _, value = (expected_digest or "").upper().partition(":")
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value != digest.hex().upper() and value.rstrip("=") != base64.b32encode(
        digest
    ).decode().rstrip("=")


def _parse_message(data: bytes) -> Message:
    if not (header_end := _HEADER_END_RE.search(data)):
        raise MalformedRecordError("the header has no end")
    first_line, *lines = _HEADER_FOLD_RE.sub(
        " ", data[: header_end.start()].decode(errors="replace").replace("\r", "")
    ).split("\n")
    fields = [
        (name.strip(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    return Message(first_line, fields, data[header_end.end() :])


def _read_record_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield the content block in chunks, followed by the record terminator unless the block is truncated."""
    while length and (chunk := stream.read(min(length, 1 << 20))):
        length -= len(chunk)
        yield chunk
    yield b"" if length else b"\r\n\r\n"


def _iter_chunks(body: bytes) -> Iterator[bytes]:
    """Yield the chunk payloads of a chunked HTTP body.

    Some crawlers dechunk the body but keep the Transfer-Encoding header; such a body is yielded unchanged.
    """
    if not _CHUNK_SIZE_RE.match(body):
        yield body
    position = 0
    while (size_match := _CHUNK_SIZE_RE.match(body, position)) and (
        length := min(int(size_match[1], 16), len(body))
    ):
        position = size_match.end() + length
        yield body[size_match.end() : position]


def _decompress(body: bytes, encoding: str) -> bytes:
    try:
        if encoding == "deflate":
            return zlib.decompress(
                body, zlib.MAX_WBITS if body[:1] == b"\x78" else -zlib.MAX_WBITS
            )
        return pa.input_stream(pa.py_buffer(body), compression=_CODECS[encoding]).read()
    except (OSError, zlib.error) as error:
        raise MalformedRecordError(f"the body is not valid {encoding}") from error
