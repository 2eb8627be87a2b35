"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_BLANK_LINE = 2 * _CRLF

HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, as used in ``WARC-Payload-Digest``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_RESPONSE_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(message: bytes) -> bytes:
    """Return the body of an HTTP response, decoding any chunked encoding and dropping chunk extensions and trailers."""
    header_block, separator, body = message.partition(_BLANK_LINE)
    if not separator:
        raise ValueError("the HTTP headers don't end")
    if (
        "chunked"
        not in _parse_fields(header_block.split(_CRLF)[1:])
        .get("transfer-encoding", "")
        .lower()
    ):
        return body
    chunks, position = [], 0
    while True:
        start = body.index(_CRLF, position) + len(_CRLF)
        size = int(body[position:start].partition(b";")[0], 16)
        if size == 0:
            return b"".join(chunks)
        if size < 0 or not body.startswith(_CRLF, start + size):
            raise ValueError("a chunk doesn't have its stated size")
        chunks.append(body[start : start + size])
        position = start + size + len(_CRLF)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    header_block = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_block}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name. Leading whitespace marks a continuation line."""
    headers, name = {}, None
    for line in (raw.decode(errors="replace") for raw in lines):
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in an uncompressed stream, reading one record at a time."""
    for version_line in archive:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a record, found {version_line[:20]!r}"
            )
        header_lines = []
        while (line := archive.readline()).strip():
            header_lines.append(line)
        headers = _parse_fields(header_lines)
        length = headers.get("content-length", "")
        if not length.isdigit() or len(block := archive.read(int(length))) < int(
            length
        ):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block
