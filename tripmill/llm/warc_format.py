"""Serialize and parse individual WARC 1.1 records and the HTTP messages inside them."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$"
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers; return None if it is malformed."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        if not (terminator := _LINE_END_PATTERN.match(body, size_match.end() + size)):
            break
        position = terminator.end()
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message, decoded if chunked, or None if it cannot be parsed."""
    if not (separator := _HEADER_END_PATTERN.search(message)):
        return None
    body = message[separator.end() :]
    return (
        decode_chunked(body)
        if _CHUNKED_ENCODING_PATTERN.search(message, 0, separator.end())
        else body
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1\r\n", header_lines.encode(), CRLF, block, CRLF, CRLF))


def _read_record(
    stream: io.BufferedIOBase, version_line: bytes
) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    unfolded = _HEADER_FOLD_PATTERN.sub(
        " ", b"".join(header_lines).decode(errors="replace")
    )
    fields = (field.partition(":") for field in unfolded.rstrip("\n").split("\n"))
    headers = {name.strip().lower(): value.strip(" \t\r") for name, _, value in fields}
    length = int(headers.get("content-length", ""))
    block = bytearray()
    while len(block) < length and (
        chunk := stream.read(min(length - len(block), 1 << 20))
    ):
        block += chunk
    if len(block) != length:
        raise ValueError("the block is cut short")
    return headers, bytes(block)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record of a plain or gzip archive.

    Header names are lowercased. If the archive is corrupt, the records up to that point are
    yielded, followed by ``({}, None)``.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(stream, line)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None
