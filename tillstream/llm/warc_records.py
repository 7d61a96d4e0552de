"""Serialise and parse WARC 1.1 records (ISO 28500) and the chunked HTTP responses they contain."""

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_LENGTH = re.compile(r"[0-9]{1,19}")
# Maximum bytes per read, which is also the size limit for a record header.
_READ_CHUNK_BYTES = 4 << 20
# Spark's size limit for a binary value.
_MAX_BLOCK_BYTES = 2**31 - 1


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response does not conform to the format."""


def record_id(name: str) -> str:
    """Derive a deterministic record id from a unique name."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def encode_base32(digest: bytes) -> str:
    """Base32-encode a digest for a WARC header, without the algorithm prefix."""
    return b32encode(digest).decode()


def write_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record as one gzip member, or one per segment if `block` exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield _build_gzip_member(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _build_gzip_member(
        {**fields, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        stop = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{segment_number}"),
            "WARC-Date": fields.get("WARC-Date"),
            "WARC-Target-URI": fields.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if stop >= len(block) else None,
        }
        yield _build_gzip_member(continuation, block[start:stop])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (names lowercased) and block from a decompressed stream."""
    while version := stream.readline(_READ_CHUNK_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError("a record does not start with its version")
        fields = _read_fields(stream)
        length_match = _LENGTH.fullmatch(fields.get("content-length", ""))
        if not length_match or int(length_match[0]) > _MAX_BLOCK_BYTES:
            raise MalformedRecordError("a record has no usable length")
        yield fields, _read_block(stream, int(length_match[0]))


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    header = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, stripping any chunk sizes, extensions and trailers."""
    if not (terminator := _HEADER_TERMINATOR.search(response)):
        raise MalformedRecordError("no HTTP head")
    if not _CHUNKED_ENCODING_HEADER.search(response, 0, terminator.start()):
        return response[terminator.end() :]
    chunks, pos = [], terminator.end()
    while size_match := _CHUNK_SIZE.match(response, pos):
        stop = size_match.end() + int(size_match[1], 16)
        if stop == size_match.end():
            return b"".join(chunks)
        if stop > len(response) or not (line_end := _LINE_END.match(response, stop)):
            break
        chunks.append(response[size_match.end() : stop])
        pos = line_end.end()
    raise MalformedRecordError("broken chunk framing")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = ""
    remaining_bytes = _READ_CHUNK_BYTES
    while (raw_line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not raw_line.endswith(b"\n"):
            raise MalformedRecordError("the head of a record does not end")
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise MalformedRecordError("a record is cut off")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", compresslevel=5, mtime=0
    )
