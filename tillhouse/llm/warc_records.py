"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_READ_BYTES = 2**24


class DamagedRecordError(ValueError):
    """Raised for a truncated or malformed record. The message is used as the record's ``status``."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def format_segments(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting a block over ``segment_bytes`` into a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield format_record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield format_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_headers, block[start : start + segment_bytes])


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot force an allocation far beyond the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise DamagedRecordError("damaged_file")
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in the stream, with header names lowercased."""
    try:
        while line := stream.readline():
            if line.strip():
                headers = _read_headers(stream)
                if (
                    not line.startswith(b"WARC/")
                    or not headers.get("content-length", "").isdecimal()
                ):
                    raise DamagedRecordError("damaged_file")
                yield headers, _read_block(stream, int(headers["content-length"]))
    except (EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise DamagedRecordError("damaged_file") from error


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        RESPONSE_HEAD
        + b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the HTTP response body, decoding any chunked transfer encoding. Content encoding is not decoded."""
    if not (header_end := _END_OF_HEADERS.search(block)):
        raise DamagedRecordError("bad_http")
    offset, chunks = header_end.end(), []
    if not _CHUNKED.search(block, 0, offset):
        return block[offset:]
    while chunk_header := _CHUNK_SIZE.match(block, offset):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        if chunk_size > len(block) or not (
            terminator := _LINE_END.match(block, chunk_header.end() + chunk_size)
        ):
            break
        chunks.append(block[chunk_header.end() : terminator.start()])
        offset = terminator.end()
    raise DamagedRecordError("bad_chunks")
