"""Tests for reading and writing WARC files, using synthetic pages and archives, some deliberately corrupted."""

import gzip
import hashlib

import pytest

from tests.llm.support import generate_text, write_table
from tests.support import collect_sorted_rows
from tillhouse.llm.warc_reading import read_warc, run_warc_round_trip, resolve_revisits
from tillhouse.llm.warc_records import DamagedRecordError, extract_response_payload
from tillhouse.llm.warc_writing import ArchiveLayout, write_warc

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"5;note=x\r\nHello\r\nA\r\n, archives\r\n0\r\nTrailer: y\r\n\r\n"
)
PAGES_SCHEMA = "page_id long, url string, html string, digest string"


def record(block, **headers):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    header = f"WARC/1.0\r\n{header_lines}Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(origin_id, total_length=len(CHUNKED_RESPONSE)):
    """Split the response into 12 WARC segments, so that numeric and lexicographic segment order differ."""
    blocks = [CHUNKED_RESPONSE[8 * n : 8 * n + 8] for n in range(11)] + [
        CHUNKED_RESPONSE[88:]
    ]
    records = [
        record(blocks[0], Type="response", Record_ID=origin_id, Segment_Number=1)
    ]
    for number, block in enumerate(blocks[1:], 2):
        extra_headers = {"Segment_Total_Length": total_length} if number == 12 else {}
        records.append(
            record(
                block,
                Type="continuation",
                Segment_Origin_ID=origin_id,
                Segment_Number=number,
                **extra_headers,
            )
        )
    return records


def test_reassembles_external_archives_and_reports_corruption(spark, tmp_path):
    gap_segments = segments("gap")
    records = (
        segments("whole")
        + segments("long", 999)
        + segments("cut")[:-1]
        + gap_segments[:4]
        + gap_segments[5:]
    )
    (tmp_path / "a.warc").write_bytes(b"".join(reversed(records[::2])))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    bad_digest_record = record(
        CHUNKED_RESPONSE, Type="response", Record_ID="wrong", Payload_Digest="sha1:AAAA"
    )
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(bad_digest_record) + gzip.compress(bad_digest_record)[:-30]
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_id", "segments", "status", "payload"
    ) == [
        (None, 0, "damaged_file", None),
        ("cut", 11, "missing_segment", None),
        ("gap", 11, "missing_segment", None),
        ("long", 12, "length_mismatch", None),
        ("whole", 12, "ok", b"Hello, archives"),
        ("wrong", 1, "digest_mismatch", b"Hello, archives"),
    ]


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nHel",
        b"5\r\nHello\r\n",
        b"3\r\nHello\r\n0\r\n\r\n",
        b"f" * 40 + b"\r\n",
    ],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(DamagedRecordError, match="bad_chunks"):
        extract_response_payload(CHUNKED_HEADERS + body)


def test_non_chunked_body_is_returned_unchanged():
    assert (
        extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n" + CHUNKED_RESPONSE)
        == CHUNKED_RESPONSE
    )


def test_round_trip_with_small_segment_and_file_sizes(spark, tmp_path):
    long_text = generate_text(1, 300, "cc")
    framing_text = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    rows = [
        (1, "http://a.example/x y\r\n", framing_text),
        (None, None, long_text),
        *[(2, "u", long_text)] * 2,
        (3, "é", None),
    ]
    layout = ArchiveLayout(file_bytes=1500, segment_bytes=101, chunk_bytes=7)
    write_warc(
        spark.createDataFrame([(*row, "x") for row in rows], PAGES_SCHEMA),
        str(tmp_path),
        layout,
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) > 8
    records = resolve_revisits(read_warc(spark, str(tmp_path)), ["payload"])
    assert collect_sorted_rows(
        records,
        "page_id",
        "url",
        "record_type",
        "status",
        "payload",
        "original.payload",
    ) == [
        (None, None, "revisit", "ok", None, long_text.encode()),
        (
            1,
            "http://a.example/x%20y%0D%0A",
            "response",
            "ok",
            framing_text.encode(),
            None,
        ),
        (2, "u", "response", "ok", long_text.encode(), None),
        (2, "u", "response", "ok", long_text.encode(), None),
        (3, "é", "response", "ok", b"", None),
    ]


def test_job_writes_revisits_for_duplicate_payloads_of_at_least_1000_bytes(
    spark, tmp_path
):
    pages = [
        "é" * 500,
        "x" * 999,
        "é" * 500,
        "x" * 999,
        None,
        "",
        generate_text(1, 500_000),
        "é" * 500,
        generate_text(1, 500_000),
    ]
    refers_to = {0: 7, 2: 7, 6: 8}
    data_dir = write_table(
        tmp_path, "pages", page_id=range(9), url=["http://a.example/"] * 9, html=pages
    )
    actual = collect_sorted_rows(
        run_warc_round_trip(spark, data_dir).drop("segments", "status")
    )
    for n, (row, page) in enumerate(zip(actual, pages, strict=True)):
        payload = (page or "").encode()
        record_type = "revisit" if n in refers_to else "response"
        assert row == (
            n,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to.get(n),
        )


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
