"""Read WARC archives into reassembled, validated records.

Each task streams one file. The first scan emits unsegmented records directly. A second scan extracts the
segments, which can be spread across files. Only segments are shuffled: they are grouped by origin ID, sorted by
segment number, concatenated, and validated against the total length. Chunked transfer encoding is then decoded,
and the payload is verified against its digest.
"""

import base64
import gzip
import hashlib
import io
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import SLICE_BYTES, Columns, map_batches
from tillhouse.llm.corpus import read_table
from tillhouse.llm.storage import (
    MANIFEST,
    open_file,
    read_manifest,
    repartition_by_file_count,
)
from tillhouse.llm.warc_records import (
    DamagedRecordError,
    parse_records,
    extract_response_payload,
)
from tillhouse.llm.warc_writing import write_warc
from tillhouse.operators.joins import enrich
from tillhouse.runtime import new_scratch_path, stage_to_parquet
from tillhouse.sources.folders import Folder

_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, page_id long, "
    "file string, segments int, status string, payload binary"
)
_TEXT_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)
_SEGMENT_SCHEMA = (
    "origin string, number long, file string, headers string, block binary"
)

Headers = dict[str, str]


def _parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group rows into size-bounded columnar batches. The last field of each row must be its payload."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1] or b"") + 256
        if batch_bytes >= SLICE_BYTES:
            yield list(zip(*batch))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch))


def _digest_matches(digest_header: str, payload: bytes) -> bool:
    """Check the payload against a Base32 or hex digest. Unsupported algorithms pass without verification."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _build_row(
    headers: Headers,
    path: str,
    segment_count: int,
    status: str,
    payload: bytes | None = None,
) -> tuple:
    return (
        *map(headers.get, _TEXT_HEADERS),
        _parse_long(headers.get("page-id")),
        path,
        segment_count,
        status,
        payload,
    )


def _decode_record(
    headers: Headers, path: str, segment_count: int, block: bytes
) -> tuple:
    if headers.get("warc-type") == "revisit":
        return _build_row(headers, path, segment_count, "ok")
    try:
        payload = (
            extract_response_payload(block)
            if headers.get("content-type", "").startswith("application/http")
            else block
        )
    except DamagedRecordError as error:
        return _build_row(headers, path, segment_count, str(error))
    is_valid = _digest_matches(headers.get("warc-payload-digest", ""), payload)
    return _build_row(
        headers, path, segment_count, "ok" if is_valid else "digest_mismatch", payload
    )


def _scan_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Headers, bytes | None]]:
    """Yield (path, headers, block) for each record. A truncated or corrupt file ends with a None block."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if path.endswith(".gz")
                else io.BufferedReader(file, 2**20)
            )
            try:
                for headers, block in parse_records(stream):
                    yield path, headers, block
            except DamagedRecordError:
                yield path, {}, None


def _read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path, headers, block in _scan_archives(batches):
        if block is None:
            yield _build_row(headers, path, 0, "damaged_file")
        elif "warc-segment-number" not in headers:
            yield _decode_record(headers, path, 1, block)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path, headers, block in _scan_archives(batches):
        if "warc-segment-number" in headers:
            origin_id = (
                headers.get("warc-segment-origin-id")
                or headers.get("warc-record-id")
                or path
            )
            yield origin_id, _parse_long(
                headers["warc-segment-number"]
            ) or 0, path, json.dumps(headers), block


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for group, copy_count in zip(batch["segments"], batch["copies"].to_pylist()):
            segments = {segment["number"]: segment for segment in group.as_py()}
            first = segments[min(segments)]
            last = segments[max(segments)]
            headers = json.loads(first["headers"])
            block = b"".join(segment["block"] for segment in segments.values())
            expected_length = _parse_long(
                json.loads(last["headers"]).get("warc-segment-total-length")
            )
            if expected_length is None or list(segments) != list(
                range(1, len(segments) + 1)
            ):
                row = _build_row(
                    headers, first["file"], len(segments), "missing_segment"
                )
            elif expected_length != len(block):
                row = _build_row(
                    headers, first["file"], len(segments), "length_mismatch"
                )
            else:
                row = _decode_record(headers, first["file"], len(segments), block)
            yield from repeat(row, copy_count)


def _list_archive_paths(spark: SparkSession, folder: Folder) -> DataFrame:
    if folder.has(MANIFEST):
        return read_manifest(spark, folder.path).select(
            F.concat(F.lit(f"{folder.path}/"), "file").alias("path")
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder.path).select("path")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per logical WARC record, using the folder's manifest or a recursive listing if it has none.

    Corrupt data never fails the job and is reported in ``status``: ``ok``, ``digest_mismatch``, or, with a null
    ``payload``, ``missing_segment``, ``length_mismatch``, ``bad_http``, ``bad_chunks`` or ``damaged_file`` (the
    unreadable remainder of a file). Revisit records have no payload. Duplicate records are preserved.
    """
    files = repartition_by_file_count(_list_archive_paths(spark, Folder(spark, folder)))
    segments = map_batches(
        files, _SEGMENT_SCHEMA, lambda batches: _batch_rows(_read_segments(batches))
    )
    # Deduplicate segments first so each group stays the size of one record, however many copies exist.
    deduplicated = segments.groupBy("origin", "number").agg(
        F.min(F.struct("number", "file", "headers", "block")).alias("segment"),
        F.count("*").alias("copies"),
    )
    groups = deduplicated.groupBy("origin").agg(
        F.sort_array(F.collect_list("segment")).alias("segments"),
        F.min_by("copies", "number").alias("copies"),
    )
    unsegmented = map_batches(
        files,
        _RECORD_SCHEMA,
        lambda batches: _batch_rows(_read_unsegmented_records(batches)),
    )
    return unsegmented.unionByName(
        map_batches(
            groups,
            _RECORD_SCHEMA,
            lambda batches: _batch_rows(_reassemble_segments(batches)),
        )
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit references, or null if unmatched."""
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    grouped_by_id = records.join(referenced_ids, "record_id").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = stage_to_parquet(
        grouped_by_id.agg(F.min(F.struct(*columns)).alias("original"))
    )
    return enrich(records.drop("original"), "record_id", [(originals, ["refers_to"])])


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return the size and digest of each page's payload."""
    folder = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = stage_to_parquet(
        read_warc(spark, folder)
        .withColumns(payload_stats)
        .drop("payload", "file", "url", "date")
    )
    return resolve_revisits(records, ["page_id", *payload_stats]).select(
        "page_id",
        *[F.coalesce(name, f"original.{name}").alias(name) for name in payload_stats],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "segments",
        "status",
    )
