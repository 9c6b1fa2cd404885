"""Write pages to WARC as chunked responses, segmenting large records and storing duplicate payloads as revisits.

Duplicate detection shuffles digests rather than payloads. Each task then streams its pages to its own files.
"""

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, map_batches, slice_batch
from tillhouse.llm.storage import create_file, require_empty_folder, write_manifest
from tillhouse.llm.warc_records import (
    RESPONSE_HEAD,
    format_chunked_response,
    format_record,
    format_segments,
)
from tillhouse.operators.joins import enrich
from tillhouse.runtime import repartition_if_small, stage_to_parquet

# WARC 1.1 profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC writer settings. Payloads under ``revisit_bytes`` are not deduplicated, as a revisit would save little."""

    file_bytes: int = 2**26
    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    revisit_bytes: int = 1000
    compression_level: int = 1


def _escape_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _format_page_records(
    page: dict, layout: ArchiveLayout, warc_date: str
) -> Iterator[bytes]:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['key']).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{uuid.UUID(original['key']).urn}>"
        headers["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        yield format_record(headers, RESPONSE_HEAD)
    else:
        yield from format_segments(
            headers,
            format_chunked_response(page["payload"], layout.chunk_bytes),
            layout.segment_bytes,
        )


def _mark_revisits(pages: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Add the payload ``digest``, a ``key`` for the record ID, and the ``original`` page each revisit references."""
    pages = pages.withColumn("digest", F.sha1("payload"))
    pages = pages.withColumn(
        "key", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    originals = (
        pages.filter(F.length("payload") >= min_payload_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "key", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    enriched = enrich(
        pages,
        "page_id",
        [(stage_to_parquet(originals.filter("copies > 1").drop("copies")), ["digest"])],
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return enriched.withColumn("original", F.when(is_revisit, F.col("original")))


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to gzipped WARC files, plus a manifest, in a new or empty ``folder``.

    Among pages with identical payloads, the one with the highest ID is written as the response and the rest as
    revisits. Rows tied for that ID are all responses; null IDs sort lowest. Null HTML becomes an empty payload, and
    a null ID or URL omits the header. Spaces and control characters in URLs are percent-encoded. Large payloads
    are split into segments, which may span files. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    folder, warc_date = (
        require_empty_folder(pages.sparkSession, folder),
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            pa.record_batch(columns, batch.schema.names)
            for batch in batches
            for columns in slice_batch(batch.columns)
        )
        records = (
            record
            for batch_slice in slices
            for page in batch_slice.to_pylist()
            for record in _format_page_records(page, layout, warc_date)
        )
        record = next(records, None)
        while record:
            file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
            bytes_written = 0
            with create_file(f"{folder}/{file_name}") as stream:
                while record and bytes_written < layout.file_bytes:
                    bytes_written += stream.write(
                        gzip.compress(record, layout.compression_level, mtime=0)
                    )
                    record = next(records, None)
            yield [file_name], [bytes_written]

    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    page_payloads = repartition_if_small(
        pages.select(F.col(page_id_col).cast("long"), F.col(url_col), payload).toDF(
            "page_id", "url", "payload"
        )
    )
    write_manifest(
        map_batches(
            _mark_revisits(page_payloads, layout.revisit_bytes),
            "file string, bytes long",
            write_partition,
        ),
        folder,
    )
