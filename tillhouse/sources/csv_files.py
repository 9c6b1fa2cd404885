"""Read and validate CSV files with a header, one record per line, and a column order that varies by file.

Files are represented as a table of lines (``file_name``, ``line_no``, ``line_text``). A single query plan handles
any number of files, and large files are split across tasks like any other text input.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.csv_fields import field_value, is_simply_quoted, split_fields
from tillhouse.functions.parsing import parse_identifier
from tillhouse.operators.cleaning import parse_columns, with_pushdown_barrier
from tillhouse.operators.joins import enrich, exclude_matching_keys
from tillhouse.runtime import stage_to_parquet
from tillhouse.schemas import CSV_HEADERS, CSV_LINES, SALE_COLUMNS
from tillhouse.sources.feed import FEED_PARSERS
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import read_input

log = logging.getLogger(__name__)

_RECORD_PARSERS = FEED_PARSERS | {"retailer_id": parse_identifier}


class CsvContents(NamedTuple):
    """CSV records as strings under warehouse column names, plus the skipped lines and files."""

    records: DataFrame
    broken_lines: DataFrame
    unusable_files: DataFrame


def _relative_file_name(folder: Folder, uri: Column) -> Column:
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    depth = len([part for part in folder.path.split("/") if part])
    decoded = F.regexp_replace(path, rf"\A(?:[^/]+/+){{{depth}}}", "")
    # Fast path: this runs for every line, and few paths need URL decoding.
    skip_decoding = (
        uri.startswith(f"{folder.path}/")
        & ~uri.contains("%")
        & F.lit(not folder.path.endswith("/"))
    )
    return (
        F.when(skip_decoding, F.substr(uri, F.lit(len(folder.path) + 2)))
        .otherwise(decoded)
        .alias("file_name")
    )


def scan_csv_folder(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    """Recursively read ``.csv`` and ``.csv.gz`` files as unnumbered lines, in batch or streaming mode.

    File names are paths relative to ``folder``. Spark skips zero-byte files.
    """
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {folder.path}")
    raw_lines = reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]{,.gz}"
    ).text(folder.path)
    return raw_lines.select(
        _relative_file_name(folder, F.col("_metadata.file_path")),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``scan_csv_folder``, regardless of how the files were split.

    Each task reads its split in order, so the line number is the position within the split plus the
    line count of the file's preceding splits.
    """
    lines = stage_to_parquet(
        raw_lines.withColumn("read_order", F.monotonically_increasing_id())
    )
    split_keys = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    offsets = split_stats.select(
        *split_keys,
        (F.sum("lines").over(file_window) - F.col("last_read")).alias("shift"),
    )
    with_offsets = enrich(
        lines, "read_order", [(stage_to_parquet(offsets), split_keys)]
    )
    return with_offsets.select(
        "file_name",
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under ``path`` as numbered lines. A zero-byte file yields one empty line."""
    root = Folder(spark, path)
    raw_lines = scan_csv_folder(spark.read, root)
    lines = add_line_numbers(raw_lines)
    uris = spark.range(1).select(
        F.explode(F.split(F.lit(" ".join(raw_lines.inputFiles())), " ")).alias("uri")
    )
    all_files = uris.filter("uri <> ''").select(_relative_file_name(root, F.col("uri")))
    empty_files = stage_to_parquet(
        exclude_matching_keys(all_files, lines, ["file_name"])
    )
    return lines.union(empty_files.select("file_name", F.lit(1), F.lit("")))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered CSV lines that were landed as an input table."""
    return read_input(spark, data_dir, CSV_LINES)


def _detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, ``field_count`` and sale column ``positions``.

    ``positions`` is null if the header is missing, cannot be parsed or lacks a required column.
    """
    non_empty_line_no = F.when(F.col("line_text") != "", F.col("line_no"))
    headers = lines.groupBy("file_name").agg(
        F.min(non_empty_line_no).alias("header_line"),
        F.min_by("line_text", non_empty_line_no).alias("header"),
    )
    fields = split_fields(F.regexp_replace("header", "\\A\ufeff", ""))
    parsed_headers = headers.withColumn("names", F.transform(fields, field_value))
    positions = F.array(
        *[F.array_position("names", header).cast("int") for header in CSV_HEADERS]
    )
    return parsed_headers.select(
        "file_name",
        "header_line",
        F.array_size("names").alias("field_count"),
        F.when(F.array_min(positions) > 0, positions).alias("positions"),
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into string columns, and add its ``line_kind`` and its file's ``has_good_header`` flag.

    ``line_kind`` is ``empty``, ``header``, ``unreadable`` (the file's header is invalid), ``broken`` or ``record``.
    Values are populated only for records.
    """
    with_layout = enrich(
        lines,
        "line_no",
        [(stage_to_parquet(_detect_file_layouts(lines)), ["file_name"])],
    )
    # Fast path for simply quoted lines: splitting on quotes is cheaper, and every second token is a field.
    line, stride = F.col("line_text"), F.col("step")
    with_stride = with_pushdown_barrier(
        with_layout, "step", F.when(is_simply_quoted(line), 2).otherwise(1)
    )
    tokens = F.when(stride == 2, F.split(line, '"')).otherwise(split_fields(line))
    line_kind = (
        F.when(line == "", "empty")
        .when(F.col("line_no") == F.col("header_line"), "header")
        .when(F.col("positions").isNull(), "unreadable")
        .when(
            F.floor(F.array_size("pieces") / stride) == F.col("field_count"), "record"
        )
        .otherwise("broken")
    )
    classified = with_pushdown_barrier(with_stride, "pieces", tokens).withColumns(
        {"line_kind": line_kind, "has_good_header": F.col("positions").isNotNull()}
    )
    # Unroll the loop over positions to avoid interpreted evaluation. Two steps keep the code small enough for the JIT.
    fields = F.array(
        *[
            F.get("pieces", F.get("positions", index) * stride - 1)
            for index in range(len(SALE_COLUMNS))
        ]
    )
    with_fields = with_pushdown_barrier(
        classified, "picked", F.when(F.col("line_kind") == "record", fields)
    )
    values = F.struct(
        *[
            field_value(F.get("picked", index)).alias(column)
            for index, column in enumerate(SALE_COLUMNS)
        ]
    )
    with_values = with_pushdown_barrier(with_fields, "values", values)
    return with_values.select(
        "file_name", "line_no", "line_kind", "has_good_header", "values.*"
    )


def read_records(lines: DataFrame) -> CsvContents:
    """Extract structurally valid records from files with a valid header. Log a warning if anything is skipped."""
    classified = stage_to_parquet(split_lines(lines))
    is_broken = F.col("line_kind") == "broken"
    is_unusable = ~F.col("has_good_header")
    skipped = classified.agg(
        F.count_if(is_broken), F.count_distinct(F.when(is_unusable, F.col("file_name")))
    ).first()
    if any(skipped):
        log.warning(
            "Skipped %d broken CSV line(s) and %d file(s) without a usable header.",
            *skipped,
        )
    return CsvContents(
        records=classified.filter(F.col("line_kind") == "record").select(
            "file_name", "line_no", *SALE_COLUMNS
        ),
        broken_lines=classified.filter(is_broken).select("file_name", "line_no"),
        unusable_files=classified.filter(is_unusable).select("file_name").distinct(),
    )


def read_sales_csv(spark: SparkSession, path: str) -> CsvContents:
    """Read the CSV files under ``path`` and extract their records with ``read_records``."""
    return read_records(read_csv_folder(spark, path))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``split_lines`` into typed columns; ``is_valid`` is false if any value is malformed."""
    return parse_columns(split_lines(lines), _RECORD_PARSERS)


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's pre-load validation status: ``ok``, ``bad_header``, ``broken`` or ``malformed``."""
    is_broken = F.col("line_kind") == "broken"
    is_malformed = ~F.col("is_valid")
    file_stats = parsed_lines.groupBy("file_name", "has_good_header").agg(
        F.count_if(~F.col("line_kind").isin("empty", "header")).alias("record_count"),
        F.count_if(is_broken).alias("broken_lines"),
        F.count_if(is_malformed).alias("malformed_records"),
        F.min(F.when(is_broken | is_malformed, F.col("line_no"))).alias(
            "first_bad_line"
        ),
    )
    status = (
        F.when(~F.col("has_good_header"), "bad_header")
        .when(F.col("broken_lines") > 0, "broken")
        .when(F.col("malformed_records") > 0, "malformed")
        .otherwise("ok")
    )
    error_metrics = [
        F.when(F.col("has_good_header"), F.col(column)).alias(column)
        for column in ("broken_lines", "malformed_records", "first_bad_line")
    ]
    return file_stats.select(
        "file_name", status.alias("status"), "record_count", *error_metrics
    )


def find_line_errors(parsed_lines: DataFrame) -> DataFrame:
    """Return each line that causes its file to be rejected, with the ``problem`` and any ``malformed_columns``."""
    error_type = (
        F.when(
            (F.col("line_kind") == "header") & ~F.col("has_good_header"), "bad_header"
        )
        .when(F.col("line_kind") == "broken", "broken")
        .when(~F.col("is_valid"), "malformed")
    )
    malformed_columns = [
        F.when(
            F.col(column).isNull() & (F.trim(F.col("raw_text")[column]) != ""), column
        )
        for column in SALE_COLUMNS
        if column in _RECORD_PARSERS
    ]
    return parsed_lines.select(
        "file_name",
        "line_no",
        error_type.alias("problem"),
        F.when(~F.col("is_valid"), F.concat_ws(", ", *malformed_columns)).alias(
            "malformed_columns"
        ),
    ).dropna(subset=["problem"])
