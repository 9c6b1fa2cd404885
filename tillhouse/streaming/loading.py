"""Streaming ingestion of feed rows and CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import exclude_matching_keys
from tillhouse.operators.sampling import dedup_keep_first
from tillhouse.plans.csv_loading import FILE_LEDGER, load_csv_lines
from tillhouse.plans.deliveries import load_feed_batch, with_loaded_totals
from tillhouse.plans.loading import SAMPLED_LOAD, LoadOptions, get_sale_details
from tillhouse.runtime import scratch_scope
from tillhouse.schemas import (
    CSV_LINES,
    FEED,
    STRATUM_COLUMNS,
    FACTS_WITH_LINEAGE,
    Table,
)
from tillhouse.sources.csv_files import (
    add_line_numbers,
    read_csv_lines,
    scan_csv_folder,
)
from tillhouse.sources.feed import read_feed
from tillhouse.sources.folders import Folder
from tillhouse.sources.streams import replay_as_stream
from tillhouse.sources.warehouse import BatchMarker, TableReader, Warehouse
from tillhouse.streaming.sink import start_stream

_FIRST_ROW_COLUMNS = ("row_seq", "source_file", "invoice_date", "total_sales")

# Changelog with one row per stratum for each micro-batch that updated it.
STRATUM_LOG = Table(
    "first_per_stratum_log",
    {column: FEED.types[column] for column in (*STRATUM_COLUMNS, *_FIRST_ROW_COLUMNS)}
    | {"stratum_rows": "bigint"},
)

# The changelog is compacted to one row per stratum once it has grown by this many micro-batches.
_MAX_LOG_BATCHES = 32


def stream_load_feed(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load each valid row of a streaming feed exactly once: dimensions first, then facts."""
    return start_stream(
        feed,
        warehouse,
        "load_feed",
        lambda df, mark: load_feed_batch(df, warehouse, mark),
        every,
    )


def _load_new_files(
    warehouse: Warehouse, options: LoadOptions, lines: DataFrame, mark: BatchMarker
) -> None:
    new_lines_df = exclude_matching_keys(
        lines, warehouse.read(FILE_LEDGER), ["file_name"], "line_no"
    )
    load_csv_lines(new_lines_df, warehouse, options, mark)


def stream_csv_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = SAMPLED_LOAD,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and load CSV files from a stream of numbered lines. A file must not span micro-batches."""
    return start_stream(
        lines,
        warehouse,
        "csv_lines",
        partial(_load_new_files, warehouse, options),
        every,
    )


def watch_csv_folder(
    folder: str,
    warehouse: Warehouse,
    options: LoadOptions = SAMPLED_LOAD,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and load CSV files as they arrive under a folder. Each file name is processed only once."""

    def process_batch(batch_df: DataFrame, mark: BatchMarker) -> None:
        with scratch_scope(warehouse.spark):
            _load_new_files(warehouse, options, add_line_numbers(batch_df), mark)

    stream_df = scan_csv_folder(
        warehouse.spark.readStream, Folder(warehouse.spark, folder)
    )
    return start_stream(stream_df, warehouse, "csv_folder", process_batch, every)


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return each processed CSV file with its status and the totals loaded into the fact table."""
    return with_loaded_totals(
        warehouse.read(FILE_LEDGER).select("file_name", "status"),
        warehouse,
        "file_name",
    )


def first_per_stratum(reader: TableReader) -> DataFrame:
    """Return each stratum's first row from its latest changelog entry, the one with the highest row count."""
    return dedup_keep_first(
        reader.read(STRATUM_LOG), STRATUM_COLUMNS, order=-F.col("stratum_rows")
    )


def stream_first_per_stratum(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each stratum's first row by ``row_seq`` and its row count, regardless of arrival order.

    There is no watermark because late data is always accepted. A micro-batch writes only the strata it updated.
    """
    strata_df = feed.groupBy(F.xxhash64(*STRATUM_COLUMNS), *STRATUM_COLUMNS).agg(
        F.min_by(F.struct(*_FIRST_ROW_COLUMNS), "row_seq").alias("first"),
        F.count("*").alias("stratum_rows"),
    )

    def process_batch(updates_df: DataFrame, mark: BatchMarker) -> None:
        with warehouse.change(mark) as txn:
            txn.append(
                STRATUM_LOG,
                updates_df.select(*STRATUM_COLUMNS, "first.*", "stratum_rows"),
            )
            if len(txn.folders(STRATUM_LOG)) > _MAX_LOG_BATCHES:
                txn.replace(STRATUM_LOG, first_per_stratum(txn))

    return start_stream(
        strata_df,
        warehouse,
        "first_per_stratum",
        process_batch,
        every,
        output_mode="update",
    )


def run_stream_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed out of order into a new warehouse and return the loaded facts."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(stream_load_feed, warehouse=warehouse)
    replay_as_stream(read_feed(spark, data_dir), FEED, start_query)
    return get_sale_details(
        warehouse.read(FACTS_WITH_LINEAGE), warehouse, key="row_seq"
    )


def run_stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files into a new warehouse and return the report of accepted and rejected files."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(stream_csv_lines, warehouse=warehouse)
    replay_as_stream(
        read_csv_lines(spark, data_dir), CSV_LINES, start_query, together="file_name"
    )
    return build_file_report(warehouse)


def run_stream_first_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed out of order and return the first row of each stratum."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(stream_first_per_stratum, warehouse=warehouse)
    replay_as_stream(
        read_feed(spark, data_dir).select(*STRATUM_COLUMNS, *_FIRST_ROW_COLUMNS),
        FEED,
        start_query,
    )
    return first_per_stratum(warehouse)
