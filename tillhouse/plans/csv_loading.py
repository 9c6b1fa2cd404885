"""CSV ingestion: each file is accepted or rejected as a whole, and accepted files load in file name order."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.refresh import write_marts
from tillhouse.marts.views import PRODUCT_LIFECYCLE_PROFITABILITY, publish_views
from tillhouse.operators.joins import enrich
from tillhouse.plans.loading import (
    SAMPLED_LOAD,
    LoadOptions,
    LoadReport,
    MalformedFeedError,
    prepare_load,
    get_sale_details,
    write_load,
)
from tillhouse.runtime import (
    run_concurrently,
    is_broadcastable,
    scratch_scope,
    repartition_if_small,
    stage_to_parquet,
)
from tillhouse.schemas import SALE_COLUMNS, Table
from tillhouse.sources.csv_files import (
    validate_files,
    find_line_errors,
    parse_lines,
    read_csv_folder,
    read_csv_lines,
    read_records,
)
from tillhouse.sources.warehouse import BatchMarker, Transaction, Warehouse

log = logging.getLogger(__name__)

FILE_LEDGER = Table(
    "csv_file_ledger",
    {
        "file_name": "string",
        "status": "string",
        "record_count": "bigint",
        "broken_lines": "bigint",
        "malformed_records": "bigint",
        "first_bad_line": "bigint",
    },
)

LINE_PROBLEMS = Table(
    "csv_line_problems",
    {
        "file_name": "string",
        "line_no": "bigint",
        "problem": "string",
        "malformed_columns": "string",
    },
)


@dataclass(frozen=True)
class CsvLoadReport(LoadReport):
    """A load report with per-file validation results. The audit covers accepted files only."""

    files: DataFrame

    @property
    def file_audit(self) -> DataFrame:
        """Status, row counts per stage and inserts per table for each file, including rejected files."""
        aliases = {
            "deduplicated": "rows_deduplicated",
            "sampled": "rows_sampled",
            "facts": "facts_loaded",
        }
        stages = (
            "deduplicated",
            "sampled",
            "new_retailers",
            "new_products",
            "new_locations",
            "facts",
        )
        return self.files.join(
            self.counts, F.col("file_name") == F.col("source_file"), "left"
        ).select(
            "file_name",
            "status",
            F.col("record_count").alias("rows_read"),
            *[
                F.coalesce(stage, F.lit(0)).alias(aliases.get(stage, stage))
                for stage in stages
            ],
        )


def _report_rejected_files(file_statuses: DataFrame, strict: bool) -> int:
    """Return the number of rejected files. If there are any, log a warning, or raise if ``strict``."""
    rejected_files = file_statuses.filter(F.col("status") != "ok")
    count, first = rejected_files.agg(
        F.count("*"), F.min(F.struct("file_name", "status"))
    ).first()
    if count:
        message = f"{count} CSV file(s) refused, the first being {first.file_name}: {first.status}"
        if strict:
            raise MalformedFeedError(message)
        log.warning(
            "%s. See the tables %s and %s.",
            message,
            FILE_LEDGER.name,
            LINE_PROBLEMS.name,
        )
    return count


def _build_accepted_feed(
    parsed_lines: DataFrame, file_statuses: DataFrame, rejected_count: int
) -> DataFrame:
    """Return the records from accepted files as a parsed feed."""
    records = parsed_lines.filter(F.col("line_kind") == "record")
    if rejected_count:
        with_status = enrich(
            records,
            "line_no",
            [(file_statuses.select("file_name", "status"), ["file_name"])],
        )
        records = with_status.filter(F.col("status") == "ok")
    return records.select(
        F.col("line_no").alias("row_seq"),
        F.col("file_name").alias("source_file"),
        *SALE_COLUMNS,
        "is_valid",
        "raw_text",
    )


def write_files(
    change: Transaction, lines: DataFrame, options: LoadOptions
) -> CsvLoadReport:
    """Load the valid files in ``lines``, and record every file status and line error.

    The result is equivalent to loading the files sequentially, with ``options`` applied to each separately,
    but all files are processed in a single load.
    """
    parsed_lines = stage_to_parquet(parse_lines(repartition_if_small(lines)))
    file_statuses = change.append(FILE_LEDGER, validate_files(parsed_lines))
    rejected_count = _report_rejected_files(file_statuses, options.strict)

    def load_accepted_files() -> LoadReport:
        # If the file statuses can be broadcast, joining them to the staged lines is cheaper than staging again.
        feed = _build_accepted_feed(parsed_lines, file_statuses, rejected_count)
        is_staged = not rejected_count or is_broadcastable(file_statuses)
        return write_load(
            change, prepare_load(feed, options, ["source_file"], is_staged)
        )

    write_line_errors = partial(
        change.append, LINE_PROBLEMS, find_line_errors(parsed_lines)
    )
    report, _ = run_concurrently(change.spark, load_accepted_files, write_line_errors)
    return CsvLoadReport(report.facts, report.counts, file_statuses)


def load_csv_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = SAMPLED_LOAD,
    marker: BatchMarker | None = None,
) -> CsvLoadReport:
    """Run ``write_files`` in its own transaction."""
    with scratch_scope(warehouse.spark), warehouse.change(marker) as change:
        return write_files(change, lines, options)


def load_csv_folder(
    spark: SparkSession, folder: str, location: str, options: LoadOptions = SAMPLED_LOAD
) -> CsvLoadReport:
    """Load the CSV files under ``folder`` into the warehouse at ``location``, creating it if needed."""
    with scratch_scope(spark):
        return load_csv_lines(
            read_csv_folder(spark, folder), Warehouse.create(spark, location), options
        )


def rebuild_warehouse(
    lines: DataFrame, warehouse: Warehouse, options: LoadOptions = SAMPLED_LOAD
) -> DataFrame:
    """Rebuild the star schema and marts from the CSV lines, and return the product lifecycle view.

    Existing data stays readable until the new tables are complete.
    """
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        change.start_afresh()
        write_files(change, lines, options)
        write_marts(change)
    return publish_views(warehouse)[PRODUCT_LIFECYCLE_PROFITABILITY.name]


def rebuild_from_csv_folder(
    spark: SparkSession, folder: str, location: str, options: LoadOptions = SAMPLED_LOAD
) -> DataFrame:
    """Rebuild the warehouse at ``location`` from the CSV files under ``folder``. See ``rebuild_warehouse``."""
    with scratch_scope(spark):
        lines = read_csv_folder(spark, folder)
        if lines.filter(F.col("line_text") != "").isEmpty():
            raise FileNotFoundError(
                f"There are no CSV files to rebuild from in {folder}"
            )
        return rebuild_warehouse(lines, Warehouse.create(spark, location), options)


def run_read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV records into one DataFrame, regardless of each file's column order."""
    return read_records(read_csv_lines(spark, data_dir)).records


def run_validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file passes validation, with the reason for any rejection."""
    return validate_files(parse_lines(read_csv_lines(spark, data_dir)))


def run_list_csv_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line that must be fixed before its CSV file can be loaded."""
    return find_line_errors(parse_lines(read_csv_lines(spark, data_dir)))


def run_load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV files into a new warehouse, and return its facts."""
    warehouse = Warehouse.scratch(spark)
    return get_sale_details(
        load_csv_lines(read_csv_lines(spark, data_dir), warehouse).facts, warehouse
    )


def run_audit_csv_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new warehouse, and count the rows read, retained and inserted per file."""
    return load_csv_lines(
        read_csv_lines(spark, data_dir), Warehouse.scratch(spark)
    ).file_audit


def run_rebuild_warehouse_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete warehouse from the CSV files, and return its product lifecycle view."""
    return rebuild_warehouse(read_csv_lines(spark, data_dir), Warehouse.scratch(spark))
