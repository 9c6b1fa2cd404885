"""Export the warehouse as CSV files in the feed format.

Each export is written to a hidden staging directory. Once it is complete, the previous export is moved to a hidden
path and the new one is renamed into place. Readers skip hidden paths, so they never see duplicate or partial exports,
and a failed export leaves the last successful one current.
"""

import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.formatting import (
    format_count,
    format_currency,
    format_day_first_date,
    format_month,
    format_percent,
)
from tillhouse.functions.sales import invoice_day, invoice_month
from tillhouse.operators.cleaning import rename_columns
from tillhouse.operators.facts import Dimensions, join_dimensions
from tillhouse.plans.csv_loading import load_csv_folder
from tillhouse.plans.loading import FULL_LOAD
from tillhouse.runtime import checkpoint_dataframe, new_scratch_path, scratch_scope
from tillhouse.schemas import CSV_HEADERS, FACTS, MONEY
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import read_dimensions, read_input

log = logging.getLogger(__name__)

_CURRENT_POINTER = "current"

# RFC 4180, preserving leading and trailing whitespace and control characters.
_CSV_FORMAT = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keeps each file small enough for one task, since a name with a line break makes a file unsplittable.
_MAX_FILE_RECORDS = 1_000_000

_NAME_COLUMNS = (
    "retailer_name",
    "region",
    "state",
    "city",
    "product_name",
    "sales_method",
)


def format_as_feed_text(sales: DataFrame) -> DataFrame:
    """Format the date and numeric columns of typed sales as strings in the feed format."""
    return sales.withColumns(
        {
            "invoice_date": format_day_first_date(invoice_day()),
            "price_per_unit": format_currency(F.col("price_per_unit")),
            "units_sold": format_count(F.col("units_sold")),
            "total_sales": format_currency(F.col("total_sales")),
            "operating_profit": format_currency(F.col("operating_profit")),
            "operating_margin": format_percent(F.col("operating_margin")),
        }
    )


def _is_multiline(df: DataFrame) -> Column:
    """Return a predicate that is true where any name column in ``df`` contains a line break."""
    names = F.concat_ws(
        "", *[column for column in _NAME_COLUMNS if column in df.columns]
    )
    return names.contains("\n") | names.contains("\r")


def _has_line_breaks(*tables: DataFrame) -> bool:
    return not reduce(
        DataFrame.union, [df.filter(_is_multiline(df)).select() for df in tables]
    ).isEmpty()


def _write_month_partitions(records: DataFrame, folder: str) -> None:
    """Append the records as CSV, partitioned by month. Rebalancing minimizes the number of files per partition."""
    writer = records.hint("rebalance", "month").write.partitionBy("month")
    writer.options(**_CSV_FORMAT, maxRecordsPerFile=_MAX_FILE_RECORDS).csv(
        folder, mode="append"
    )


def export_sales(facts: DataFrame, dimensions: Dimensions, folder: str) -> str:
    """Replace the export under ``folder`` with all facts, partitioned by invoice month, and return its path.

    The loader reads one record per line and rejects an entire file if a name contains a line break. These facts
    are therefore written to separate files, and their count is logged as a warning.
    """
    export_root = Folder(facts.sparkSession, folder)
    staging_path = f"{export_root.path}/_draft-{uuid.uuid4().hex}"

    month = F.coalesce(format_month(invoice_day()), F.lit("undated"))
    sales = join_dimensions(facts, dimensions).withColumn("month", month)
    # Check each table separately first to avoid a second join of all facts when there are no line breaks.
    is_multiline = (
        _is_multiline(sales)
        if _has_line_breaks(facts, *dimensions.values())
        else F.lit(False)
    )
    columns = [
        "transaction_id",
        *[F.col(column).alias(header) for header, column in CSV_HEADERS.items()],
        "month",
    ]

    _write_month_partitions(
        format_as_feed_text(sales.filter(~is_multiline)).select(columns), staging_path
    )
    multiline_sales = sales.filter(is_multiline)
    count, first_id = multiline_sales.agg(F.count("*"), F.min("transaction_id")).first()
    if count:
        _write_month_partitions(
            format_as_feed_text(multiline_sales).select(columns), staging_path
        )
        log.warning(
            "%d fact(s), the first being %d, have a line break in a name and will not load back.",
            count,
            first_id,
        )

    if export_root.has(_CURRENT_POINTER):
        export_root.move_in(
            f"{export_root.path}/{_CURRENT_POINTER}", f"_replaced-{uuid.uuid4().hex}"
        )
    export_root.move_in(staging_path, _CURRENT_POINTER)
    return get_current_export_path(facts.sparkSession, folder)


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current export under ``folder``."""
    export_root = Folder(spark, folder)
    if not export_root.has(_CURRENT_POINTER):
        raise FileNotFoundError(f"There is no complete export under {folder}")
    return f"{export_root.path}/{_CURRENT_POINTER}"


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export's records as unparsed strings, using warehouse column names."""
    schema = ", ".join(
        ["transaction_id bigint", *[f"`{header}` string" for header in CSV_HEADERS]]
    )
    reader = spark.read.schema(schema).options(
        **_CSV_FORMAT, multiLine=True, recursiveFileLookup=True
    )
    return rename_columns(
        reader.csv(get_current_export_path(spark, folder), mode="FAILFAST"), CSV_HEADERS
    )


def verify_export_round_trip(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Export the facts, reload them into an empty warehouse, and compare monthly row counts and sales totals.

    Facts with no product name or an incomplete location are exported, but dropped on reload.
    """
    spark = facts.sparkSession
    with scratch_scope(spark):
        export_path = export_sales(
            facts, dimensions, new_scratch_path(spark, "exports")
        )
        restored = load_csv_folder(
            spark, export_path, new_scratch_path(spark, "warehouse"), FULL_LOAD
        ).facts
        facts_by_side = {"stored": facts, "restored": restored}
        combined = reduce(
            DataFrame.union,
            [
                df.select("invoice_date", "total_sales", F.lit(side).alias("side"))
                for side, df in facts_by_side.items()
            ],
        )
        monthly_pivot = combined.groupBy(invoice_month().alias("sale_month")).pivot(
            "side", list(facts_by_side)
        )
        totals = monthly_pivot.agg(
            F.count("side").alias("facts"),
            F.sum("total_sales").cast(MONEY).alias("sales"),
        )
        return checkpoint_dataframe(
            totals.fillna({f"{side}_facts": 0 for side in facts_by_side}),
            outlives_scope=True,
        )


def run_export_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all facts as loader-compatible CSV files, and read them back."""
    folder = new_scratch_path(spark, "exports")
    export_sales(
        read_input(spark, data_dir, FACTS), read_dimensions(spark, data_dir), folder
    )
    return read_export(spark, folder)


def run_check_export_restores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip an export through the CSV loader, and compare stored and restored totals by month."""
    return verify_export_round_trip(
        read_input(spark, data_dir, FACTS), read_dimensions(spark, data_dir)
    )
