"""Data quality checks for feed values: type validation, column profiling and arithmetic consistency."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.loading import QUARANTINE
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import FEED, MARGIN, MONEY, SALE_COLUMNS, Table
from tillhouse.sources.feed import (
    clean_feed,
    get_malformed_rows,
    find_malformed_values,
    parse_feed,
    read_feed,
    read_valid_sales,
    filter_valid_rows,
)
from tillhouse.sources.warehouse import Warehouse

STAGED_FEED = Table(
    "staged_feed",
    FEED.types
    | {
        "invoice_date": "date",
        "price_per_unit": MONEY,
        "units_sold": "int",
        "total_sales": MONEY,
        "operating_profit": MONEY,
        "operating_margin": MARGIN,
    },
)

TEXT_COLUMNS = tuple(
    column for column in SALE_COLUMNS if FEED.types[column] == "string"
)


def quarantine_feed(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage valid rows with parsed types, quarantine invalid rows in raw form, and return the malformed values."""
    parsed = parse_feed(feed)
    with warehouse.change() as transaction:
        quarantined, _ = run_concurrently(
            warehouse.spark,
            partial(transaction.append, QUARANTINE, get_malformed_rows(parsed)),
            partial(transaction.append, STAGED_FEED, filter_valid_rows(parsed)),
        )
    return find_malformed_values(quarantined)


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: str, max_length: int = 255
) -> DataFrame:
    """Count nulls, blanks, distinct values and values longer than ``max_length`` per group and text column."""
    value_counts = (
        df.unpivot(by, list(columns), "column_name", "value")
        .groupBy(by, "column_name", "value")
        .count()
    )
    value, length = F.col("value"), F.length("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy(by, "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(F.trim(value) == "").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length).alias("max_length"),
        count_rows_where(length > max_length).alias("too_long_count"),
    )


def find_arithmetic_errors(sales: DataFrame) -> DataFrame:
    """Return typed rows where total != price * units or profit != margin * total, allowing for rounding."""

    def exceeds_tolerance(diff_column: str, multiplier_column: str) -> Column:
        # Amounts may be rounded to a dollar. A price or margin may be off by up to 0.01, scaled by its multiplier.
        tolerance = 1 + F.abs(F.col(multiplier_column) * F.lit(Decimal("0.01")))
        return F.coalesce(F.abs(diff_column) > tolerance, F.lit(False))

    sales_diff = F.col("total_sales") - F.col("price_per_unit") * F.col("units_sold")
    profit_diff = F.col("operating_profit") - F.col("operating_margin") * F.col(
        "total_sales"
    )
    diffs = sales.select(
        "row_seq",
        sales_diff.cast("decimal(30,2)").alias("sales_gap"),
        profit_diff.cast("decimal(30,4)").alias("profit_gap"),
        "units_sold",
        "total_sales",
    )
    return (
        diffs.withColumn("bad_sales", exceeds_tolerance("sales_gap", "units_sold"))
        .withColumn("bad_profit", exceeds_tolerance("profit_gap", "total_sales"))
        .filter(F.col("bad_sales") | F.col("bad_profit"))
        .drop("units_sold", "total_sales")
    )


def run_clean_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's date and numeric columns, and flag rows with malformed values."""
    return clean_feed(read_feed(spark, data_dir))


def run_quarantine_malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into staged and quarantined rows, and list each malformed value."""
    return quarantine_feed(read_feed(spark, data_dir), Warehouse.scratch(spark))


def run_profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of each source file."""
    return profile_columns(read_feed(spark, data_dir), TEXT_COLUMNS, by="source_file")


def run_check_feed_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows whose amounts are inconsistent beyond the rounding tolerance."""
    return find_arithmetic_errors(read_valid_sales(spark, data_dir))
