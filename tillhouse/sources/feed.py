"""Read and parse the raw sales feed, whose dates and numbers arrive as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    parse_count,
    parse_currency,
    parse_day_first_date,
    parse_percent,
)
from tillhouse.operators.cleaning import clean_columns, is_malformed, parse_columns
from tillhouse.schemas import FEED
from tillhouse.sources.inputs import read_input

FEED_PARSERS = {
    "invoice_date": parse_day_first_date,
    "price_per_unit": parse_currency,
    "units_sold": parse_count,
    "total_sales": parse_currency,
    "operating_profit": parse_currency,
    "operating_margin": parse_percent,
}


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales feed."""
    return read_input(spark, data_dir, FEED)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed into typed columns, adding ``is_valid`` and, for invalid rows, their ``raw_text``."""
    return parse_columns(feed, FEED_PARSERS)


def clean_feed(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the feed and add ``is_valid``. If ``strict``, fail on a malformed value and report it in the error."""
    if strict:
        return clean_columns(feed, FEED_PARSERS, on_error="fail").withColumn(
            "is_valid", F.lit(True)
        )
    return parse_feed(feed).drop("raw_text")


def filter_valid_rows(parsed_feed: DataFrame) -> DataFrame:
    """Return the parsed rows that have no malformed values."""
    return parsed_feed.filter("is_valid").drop("is_valid", "raw_text")


def get_malformed_rows(parsed_feed: DataFrame) -> DataFrame:
    """Return the rows that failed parsing, with their raw values restored."""
    raw_columns = {column: F.col("raw_text")[column] for column in FEED_PARSERS}
    return (
        parsed_feed.filter(~F.col("is_valid"))
        .withColumns(raw_columns)
        .select(*FEED.columns)
    )


def find_malformed_values(feed: DataFrame) -> DataFrame:
    """Return one row per malformed value in the raw feed, with its lineage, ``column_name`` and ``raw_value``."""
    malformed_values = {
        column: F.when(
            is_malformed(F.col(column), parser(F.col(column))), F.col(column)
        )
        for column, parser in FEED_PARSERS.items()
    }
    return (
        feed.withColumns(malformed_values)
        .unpivot(
            ["row_seq", "source_file"], list(FEED_PARSERS), "column_name", "raw_value"
        )
        .dropna(subset=["raw_value"])
        .select("row_seq", "column_name", "source_file", "raw_value")
    )


def read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the feed, keeping only valid rows."""
    return filter_valid_rows(parse_feed(read_feed(spark, data_dir)))
