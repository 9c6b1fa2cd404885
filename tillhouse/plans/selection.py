"""Standalone jobs that run the loader's deduplication and sampling steps on the raw feed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_not_null
from tillhouse.operators.groups import with_aggregates
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.sampling import (
    dedup_keep_first,
    representative_sample,
    sample_exact,
    sample_per_stratum,
)
from tillhouse.plans.loading import SAMPLED_LOAD
from tillhouse.schemas import STRATUM_COLUMNS
from tillhouse.sources.feed import read_feed


def find_unsampled_rows(feed: DataFrame) -> DataFrame:
    """Return the rows excluded when sampling the first row of each complete stratum, with the ``reason``."""
    rows = feed.select("row_seq", "source_file", *STRATUM_COLUMNS)
    has_complete_stratum = all_not_null(STRATUM_COLUMNS)
    return (
        with_aggregates(rows, STRATUM_COLUMNS, {"first_row_seq": F.min("row_seq")})
        .filter(~has_complete_stratum | (F.col("row_seq") != F.col("first_row_seq")))
        .select(
            "row_seq",
            "source_file",
            F.when(has_complete_stratum, "repeated_stratum")
            .otherwise("incomplete_stratum")
            .alias("reason"),
            F.when(has_complete_stratum, F.col("first_row_seq")).alias("kept_row_seq"),
        )
    )


def run_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feed row of each stratum, with the stratum's row count."""
    return dedup_keep_first(
        read_feed(spark, data_dir), STRATUM_COLUMNS, count_as="stratum_rows"
    )


def run_sample_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random feed row from each complete stratum."""
    detail_columns = ("row_seq", "invoice_date", "total_sales")
    feed = read_feed(spark, data_dir).select(*STRATUM_COLUMNS, *detail_columns)
    return sample_per_stratum(feed, STRATUM_COLUMNS, count_as="stratum_rows").select(
        *STRATUM_COLUMNS, "stratum_rows", *detail_columns
    )


def run_unsampled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed rows excluded from the loader's sample, each with the row retained instead."""
    return find_unsampled_rows(read_feed(spark, data_dir))


def run_sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 500 feed rows at random."""
    feed = read_feed(spark, data_dir).select(
        "row_seq", "source_file", "product_name", "total_sales"
    )
    return sample_exact(feed, SAMPLED_LOAD.min_rows)


def run_representative_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the feed (at least 500 rows), covering every complete stratum."""
    feed = read_feed(spark, data_dir).select("row_seq", *STRATUM_COLUMNS)
    sample = representative_sample(
        feed, STRATUM_COLUMNS, max(SAMPLED_LOAD.min_rows, math.ceil(feed.count() / 2))
    )
    numbered = number_rows(sample, ["is_top_up", "row_seq"], "sample_no")
    return numbered.select("sample_no", "is_top_up", *feed.columns)
