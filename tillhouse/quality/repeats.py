"""Detect duplicate sales within the feed, within the fact table, and between the two.

These jobs hash the compared columns up front so that only narrow rows are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import digest
from tillhouse.functions.sales import invoice_day
from tillhouse.operators.facts import FACT_KEYS, Dimensions, join_dimensions
from tillhouse.operators.groups import number_within
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import FACTS, RETAILER, SALE_COLUMNS
from tillhouse.sources.feed import read_feed, read_valid_sales
from tillhouse.sources.inputs import read_dimensions, read_input

# A feed row and a fact that match on these columns are treated as the same sale.
DUPLICATE_SALE_KEYS = (
    *RETAILER.natural_key,
    *FACT_KEYS,
    "invoice_date",
    "units_sold",
    "total_sales",
    "sales_method",
)


def find_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row on all sale columns, with the first occurrence and ``copy_no``."""
    hashed = checkpoint_dataframe(
        feed.select("row_seq", "source_file", digest(SALE_COLUMNS).alias("content"))
    )
    first_row_aggs = {
        "first_row_seq": F.min("row_seq"),
        "first_source_file": F.min_by("source_file", "row_seq"),
    }
    duplicates = number_within(
        hashed, ["content"], ["row_seq"], "copy_no", first_row_aggs
    ).filter(F.col("copy_no") > 1)
    return duplicates.select("row_seq", "source_file", *first_row_aggs, "copy_no")


def repeated_facts(facts: DataFrame) -> DataFrame:
    """Return facts that duplicate an earlier fact except for the ID, with the amount each adds to the marts."""
    row_hash = digest(
        [column for column in FACTS.columns if column != "transaction_id"]
    )
    hashed = checkpoint_dataframe(
        facts.select("transaction_id", "total_sales", row_hash.alias("content"))
    )
    first_row_aggs = {"first_transaction_id": F.min("transaction_id")}
    duplicates = number_within(
        hashed, ["content"], ["transaction_id"], "copy_no", first_row_aggs
    ).filter(F.col("copy_no") > 1)
    return duplicates.select(
        "transaction_id", *first_row_aggs, "copy_no", "total_sales"
    )


def already_loaded_rows(
    sales: DataFrame, facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Match typed feed rows to stored facts for the same sale, pairing the k-th row with the k-th fact."""
    row_hash = digest(DUPLICATE_SALE_KEYS).alias("content")
    enriched_facts = join_dimensions(facts, dimensions).withColumn(
        "invoice_date", invoice_day()
    )
    combined = checkpoint_dataframe(
        sales.select(row_hash, "row_seq", "source_file").unionByName(
            enriched_facts.select(row_hash, "transaction_id"), allowMissingColumns=True
        )
    )
    # Nulls sort first, so a sale's feed rows (null transaction_id) are numbered before its facts.
    count_aggs = {"offered": F.count("row_seq"), "held": F.count("transaction_id")}
    numbered = number_within(
        combined, ["content"], ["transaction_id", "row_seq"], "place", count_aggs
    )
    occurrence_number = F.col("place") - F.when(
        F.col("row_seq").isNull(), F.col("offered")
    ).otherwise(0)
    matched = numbered.withColumn("turn", occurrence_number).filter(
        F.col("turn") <= F.least("offered", "held")
    )
    columns = ("row_seq", "source_file", "transaction_id")
    return (
        matched.groupBy("content", "turn")
        .agg(*[F.max(name).alias(name) for name in columns])
        .select(*columns)
    )


def run_repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate feed rows, within or across source files."""
    return find_duplicate_rows(read_feed(spark, data_dir))


def run_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates in the fact table, such as those caused by a redelivered source file."""
    return repeated_facts(read_input(spark, data_dir, FACTS))


def run_already_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that already exist in the fact table."""
    facts = read_input(spark, data_dir, FACTS)
    return already_loaded_rows(
        read_valid_sales(spark, data_dir), facts, read_dimensions(spark, data_dir)
    )
