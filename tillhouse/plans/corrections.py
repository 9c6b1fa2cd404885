"""Correct stored facts by deleting a delivery or updating amounts from resent sales.

Each operation is one transaction that rewrites only directories with affected facts and rebuilds all stored summaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_of, digest
from tillhouse.functions.sales import invoice_day
from tillhouse.marts.daily import DAILY_SALES
from tillhouse.marts.product import PRODUCT_ANALYTICS
from tillhouse.marts.refresh import rebuild_summaries
from tillhouse.marts.upkeep import DAILY_SUMMARY, PRODUCT_MART, start_upkeep
from tillhouse.operators.cleaning import drop_null_keys
from tillhouse.operators.facts import FACT_KEYS, Dimensions, join_dimensions
from tillhouse.operators.joins import enrich, lookup
from tillhouse.operators.sampling import dedup_keep_first
from tillhouse.plans.loading import FULL_LOAD, load_sales
from tillhouse.runtime import scratch_scope, stage_to_parquet
from tillhouse.schemas import FACTS, RETAILER, FACTS_WITH_LINEAGE, Table
from tillhouse.sources.feed import parse_feed, read_feed, filter_valid_rows
from tillhouse.sources.warehouse import Warehouse

# A feed row is a resent sale if it matches a fact on all of these columns and none of them is null.
SALE_MATCH_KEYS = (
    *RETAILER.natural_key,
    *FACT_KEYS,
    "invoice_date",
    "units_sold",
    "sales_method",
)
AMOUNT_COLUMNS = ("total_sales", "operating_profit", "operating_margin")

CORRECTIONS = Table(
    "fact_corrections",
    {
        "warehouse_version": "bigint",
        "transaction_id": "bigint",
        "row_seq": "bigint",
        "is_changed": "boolean",
    }
    | {
        f"{prefix}_{amount}": FACTS.types[amount]
        for prefix in ("old", "new")
        for amount in AMOUNT_COLUMNS
    },
)


def delete_delivery_facts(spark: SparkSession, location: str, source_file: str) -> int:
    """Delete the facts loaded from ``source_file`` and return the number of rows deleted.

    Other facts keep their ids, and dimensions and prices are unchanged. The ledgers are also unchanged, which
    prevents a restarted load from re-ingesting the delivery. The operation is idempotent.
    """
    warehouse = Warehouse.open(spark, location)
    should_delete = F.col("source_file").eqNullSafe(source_file)
    version = warehouse.version
    deleted_count = warehouse.read(FACTS_WITH_LINEAGE).filter(should_delete).count()
    if deleted_count:
        with scratch_scope(spark), warehouse.change(follows=version) as change:
            change.revise(
                FACTS_WITH_LINEAGE,
                lambda facts: facts.filter(should_delete),
                lambda facts: facts.filter(~should_delete),
            )
            rebuild_summaries(change)
    return deleted_count


def match_resent_facts(
    sales: DataFrame, facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return facts resent in the parsed sales, with their old and latest amounts. A null amount keeps the old value."""

    def select_keyed_amounts(df: DataFrame, id_column: str, prefix: str) -> DataFrame:
        amounts = [
            F.col(amount).alias(f"{prefix}_{amount}") for amount in AMOUNT_COLUMNS
        ]
        return drop_null_keys(df, SALE_MATCH_KEYS).select(
            digest(SALE_MATCH_KEYS).alias("sale"), id_column, *amounts
        )

    latest_sales = stage_to_parquet(
        dedup_keep_first(
            select_keyed_amounts(sales, "row_seq", "new"),
            ["sale"],
            F.bitwise_not("row_seq"),
        )
    )
    denormalized_facts = join_dimensions(facts, dimensions).withColumn(
        "invoice_date", invoice_day()
    )
    joined_df = enrich(
        stage_to_parquet(
            select_keyed_amounts(denormalized_facts, "transaction_id", "old")
        ),
        "transaction_id",
        [(latest_sales, ["sale"])],
    )
    is_unchanged = all_of(
        F.col(f"new_{amount}").eqNullSafe(F.col(f"old_{amount}"))
        for amount in AMOUNT_COLUMNS
    )
    return (
        joined_df.dropna(subset=["row_seq"])
        .withColumns(
            {
                f"new_{amount}": F.coalesce(f"new_{amount}", f"old_{amount}")
                for amount in AMOUNT_COLUMNS
            }
        )
        .withColumn("is_changed", ~is_unchanged)
    )


def correct_stored_facts(feed: DataFrame, location: str) -> DataFrame:
    """Update the amounts of facts resent in the feed's valid rows and return the recorded corrections."""
    spark = feed.sparkSession
    with scratch_scope(spark), Warehouse.open(spark, location).change() as change:
        resent_facts = match_resent_facts(
            filter_valid_rows(parse_feed(feed)), change.read(FACTS), change.dimensions()
        )
        corrections = change.append(
            CORRECTIONS,
            resent_facts.withColumn("warehouse_version", F.lit(change.version)),
        )
        changed_df = corrections.filter("is_changed").drop("row_seq")
        if not changed_df.isEmpty():
            amounts = {
                amount: F.coalesce(f"new_{amount}", amount) for amount in AMOUNT_COLUMNS
            }
            change.revise(
                FACTS_WITH_LINEAGE,
                lambda facts: facts.join(changed_df, "transaction_id", "left_semi"),
                lambda facts: facts.join(
                    changed_df, "transaction_id", "left"
                ).withColumns(amounts),
            )
            rebuild_summaries(change)
    return corrections


def run_unload_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, delete its largest and its latest delivery, and return the rebuilt summaries."""
    warehouse = Warehouse.scratch(spark, data_dir)
    feed = read_feed(spark, data_dir)
    counts_by_file = (
        load_sales(feed, warehouse, FULL_LOAD).facts.groupBy("source_file").count()
    )
    start_upkeep(warehouse, DAILY_SUMMARY, PRODUCT_MART)
    for sorted_df in (
        counts_by_file.orderBy(F.desc("count"), "source_file"),
        feed.orderBy(F.desc("row_seq")),
    ):
        if first_row := sorted_df.select("source_file").first():
            delete_delivery_facts(spark, warehouse.location, first_row.source_file)

    facts = warehouse.read(FACTS).withColumn("sale_date", invoice_day())
    daily_summary, product_summary = (
        lookup(
            warehouse.read(table),
            facts.groupBy(key).agg(F.count("*").alias("fact_count")),
            [key],
        )
        .withColumnRenamed("total_daily_sales", "total_sales")
        .withColumn("output_name", F.lit(table.name))
        for table, key in (
            (DAILY_SALES, "sale_date"),
            (PRODUCT_ANALYTICS, "product_id"),
        )
    )
    summaries = daily_summary.unionByName(product_summary, allowMissingColumns=True)
    return summaries.select(
        "output_name",
        "sale_date",
        "product_id",
        "fact_count",
        *PRODUCT_ANALYTICS.columns[1:],
    )


def run_correct_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the facts resent in the feed and return each with its updated daily and product summary values."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_upkeep(warehouse, DAILY_SUMMARY, PRODUCT_MART)
    corrections = correct_stored_facts(read_feed(spark, data_dir), warehouse.location)
    facts = (
        warehouse.read(FACTS)
        .join(corrections, "transaction_id")
        .withColumn("sale_date", invoice_day())
    )
    product_summary = warehouse.read(PRODUCT_ANALYTICS).select(
        "product_id", "total_profit", "avg_unit_price"
    )
    summaries = [
        (warehouse.read(DAILY_SALES), ["sale_date"]),
        (product_summary, ["product_id"]),
    ]
    return enrich(facts, "transaction_id", summaries).select(
        "transaction_id",
        "row_seq",
        "is_changed",
        *AMOUNT_COLUMNS,
        "total_daily_sales",
        "total_profit",
        "avg_unit_price",
    )
