"""Incremental feed loading in batches, so that interrupted or repeated runs neither lose nor duplicate rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_not_null
from tillhouse.marts.upkeep import propagate_dimension_changes
from tillhouse.operators.dimensions import get_latest_prices
from tillhouse.operators.facts import FACT_KEYS
from tillhouse.operators.joins import exclude_matching_keys
from tillhouse.plans.loading import (
    FULL_LOAD,
    PreparedLoad,
    number_load,
    prepare_feed,
    set_malformed_aside,
    write_dimensions,
    write_facts,
    write_load,
)
from tillhouse.runtime import run_concurrently, scratch_scope, repartition_if_small
from tillhouse.schemas import MONEY, FACTS_WITH_LINEAGE, Table
from tillhouse.sources.feed import read_feed
from tillhouse.sources.warehouse import BatchMarker, Transaction, Warehouse

DELIVERY_LEDGER = Table(
    "delivery_ledger",
    {
        "source_file": "string",
        "rows_read": "bigint",
        "rows_malformed": "bigint",
        "rows_dropped": "bigint",
    },
)

# Log of the source row_seq of each product's price. The highest row_seq corresponds to the stored price.
PRICE_SOURCES = Table("price_sources", {"product_name": "string", "row_seq": "bigint"})

# Compact the log to one row per product once it has grown by this many loads.
_COMPACTION_THRESHOLD = 16


def _get_latest_seq_per_product(rows: DataFrame) -> DataFrame:
    return (
        rows.dropna(subset=["product_name"])
        .groupBy("product_name")
        .agg(F.max("row_seq").alias("row_seq"))
    )


def _filter_stale_prices(change: Transaction, load: PreparedLoad) -> DataFrame:
    """Return the batch's latest prices, excluding those superseded by an already loaded feed row."""
    incoming = get_latest_prices(load.sampled).join(
        _get_latest_seq_per_product(change.read(PRICE_SOURCES)), "product_name", "left"
    )
    return incoming.filter(
        F.col("row_seq").isNull() | (F.col("last_seen") > F.col("row_seq"))
    ).drop("row_seq")


def _record_price_sources(change: Transaction, load: PreparedLoad) -> None:
    change.append(PRICE_SOURCES, _get_latest_seq_per_product(load.sampled))
    if len(change.folders(PRICE_SOURCES)) > _COMPACTION_THRESHOLD:
        change.replace(
            PRICE_SOURCES, _get_latest_seq_per_product(change.read(PRICE_SOURCES))
        )


def _record_deliveries(change: Transaction, load: PreparedLoad) -> None:
    set_malformed_aside(change, load)
    ledger_entries = load.parsed.groupBy("source_file").agg(
        F.count("*").alias("rows_read"),
        F.count_if(~F.col("is_valid")).alias("rows_malformed"),
        F.count_if(F.col("is_valid") & ~all_not_null(FACT_KEYS)).alias("rows_dropped"),
    )
    change.append(DELIVERY_LEDGER, ledger_entries)


def load_feed_batch(
    batch: DataFrame, warehouse: Warehouse, marker: BatchMarker | None = None
) -> None:
    """Load all valid rows from an arbitrary batch of the feed in one transaction.

    Each product ends up with the price from its highest ``row_seq``, even if batches arrive out of order.
    """
    with scratch_scope(warehouse.spark), warehouse.change(marker) as change:
        load = prepare_feed(batch, FULL_LOAD)
        run_concurrently(
            warehouse.spark,
            partial(write_load, change, load, _filter_stale_prices(change, load)),
            partial(_record_price_sources, change, load),
            partial(_record_deliveries, change, load),
        )


def publish_members(deliveries: DataFrame, warehouse: Warehouse) -> PreparedLoad:
    """Commit the dimension members of complete deliveries. This is the first load phase and is idempotent."""
    load = prepare_feed(deliveries, FULL_LOAD)
    with warehouse.change() as change:
        run_concurrently(
            warehouse.spark,
            partial(write_dimensions, change, load, _filter_stale_prices(change, load)),
            partial(_record_price_sources, change, load),
        )
        propagate_dimension_changes(change)
    return load


def publish_facts(load: PreparedLoad, warehouse: Warehouse, follows: int) -> None:
    """Atomically commit the facts, malformed rows and ledger entries. This is the second load phase."""
    with warehouse.change(follows=follows) as change:
        run_concurrently(
            warehouse.spark,
            lambda: write_facts(change, number_load(change, load)),
            partial(_record_deliveries, change, load),
        )


def load_new_deliveries(feed: DataFrame, warehouse: Warehouse) -> None:
    """Load all valid rows from deliveries (``source_file``) not yet in the ledger, as a single batch.

    To resume an interrupted load, rerun on the same feed: assigned ids are preserved and only missing data is added.
    """
    ledger_version = warehouse.version
    pending = exclude_matching_keys(
        repartition_if_small(feed),
        warehouse.read(DELIVERY_LEDGER),
        ["source_file"],
        "row_seq",
    )
    if not pending.isEmpty():
        with scratch_scope(warehouse.spark):
            publish_facts(
                publish_members(pending, warehouse),
                warehouse,
                follows=ledger_version + 1,
            )


def with_loaded_totals(
    ledger: DataFrame, warehouse: Warehouse, file_column: str
) -> DataFrame:
    """Join per-file row counts and totals from the fact table onto a ledger."""
    totals = (
        warehouse.read(FACTS_WITH_LINEAGE)
        .groupBy(F.col("source_file").alias(file_column))
        .agg(
            F.count("*").alias("facts_loaded"),
            F.sum("units_sold").alias("total_units_sold"),
            F.sum("total_sales").cast(MONEY).alias("total_sales"),
        )
    )
    return ledger.join(totals, file_column, "left").fillna({"facts_loaded": 0})


def build_delivery_report(warehouse: Warehouse) -> DataFrame:
    """Report the malformed, dropped and loaded row counts for each delivery."""
    count_aggs = [F.sum(column).alias(column) for column in DELIVERY_LEDGER.columns[1:]]
    ledger = warehouse.read(DELIVERY_LEDGER).groupBy("source_file").agg(*count_aggs)
    return with_loaded_totals(ledger, warehouse, "source_file")


def run_resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: load one delivery, interrupt another after its dimensions, then rerun the full feed."""
    warehouse = Warehouse.scratch(spark)
    feed = read_feed(spark, data_dir)
    first_file, last_file = (
        feed.groupBy("source_file")
        .count()
        .agg(F.min("source_file"), F.max("source_file"))
        .first()
    )
    if first_file != last_file:
        load_new_deliveries(feed.filter(F.col("source_file") == first_file), warehouse)
    publish_members(feed.filter(F.col("source_file") == last_file), warehouse)

    reopened_warehouse = Warehouse.open(spark, warehouse.location)
    load_new_deliveries(feed, reopened_warehouse)
    return build_delivery_report(reopened_warehouse)
