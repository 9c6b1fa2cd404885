"""Full refresh of the stored marts from all facts. A refresh reads the star schema but never modifies it."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.daily import DAILY_SALES
from tillhouse.marts.market import MARKET_PERFORMANCE, market_performance
from tillhouse.marts.product import PRODUCT_ANALYTICS, product_analytics
from tillhouse.marts.upkeep import (
    DAILY_SUMMARY,
    LIFECYCLE_TRACKER,
    MARKET_MART,
    PRODUCT_MART,
    get_maintained_summaries,
    start_upkeep,
)
from tillhouse.marts.views import (
    MARKET_PENETRATION,
    PRODUCT_LIFECYCLE_PROFITABILITY,
    publish_views,
)
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import FACTS, LOCATION, MONEY, PRODUCT
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import Transaction, Warehouse


def refresh_product_analytics(tables: Warehouse | Transaction) -> DataFrame:
    """Overwrite the product mart and return the stored table."""
    return tables.replace(
        PRODUCT_ANALYTICS, product_analytics(tables.read(FACTS), tables.read(PRODUCT))
    )


def refresh_market_performance(tables: Warehouse | Transaction) -> DataFrame:
    """Overwrite the market mart and return the stored table."""
    mart = market_performance(
        tables.read(FACTS), tables.read(LOCATION), tables.read(PRODUCT)
    )
    return tables.replace(MARKET_PERFORMANCE, mart)


def refresh_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Overwrite the daily summary and return the stored table."""
    start_upkeep(warehouse, DAILY_SUMMARY)
    return warehouse.read(DAILY_SALES)


def rebuild_summaries(txn: Transaction) -> None:
    """Rebuild all existing summaries and marts after stored facts are updated or deleted.

    Sums could be adjusted incrementally, but first sale dates and null totals can only be derived from the facts.
    """
    maintained_summaries = get_maintained_summaries(txn)
    steps = [summary.build for summary in maintained_summaries]
    if txn.has(PRODUCT_ANALYTICS) and PRODUCT_MART not in maintained_summaries:
        steps.append(refresh_product_analytics)
    if txn.has(MARKET_PERFORMANCE) and MARKET_MART not in maintained_summaries:
        steps.append(refresh_market_performance)
    run_concurrently(txn.spark, *[partial(step, txn) for step in steps])


def compute_control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each output's row count and total sales for reconciliation."""
    totals = [
        df.withColumnRenamed("total_daily_sales", "total_sales").agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.sum("total_sales").cast(MONEY).alias("total_sales"),
        )
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def write_marts(txn: Transaction) -> None:
    """Overwrite both marts and the daily summary, and reset the lifecycle tracker if it exists."""
    steps = [refresh_product_analytics, refresh_market_performance, DAILY_SUMMARY.build]
    if txn.has(LIFECYCLE_TRACKER.table):
        steps.append(LIFECYCLE_TRACKER.build)
    run_concurrently(txn.spark, *[partial(step, txn) for step in steps])


def refresh_marts(warehouse: Warehouse, database: str | None = None) -> DataFrame:
    """Rebuild the analytical layer in one transaction, publish both views, and return control totals."""
    with warehouse.change() as txn:
        write_marts(txn)
    tables = (PRODUCT_ANALYTICS, MARKET_PERFORMANCE, DAILY_SALES, FACTS)
    table_dfs = {table.name: warehouse.read(table) for table in tables}
    return compute_control_totals(table_dfs | publish_views(warehouse, database))


def run_refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole analytical layer and return a control total for each of its outputs."""
    return refresh_marts(Warehouse.scratch(spark, data_dir))


def run_refresh_product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product mart."""
    return refresh_product_analytics(Warehouse.scratch(spark, data_dir))


def run_product_lifecycle_profitability(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rebuild the product mart and return its view, which includes product names."""
    warehouse = Warehouse.scratch(spark, data_dir)
    refresh_product_analytics(warehouse)
    return publish_view(warehouse, PRODUCT_LIFECYCLE_PROFITABILITY)


def run_refresh_market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the market mart and return its view."""
    warehouse = Warehouse.scratch(spark, data_dir)
    refresh_market_performance(warehouse)
    return publish_view(warehouse, MARKET_PENETRATION)


def run_build_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily summary."""
    return refresh_daily_sales(Warehouse.scratch(spark, data_dir))
