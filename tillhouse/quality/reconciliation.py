"""Reconcile stored summary tables against the current facts. The reconciliation itself is read-only."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.daily import DAILY_SALES, daily_sales
from tillhouse.marts.market import MARKET_PERFORMANCE, market_performance
from tillhouse.marts.product import PRODUCT_ANALYTICS, product_analytics
from tillhouse.marts.refresh import write_marts
from tillhouse.marts.upkeep import update_known_daily_sales
from tillhouse.schemas import FACTS, INSERTS, LOCATION, PRODUCT, Table
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse

_MISMATCH_COLUMNS = ("problem", "wrong_columns", "stored_sales", "expected_sales")


def _find_mismatches(table: Table, stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return a null-safe diff of the stored and expected summary, using its first column as the join key."""
    key, *value_columns = table.columns
    left, right = (
        df.select(F.struct(key).alias("key"), F.struct(*value_columns).alias(side))
        for side, df in (("stored", stored), ("expected", expected))
    )
    stored_row = F.col("stored")
    expected_row = F.col("expected")
    status = (
        F.when(stored_row.isNull(), "missing")
        .when(expected_row.isNull(), "surplus")
        .otherwise("differs")
    )
    diffs = [
        F.when(~stored_row[column].eqNullSafe(expected_row[column]), column)
        for column in sorted(value_columns)
    ]
    measure = "total_sales" if "total_sales" in value_columns else "total_daily_sales"
    details = (
        status,
        F.when(status == "differs", F.concat_ws(",", *diffs)),
        stored_row[measure],
        expected_row[measure],
    )
    mismatches = left.join(right, "key", "full").filter(
        ~stored_row.eqNullSafe(expected_row)
    )
    return mismatches.select(F.lit(table.name), F.col("key")[key], *details).toDF(
        "output_name", key, *_MISMATCH_COLUMNS
    )


def reconcile_summaries(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Recompute the marts and daily summary, and report mismatches as ``missing``, ``surplus`` or ``differs``."""
    warehouse = Warehouse.open(spark, warehouse_path)
    facts, products, locations = map(warehouse.read, (FACTS, PRODUCT, LOCATION))
    recomputed = {
        PRODUCT_ANALYTICS: product_analytics(facts, products),
        MARKET_PERFORMANCE: market_performance(facts, locations, products),
        DAILY_SALES: daily_sales(facts),
    }
    mismatch_dfs = [
        _find_mismatches(table, warehouse.read(table), expected)
        for table, expected in recomputed.items()
    ]
    mismatches = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), mismatch_dfs
    )
    return mismatches.select(
        "output_name", *[table.columns[0] for table in recomputed], *_MISMATCH_COLUMNS
    )


def run_reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale summary rows after new facts update only existing dates and no mart is refreshed."""
    warehouse = Warehouse.scratch(spark, data_dir)
    with warehouse.change() as transaction:
        write_marts(transaction)
    update_known_daily_sales(warehouse, read_input(spark, data_dir, INSERTS))
    return reconcile_summaries(spark, warehouse.location)
