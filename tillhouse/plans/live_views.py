"""Incremental view maintenance for fact inserts and price updates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.upkeep import (
    MARKET_MART,
    PRODUCT_MART,
    apply_inserts,
    start_upkeep,
)
from tillhouse.marts.views import VIEWS, publish_views
from tillhouse.plans.members import reprice_products
from tillhouse.schemas import INSERTS
from tillhouse.sources.feed import read_valid_sales
from tillhouse.sources.inputs import read_input
from tillhouse.sources.streams import split_into_batches
from tillhouse.sources.warehouse import Warehouse


def enable_view_maintenance(warehouse: Warehouse, database: str | None = None) -> None:
    """Build both marts and publish their views. After any later transaction, each view matches a full rebuild."""
    start_upkeep(warehouse, PRODUCT_MART, MARKET_MART)
    publish_views(warehouse, database)


def run_keep_views_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both views, apply the insert log and the feed's prices, and return the union of the updated views."""
    warehouse = Warehouse.scratch(spark, data_dir)
    enable_view_maintenance(warehouse)
    batches = split_into_batches(read_input(spark, data_dir, INSERTS), batches=2)

    def apply_batches(folders: list[str]) -> None:
        for folder in folders:
            apply_inserts(warehouse, spark.read.schema(INSERTS.ddl).parquet(folder))

    apply_batches(batches[:1])
    reprice_products(warehouse, read_valid_sales(spark, data_dir), add_unknown=False)
    apply_batches(batches[1:])

    view_dfs = [
        spark.table(view.name).withColumn("view_name", F.lit(view.name))
        for view in VIEWS
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
    )
    key_columns = ("view_name", "product_name", "region")
    return combined.select(*key_columns, *combined.drop(*key_columns).columns)
