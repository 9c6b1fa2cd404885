"""Dimension maintenance jobs: loading members from the feed, looking up surrogate keys, and merging duplicates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_not_null
from tillhouse.marts.refresh import rebuild_summaries
from tillhouse.marts.upkeep import propagate_dimension_changes
from tillhouse.operators.dimensions import (
    insert_if_absent,
    get_latest_prices,
    upsert_products,
    with_latest_id,
)
from tillhouse.operators.facts import Dimensions, join_dimensions, resolve_keys
from tillhouse.runtime import run_concurrently, stage_to_parquet
from tillhouse.schemas import (
    DIMENSIONS,
    FEED,
    LOCATION,
    PRODUCT,
    RETAILER,
    FACTS_WITH_LINEAGE,
    Dimension,
)
from tillhouse.sources.feed import read_valid_sales
from tillhouse.sources.inputs import read_dimensions, read_input
from tillhouse.sources.warehouse import Warehouse

_ID_COLUMNS = [dimension.id_column for dimension in DIMENSIONS]


def insert_new_members(
    warehouse: Warehouse, source_rows: DataFrame, dimension: Dimension
) -> DataFrame:
    """Insert new retailers or locations from ``source_rows``, and return the full dimension with ``is_new``."""
    with warehouse.change() as change:
        entries = insert_if_absent(change.read(dimension), source_rows, dimension)
        change.append(dimension, entries.filter("is_new"))
        propagate_dimension_changes(change)
    return entries


def reprice_products(
    warehouse: Warehouse, sales: DataFrame, add_unknown: bool = True
) -> DataFrame:
    """Upsert products with their latest price from typed sales, and return the full dimension with ``outcome``.

    Incrementally maintained marts are updated with the new prices in the same transaction.
    """
    with warehouse.change() as change:
        existing = change.read(PRODUCT)
        prices = get_latest_prices(sales)
        entries = upsert_products(existing, prices).filter(
            F.lit(add_unknown) | (F.col("outcome") != "inserted")
        )
        change.replace(PRODUCT, entries)
        propagate_dimension_changes(change)
    return entries


def build_latest_key_map(dimensions: Dimensions) -> DataFrame:
    """Map every dimension row to the latest surrogate key for its natural key."""
    key_maps = [
        with_latest_id(entries, dimension).select(
            F.lit(dimension.member).alias("dimension"),
            F.col(dimension.id_column).alias("entry_id"),
            "latest_id",
            "entry_count",
        )
        for dimension, entries in dimensions.items()
    ]
    return reduce(DataFrame.unionByName, key_maps)


def _find_superseded_ids(entries: DataFrame, dimension: Dimension) -> DataFrame:
    """Map superseded ids to the latest id. Staged so a small result can be broadcast without shuffling the facts."""
    superseded = with_latest_id(entries, dimension).filter(
        F.col(dimension.id_column) != F.col("latest_id")
    )
    return stage_to_parquet(
        superseded.select(
            dimension.id_column,
            F.col("latest_id").alias(f"latest_{dimension.id_column}"),
        )
    )


def merge_duplicate_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the dimensions to the highest id per natural key and remap the facts, in one transaction.

    Returns the facts with ``is_moved``. The stored summaries and marts are rebuilt.
    """
    spark = warehouse.spark
    with warehouse.change() as change:
        dimensions = change.dimensions()
        tasks = [
            partial(_find_superseded_ids, entries, dimension)
            for dimension, entries in dimensions.items()
        ]
        superseded = dict(zip(dimensions, run_concurrently(spark, *tasks)))

        latest_id_columns = {column: f"latest_{column}" for column in _ID_COLUMNS}
        facts = (
            join_dimensions(change.read(FACTS_WITH_LINEAGE), superseded)
            .withColumns(
                {
                    column: F.coalesce(latest_id, column)
                    for column, latest_id in latest_id_columns.items()
                }
            )
            .select(
                *FACTS_WITH_LINEAGE.columns,
                F.coalesce(*latest_id_columns.values()).isNotNull().alias("is_moved"),
            )
        )
        updated_tables = {FACTS_WITH_LINEAGE: facts} | {
            dimension: entries.join(
                superseded[dimension], dimension.id_column, "left_anti"
            )
            for dimension, entries in dimensions.items()
        }
        run_concurrently(
            spark,
            *[
                partial(change.replace, table, df)
                for table, df in updated_tables.items()
            ],
        )
        rebuild_summaries(change)
    return facts


def run_insert_new_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new retailers from the feed into the retailer dimension."""
    return insert_new_members(
        Warehouse.scratch(spark, data_dir), read_input(spark, data_dir, FEED), RETAILER
    )


def run_upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from the feed into the location dimension."""
    return insert_new_members(
        Warehouse.scratch(spark, data_dir), read_input(spark, data_dir, FEED), LOCATION
    )


def run_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing products with the feed's latest price, and insert new products."""
    return reprice_products(
        Warehouse.scratch(spark, data_dir), read_valid_sales(spark, data_dir)
    )


def run_latest_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dimension rows share a natural key, and the surrogate key they resolve to."""
    return build_latest_key_map(read_dimensions(spark, data_dir))


def run_resolve_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each feed row's surrogate keys in the stored dimensions, and flag rows with all required fact keys."""
    resolved = resolve_keys(
        read_input(spark, data_dir, FEED), read_dimensions(spark, data_dir)
    )
    has_fact_keys = all_not_null([PRODUCT.id_column, LOCATION.id_column])
    return resolved.select(
        "row_seq", *_ID_COLUMNS, has_fact_keys.alias("has_fact_keys")
    )


def run_merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dimension rows that share a natural key, and flag the remapped facts."""
    facts = merge_duplicate_members(Warehouse.scratch(spark, data_dir))
    return facts.select("transaction_id", *_ID_COLUMNS, "total_sales", "is_moved")
