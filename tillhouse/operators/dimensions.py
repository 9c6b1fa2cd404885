"""Insert dimension members and look up their surrogate keys.

Strings are compared exactly. A natural key containing a null is never inserted or matched, existing ids never
change, and a natural key that is stored more than once resolves to its highest id.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import sort_key
from tillhouse.operators.cleaning import drop_null_keys
from tillhouse.operators.joins import enrich, exclude_matching_keys
from tillhouse.operators.ordering import get_max_value, number_rows
from tillhouse.runtime import stage_with_sums
from tillhouse.schemas import PRODUCT, Dimension

FEED_ORDER = ("row_seq",)


def next_id(existing_df: DataFrame, id_column: str) -> int:
    """Return the highest existing id plus one, or 1 for an empty table."""
    return (get_max_value(existing_df, id_column) or 0) + 1


def assign_surrogate_keys(
    df: DataFrame, existing_df: DataFrame, id_column: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to new rows sorted by ``order``, starting after the highest existing id."""
    return number_rows(df, order, id_column, start=next_id(existing_df, id_column))


def deduplicate_members(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the distinct keys without nulls, each with ``first_seen``, the sort key of its first row by ``order``."""
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(F.min(sort_key(order)).alias("first_seen"))
    )


def latest_key_map(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per natural key, with its highest id and its row count as ``entry_count``."""
    return (
        drop_null_keys(dimension_df, dimension.natural_key)
        .groupBy(*dimension.natural_key)
        .agg(
            F.max(dimension.id_column).alias(dimension.id_column),
            F.count("*").alias("entry_count"),
        )
    )


def with_latest_id(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the ``latest_id`` and ``entry_count`` of each dimension row's natural key."""
    key_map = latest_key_map(dimension_df, dimension).withColumnRenamed(
        dimension.id_column, "latest_id"
    )
    return enrich(
        dimension_df, dimension.id_column, [(key_map, dimension.natural_key)]
    ).withColumns(
        {
            "latest_id": F.coalesce("latest_id", dimension.id_column),
            "entry_count": F.coalesce("entry_count", F.lit(1)),
        }
    )


def find_new_members(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Return the incoming natural keys that are not in the dimension yet."""
    return exclude_matching_keys(
        deduplicate_members(incoming_df, dimension.natural_key, order),
        existing_df,
        dimension.natural_key,
    )


def build_new_entries(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Build a dimension row for each new member, assigning surrogate keys in ``first_seen`` order."""
    new_members = find_new_members(existing_df, incoming_df, dimension, order)
    return assign_surrogate_keys(
        new_members, existing_df, dimension.id_column, ["first_seen"]
    )


def insert_if_absent(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Return the existing dimension rows unchanged, plus the new rows flagged with ``is_new``."""
    new_df = (
        build_new_entries(existing_df, incoming_df, dimension, order)
        .drop("first_seen")
        .withColumn("is_new", F.lit(True))
    )
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df, allowMissingColumns=True
    )


def get_latest_prices(df: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Return each product name's latest price (even if null) as ``new_price``, with ``first_seen`` and ``last_seen``."""
    order_key = sort_key(order)
    return (
        drop_null_keys(df, PRODUCT.natural_key)
        .groupBy("product_name")
        .agg(
            F.max_by("price_per_unit", order_key).alias("new_price"),
            F.min(order_key).alias("first_seen"),
            F.max(order_key).alias("last_seen"),
        )
    )


class ProductChanges(NamedTuple):
    """Product dimension changes: ``inserted`` rows with ``first_seen``, and ``repriced`` ids with ``new_price``."""

    inserted: DataFrame
    repriced: DataFrame
    repriced_count: int

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        """Return the full dimension with these changes applied and an ``outcome`` for each row."""
        is_repriced = F.col("outcome").isNotNull()
        updated_df = existing_df.join(
            self.repriced.withColumn("outcome", F.lit("updated")), "product_id", "left"
        ).withColumns(
            {
                "price_per_unit": F.when(is_repriced, F.col("new_price")).otherwise(
                    F.col("price_per_unit")
                ),
                "outcome": F.coalesce("outcome", F.lit("unchanged")),
            }
        )
        return updated_df.select(*PRODUCT.columns, "outcome").union(
            self.inserted.select(*PRODUCT.columns, F.lit("inserted"))
        )


def compute_product_changes(
    existing_df: DataFrame, prices: DataFrame
) -> ProductChanges:
    """Compute changes from ``get_latest_prices`` output: existing names get the new price, new names the next id."""
    current_products = existing_df.groupBy("product_name").agg(
        F.max("product_id").alias("product_id"),
        F.max_by("price_per_unit", "product_id").alias("old_price"),
    )
    is_new = F.col("product_id").isNull()
    changes_df = prices.drop("last_seen").join(current_products, "product_name", "left")
    is_new_or_repriced = is_new | ~F.col("new_price").eqNullSafe(F.col("old_price"))
    changes_df, counts = stage_with_sums(
        changes_df.filter(is_new_or_repriced), {"repriced": F.when(~is_new, 1)}
    )
    new_products = changes_df.filter(is_new).select(
        "product_name", F.col("new_price").alias("price_per_unit"), "first_seen"
    )
    inserted_df = assign_surrogate_keys(
        new_products, existing_df, "product_id", ["first_seen"]
    )
    return ProductChanges(
        inserted_df,
        changes_df.filter(~is_new).select("product_id", "new_price"),
        counts["repriced"],
    )


def upsert_products(existing_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Upsert ``get_latest_prices`` output into the product dimension and return it with each row's ``outcome``."""
    return compute_product_changes(existing_df, prices).applied_to(existing_df)
