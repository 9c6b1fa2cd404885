"""Convert between sales rows (natural keys for retailer, product and location) and facts (surrogate keys)."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import conform_to_schema, drop_null_keys
from tillhouse.operators.dimensions import FEED_ORDER, latest_key_map
from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import number_by_sequence, number_rows
from tillhouse.operators.sampling import dedup_keep_first
from tillhouse.schemas import LOCATION, PRODUCT, FACTS_WITH_LINEAGE, Dimension

Dimensions = Mapping[Dimension, DataFrame]

# Columns that must be non-null for a sale to be loaded as a fact. The retailer is optional.
FACT_KEYS = (*PRODUCT.natural_key, *LOCATION.natural_key)

# Limits on the id blocks collected from a batch, the range predicates pushed down to a scan, and the ids broadcast.
_MAX_ID_BLOCKS = 4096
_MAX_ID_RANGES = 64
_MAX_BROADCAST_IDS = 1_000_000


def resolve_keys(
    sales: DataFrame, dimensions: Dimensions, row_id: str = "row_seq"
) -> DataFrame:
    """Add each dimension's surrogate key by natural key, or null if unmatched. Never duplicates rows."""
    key_maps = [
        (
            latest_key_map(dimension_df, dimension).drop("entry_count"),
            dimension.natural_key,
        )
        for dimension, dimension_df in dimensions.items()
    ]
    return enrich(sales, row_id, key_maps)


def join_dimensions(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join facts to their dimensions. Dimension columns are null for a null or unmatched id."""
    lookups = [
        (dimension_df, [dimension.id_column])
        for dimension, dimension_df in dimensions.items()
    ]
    return enrich(facts, "transaction_id", lookups)


def with_product_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` by ``product_id``, dropping rows with no match or a null name."""
    return df.join(products.select("product_id", "product_name").dropna(), "product_id")


def with_location_levels(
    df: DataFrame, locations: DataFrame, *levels: str
) -> DataFrame:
    """Add the given location levels by ``location_id``, dropping rows with no match or a null in any of them."""
    return df.join(locations.select("location_id", *levels).dropna(), "location_id")


def assign_transaction_ids(
    sales: DataFrame, order: Sequence[str] = FEED_ORDER, first_id: int = 1
) -> DataFrame:
    """Keep sales with a product and a location, and assign consecutive ``transaction_id`` values by ``order``."""
    valid_sales = drop_null_keys(sales, FACT_KEYS).drop("price_per_unit")
    if tuple(order) in (FEED_ORDER, ("source_file", *FEED_ORDER)):
        return number_by_sequence(
            valid_sales, "row_seq", "transaction_id", first_id, per=order[:-1]
        )
    return number_rows(valid_sales, order, "transaction_id", first_id)


def build_facts(numbered_sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build facts from ``assign_transaction_ids`` output. Its members must already exist in the dimensions."""
    return conform_to_schema(
        resolve_keys(numbered_sales, dimensions, "transaction_id"), FACTS_WITH_LINEAGE
    )


def deduplicate_inserts(inserts: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once log by transaction id, counting ``deliveries``. Assumes duplicates are identical."""
    return dedup_keep_first(
        inserts, ["transaction_id"], F.lit(0), count_as="deliveries"
    )


def _compute_id_ranges(inserts: DataFrame) -> tuple[list[tuple[int, int]], int]:
    """Return ranges that cover the batch's ids but exclude its widest gaps, and the batch's row count."""
    aggregates = (
        F.min("transaction_id").alias("low"),
        F.max("transaction_id").alias("high"),
        F.count("*").alias("rows"),
    )
    for bits in range(6, 64, 8):
        block_stats = inserts.groupBy(F.shiftright("transaction_id", bits)).agg(
            *aggregates
        )
        if (
            len(
                blocks := block_stats.orderBy("low").limit(_MAX_ID_BLOCKS + 1).collect()
            )
            <= _MAX_ID_BLOCKS
        ):
            break
    gaps = {i: blocks[i].low - blocks[i - 1].high for i in range(1, len(blocks))}
    splits = nlargest(
        _MAX_ID_RANGES - 1, (i for i in gaps if gaps[i] > 2**bits), gaps.get
    )
    ranges = [
        (blocks[start].low, blocks[stop - 1].high)
        for start, stop in pairwise(sorted({0, *splits, len(blocks)}))
    ]
    return ranges, sum(block.rows for block in blocks)


def with_is_stored(
    df: DataFrame, inserts: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Flag rows whose transaction id is in ``existing_df`` as ``is_stored``. ``df`` must have the ids of ``inserts``.

    Ids increase in load order, so Parquet statistics let the scan skip data outside the batch's id ranges.
    Unless the batch is too large, its ids are then broadcast to avoid shuffling the existing ids.
    """
    ranges, row_count = _compute_id_ranges(inserts)
    is_in_range = reduce(
        operator.or_,
        [F.col("transaction_id").between(*bounds) for bounds in ranges],
        F.lit(False),
    )
    existing_ids = existing_df.select(
        "transaction_id", F.lit(True).alias("is_stored")
    ).filter(is_in_range)
    if row_count <= _MAX_BROADCAST_IDS:
        existing_ids = F.broadcast(
            existing_ids.join(
                F.broadcast(inserts.select("transaction_id")),
                "transaction_id",
                "left_semi",
            )
        )
    return df.join(existing_ids, "transaction_id", "left").fillna({"is_stored": False})


def filter_new_inserts(inserts: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the deduplicated inserts whose transaction id is not in ``existing_df``."""
    new_inserts = with_is_stored(
        deduplicate_inserts(inserts), inserts, existing_df
    ).filter(~F.col("is_stored"))
    return new_inserts.select(*inserts.columns)
