"""Market mart: sales, units, per-unit metrics and market share by region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    MONEY_SUM_TYPE,
    PER_UNIT_SUM_TYPE,
    count_per_unit,
    divide_to_cents,
    mean_to_cents,
    sum_per_unit,
)
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import MONEY, Table

MARKET_PERFORMANCE = Table(
    "market_performance",
    {
        "region": "string",
        "total_sales": MONEY,
        "total_units_sold": "bigint",
        "avg_sales_per_unit": MONEY,
        "avg_margin_per_unit": MONEY,
        "market_share": MONEY,
    },
)

# Intermediate aggregates the mart is derived from. All are additive across batches of facts.
MARKET_SUMS = {
    "fact_count": "bigint",
    "total_sales": MONEY_SUM_TYPE,
    "total_units_sold": "bigint",
    "unit_price_sum": PER_UNIT_SUM_TYPE,
    "unit_price_count": "bigint",
    "unit_margin_sum": PER_UNIT_SUM_TYPE,
    "unit_margin_count": "bigint",
}


def merge_market_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates that ``compute_market_totals`` produced from disjoint sets of facts."""
    agg_exprs = [
        F.sum(column).cast(sql_type).alias(column)
        for column, sql_type in MARKET_SUMS.items()
    ]
    return totals.groupBy(*by, "region", "is_matched").agg(*agg_exprs)


def _select_regions(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", "region", F.lit(True).alias("has_location"))


def aggregate_by_region_and_product(
    facts: DataFrame, locations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded totals by region and product ID. They use no stored price, so stay valid after repricing.

    ``location_id`` is retained only for unmatched locations, since the dimension row may arrive late.
    """
    sales = F.col("total_sales")
    units = F.col("units_sold")
    return (
        facts.join(_select_regions(locations), "location_id", "left")
        .withColumn(
            "location_id", F.when(F.col("has_location").isNull(), F.col("location_id"))
        )
        .groupBy(*by, "region", "has_location", "location_id", "product_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.sum(sales).alias("total_sales"),
            F.sum(units).alias("total_units_sold"),
            sum_per_unit(sales, units).alias("unit_price_sum"),
            count_per_unit(sales, units).alias("unit_price_count"),
        )
    )


def backfill_regions(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Backfill regions in stored ``aggregate_by_region_and_product`` output from late-arriving location rows."""
    resolved = totals.filter(F.col("location_id").isNull())
    unresolved = totals.dropna(subset=["location_id"]).drop("region", "has_location")
    return resolved.unionByName(
        unresolved.join(_select_regions(locations), "location_id", "left")
    )


def aggregate_at_current_prices(
    product_totals: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up ``aggregate_by_region_and_product`` output to unrounded regional totals at current product prices.

    Unit margin is a sale's unit price minus the stored price, so it can be summed without rereading the facts.
    """
    prices = products.select(
        "product_id", "price_per_unit", F.lit(True).alias("has_product")
    )
    price = F.col("price_per_unit")
    count = F.col("unit_price_count")
    with_margins = product_totals.join(prices, "product_id", "left").withColumns(
        {
            "is_matched": F.col("has_location").isNotNull()
            & F.col("has_product").isNotNull(),
            "unit_margin_sum": F.col("unit_price_sum")
            - (count * price).cast(PER_UNIT_SUM_TYPE),
            "unit_margin_count": F.when(price.isNotNull(), count),
        }
    )
    return merge_market_totals(with_margins, by)


def compute_market_totals(
    facts: DataFrame, locations: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded totals by region in a single pass over the facts.

    Facts with no matching dimension row are kept with ``is_matched`` false, as market share is based on all sales.
    """
    return aggregate_at_current_prices(
        aggregate_by_region_and_product(facts, locations, by), products, by
    )


def share_of_total(
    summary: DataFrame, value_col: str, by: Sequence[str] = ()
) -> Column:
    """Return ``value_col`` as a percentage of the grand total or its ``by`` group's total, to two decimal places."""
    total = (
        F.sum(value_col).over(Window.partitionBy(*by))
        if by
        else summary.agg(F.sum(value_col)).scalar()
    )
    return divide_to_cents(F.col(value_col) * 100, total)


def compute_market_mart(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the market mart from stored or checkpointed ``compute_market_totals`` output."""
    with_share = totals.withColumn(
        "market_share", share_of_total(totals, "total_sales", by)
    )
    return with_share.filter("is_matched").select(
        *by,
        "region",
        F.col("total_sales").cast(MONEY),
        "total_units_sold",
        mean_to_cents(F.col("unit_price_sum"), F.col("unit_price_count")).alias(
            "avg_sales_per_unit"
        ),
        mean_to_cents(F.col("unit_margin_sum"), F.col("unit_margin_count")).alias(
            "avg_margin_per_unit"
        ),
        "market_share",
    )


def market_performance(
    facts: DataFrame, locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per region, aggregating the facts that match both dimensions.

    Per-unit averages weight each sale equally. Shares are relative to all sales, so they may not sum to 100.
    """
    return compute_market_mart(
        checkpoint_dataframe(compute_market_totals(facts, locations, products))
    )
