"""Product mart: first sale date, volume, profit and lifecycle stage for each product dimension row.

The product's stored price is the only cost data in the warehouse. "Profit" is therefore revenue minus
the cost of the units at that price, and can be negative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    count_per_unit,
    mean_to_cents,
    profit_at_price,
    sum_per_unit,
)
from tillhouse.functions.sales import invoice_day, lifecycle_stage
from tillhouse.schemas import MONEY, Table

PRODUCT_ANALYTICS = Table(
    "product_analytics",
    {
        "product_id": "bigint",
        "date_first_sold": "date",
        "total_units_sold": "bigint",
        "total_sales": MONEY,
        "total_profit": MONEY,
        "avg_unit_price": MONEY,
        "avg_unit_cost": MONEY,
        "lifecycle_stage": "string",
    },
)


def product_totals(facts: DataFrame) -> DataFrame:
    """Compute unrounded totals by product ID. They use no stored price, so stay valid after repricing."""
    sales = F.col("total_sales")
    units = F.col("units_sold")
    return facts.groupBy("product_id").agg(
        F.count("*").alias("fact_count"),
        F.min(invoice_day()).alias("date_first_sold"),
        F.sum(units).alias("total_units_sold"),
        F.sum(sales).alias("total_sales"),
        sum_per_unit(sales, units).alias("unit_price_sum"),
        count_per_unit(sales, units).alias("unit_price_count"),
    )


def compute_product_mart(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Build the product mart from ``product_totals`` output, dropping IDs missing from the product dimension."""
    sales = F.col("total_sales")
    units = F.col("total_units_sold")
    price = F.col("price_per_unit")
    return totals.join(products, "product_id").select(
        "product_id",
        "date_first_sold",
        "total_units_sold",
        sales.cast(MONEY),
        profit_at_price(sales, units, price).alias("total_profit"),
        mean_to_cents(F.col("unit_price_sum"), F.col("unit_price_count")).alias(
            "avg_unit_price"
        ),
        price.alias("avg_unit_cost"),
        lifecycle_stage(units).alias("lifecycle_stage"),
    )


def product_analytics(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return metrics for each product dimension row with sales. The average price is not weighted by quantity.

    Facts are aggregated before the dimension join to avoid skew from best-selling products.
    """
    return compute_product_mart(product_totals(facts), products)
