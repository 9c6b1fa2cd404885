"""Price history and the impact of price changes on profit.

The product dimension stores only the latest price, which the mart applies to all historical sales.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import profit_at_price
from tillhouse.functions.sales import invoice_day, is_paid_sale, unit_price
from tillhouse.operators.dimensions import get_latest_prices
from tillhouse.operators.groups import forward_fill, with_median
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import FACTS, MONEY, PRODUCT, Table
from tillhouse.sources.feed import read_valid_sales
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.warehouse import Warehouse

PRICE_HISTORY = Table(
    "product_price_history",
    {
        "product_name": "string",
        "valid_from": "date",
        "valid_to": "date",
        "price_per_unit": MONEY,
        "version_no": "int",
    },
)

# Allow a few ULPs of floating-point error so that a price exactly at a threshold is not flagged.
_FLOAT_TOLERANCE_FACTOR = 1 + 2**-50


def get_daily_prices(sales: DataFrame) -> DataFrame:
    """Return the last non-null price by ``row_seq`` for each product and day in the feed."""
    return (
        sales.dropna(subset=["product_name", "invoice_date", "price_per_unit"])
        .groupBy("product_name", invoice_day().alias("sale_date"))
        .agg(F.max_by("price_per_unit", "row_seq").alias("day_price"))
    )


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history. ``valid_to`` is exclusive, and null for the current version."""
    product_window = Window.partitionBy("product_name").orderBy("sale_date")
    is_change = ~F.col("day_price").eqNullSafe(F.lag("day_price").over(product_window))
    price_changes = (
        get_daily_prices(sales).withColumn("is_change", is_change).filter("is_change")
    )
    return price_changes.select(
        "product_name",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(product_window).alias("valid_to"),
        F.col("day_price").alias("price_per_unit"),
        F.row_number().over(product_window).alias("version_no"),
    )


def profit_at_historical_price(
    facts: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute profit per product ID at both the price as of each sale date and the stored price.

    Sales before the first known price fall back to the stored price.
    """
    daily_totals = (
        facts.groupBy("product_id", invoice_day().alias("sale_date"))
        .agg(
            F.count("*").alias("facts"),
            F.sum("units_sold").alias("units"),
            F.sum("total_sales").alias("sales"),
        )
        .join(products, "product_id")
    )
    combined = checkpoint_dataframe(
        daily_totals.unionByName(get_daily_prices(sales), allowMissingColumns=True)
    )
    # Products with a null name have no price history, so salt them with their ID to avoid null-key skew.
    salted = combined.withColumn(
        "unnamed_id", F.when(F.col("product_name").isNull(), F.col("product_id"))
    )
    with_prices = forward_fill(
        salted, ["product_name", "unnamed_id"], "sale_date", "day_price"
    )

    sales_sum = F.sum("sales")
    stored_price = F.col("price_per_unit")
    historical_cost = F.sum(F.col("units") * F.coalesce("day_price", stored_price))
    return (
        with_prices.dropna(subset=["product_id"])
        .groupBy("product_id", "price_per_unit")
        .agg(
            F.sum("facts").alias("fact_count"),
            F.sum(
                F.when(F.col("day_price").isNull(), 0).otherwise(F.col("facts"))
            ).alias("facts_with_history"),
            (sales_sum - historical_cost).cast(MONEY).alias("historical_profit"),
            profit_at_price(sales_sum, F.sum("units"), stored_price).alias(
                "stored_price_profit"
            ),
        )
        .drop("price_per_unit")
    )


def compute_restated_profit(
    facts: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compare past profit at the old and new price for each sold product that loading ``sales`` would reprice."""
    current_prices = products.groupBy("product_name").agg(
        F.max("product_id").alias("product_id"),
        F.max_by("price_per_unit", "product_id").alias("old_price"),
    )
    repriced = current_prices.join(get_latest_prices(sales), "product_name").filter(
        ~F.col("old_price").eqNullSafe(F.col("new_price"))
    )
    product_totals = facts.groupBy("product_id").agg(
        F.sum("total_sales").alias("sales"), F.sum("units_sold").alias("units")
    )
    profits = repriced.join(product_totals, "product_id").select(
        "product_id",
        "product_name",
        "old_price",
        "new_price",
        profit_at_price(F.col("sales"), F.col("units"), F.col("old_price")).alias(
            "old_profit"
        ),
        profit_at_price(F.col("sales"), F.col("units"), F.col("new_price")).alias(
            "new_profit"
        ),
    )
    return profits.withColumn(
        "profit_change", (F.col("new_profit") - F.col("old_profit")).cast(MONEY)
    )


def unit_price_outliers(facts: DataFrame, max_ratio: float = 4) -> DataFrame:
    """Return facts whose unit price is more than a factor of ``max_ratio`` above or below the product's exact median."""
    unit_prices = facts.filter(is_paid_sale() & F.col("product_id").isNotNull()).select(
        "transaction_id", "product_id", unit_price().alias("unit_price")
    )
    price = F.col("unit_price")
    median = F.col("median_unit_price")
    threshold = max_ratio * _FLOAT_TOLERANCE_FACTOR
    prices_with_median = with_median(
        unit_prices, ["product_id"], "unit_price", "median_unit_price"
    )
    return prices_with_median.filter(
        (price > median * threshold) | (price * threshold < median)
    )


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product price history, with the effective date range of each price in the feed."""
    return Warehouse.scratch(spark).replace(
        PRICE_HISTORY, build_price_history(read_valid_sales(spark, data_dir))
    )


def run_profit_at_historical_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's profit at historical prices with its profit at the stored price."""
    facts, products = read_inputs(spark, data_dir, FACTS, PRODUCT)
    return profit_at_historical_price(
        facts, products, read_valid_sales(spark, data_dir)
    )


def run_restate_profit_after_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the feed's new prices would change each product's past profit."""
    facts, products = read_inputs(spark, data_dir, FACTS, PRODUCT)
    return compute_restated_profit(facts, products, read_valid_sales(spark, data_dir))


def run_unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag facts with a unit price above 4x or below 0.25x their product's median."""
    return unit_price_outliers(read_input(spark, data_dir, FACTS))
