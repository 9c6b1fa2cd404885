"""Approximate market metrics from sketches and samples, trading bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import is_sampled
from tillhouse.functions.money import percentage
from tillhouse.functions.sales import invoice_month, month_number
from tillhouse.operators.facts import join_dimensions
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import FACTS, LOCATION, MONEY
from tillhouse.sources.inputs import read_inputs

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_QUANTILES = {"p50_sales": 0.5, "p90_sales": 0.9, "p99_sales": 0.99}


def estimate_active_members(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate distinct active products and retailers per region, by month and over the trailing 12 months.

    The 12-month estimates merge the monthly HyperLogLog sketches, so the facts are scanned only once.
    """
    sketch_columns = {
        "approx_products": "product_id",
        "approx_retailers": "retailer_entry_id",
    }
    monthly_sketches = (
        facts.dropna(subset=["invoice_date"])
        .join(locations, "location_id")
        .groupBy("region", invoice_month().alias("sale_month"))
        .agg(
            F.count("*").alias("fact_count"),
            *[
                F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ],
        )
    )
    window = (
        Window.partitionBy("region")
        .orderBy(month_number(F.col("sale_month")))
        .rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "region",
        "sale_month",
        "fact_count",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_columns],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(
                f"{name}_12_months"
            )
            for name in sketch_columns
        ],
    )


def estimate_sale_quantiles(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per region and sales method."""
    percentiles = F.percentile_approx(
        "total_sales", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    group_stats = (
        facts.dropna(subset=["total_sales"])
        .join(locations, "location_id")
        .groupBy("region", "sales_method")
        .agg(F.count("*").alias("fact_count"), percentiles.alias("amounts"))
    )
    quantile_columns = {
        name: F.col("amounts")[index] for index, name in enumerate(_QUANTILES)
    }
    return group_stats.withColumns(quantile_columns).drop("amounts")


def estimate_market_share(
    facts: DataFrame, locations: DataFrame, scale_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Estimate regional sales and market share from a reproducible ``1 / scale_factor`` random sample of facts.

    The result has a row for every region, including the null region, even if none of its facts were sampled.
    """
    sample = join_dimensions(
        facts.filter(is_sampled(1 / scale_factor, seed, "transaction_id")),
        {LOCATION: locations},
    )
    null_region = facts.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).cast("string").alias("region")
    )
    regions = locations.select("region").unionByName(null_region)
    scaled_sales = F.coalesce(F.sum("total_sales"), F.lit(0)) * scale_factor
    estimates = checkpoint_dataframe(
        sample.unionByName(regions, allowMissingColumns=True)
        .groupBy("region")
        .agg(
            F.count("transaction_id").alias("sample_rows"),
            scaled_sales.cast(MONEY).alias("estimated_sales"),
        )
    )
    grand_total = estimates.agg(F.sum("estimated_sales")).scalar()
    return estimates.withColumn(
        "estimated_share", percentage(F.col("estimated_sales"), grand_total)
    )


def run_approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active product and retailer counts per region, by month and by trailing year."""
    return estimate_active_members(*read_inputs(spark, data_dir, FACTS, LOCATION))


def run_approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 sale amounts per region and sales method."""
    return estimate_sale_quantiles(*read_inputs(spark, data_dir, FACTS, LOCATION))


def run_estimate_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regional sales and market shares from a 10% sample of the facts."""
    return estimate_market_share(*read_inputs(spark, data_dir, FACTS, LOCATION))
