"""Product trend and comparison reports.

Except in the lifecycle report, products are identified by name, which can span several dimension rows. Facts are
pre-aggregated by product ID so that best sellers do not skew the join to the product dimension.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import divide_to_cents, percentage
from tillhouse.functions.sales import (
    invoice_day,
    invoice_month,
    lifecycle_stage,
    month_number,
)
from tillhouse.operators.facts import with_location_levels, with_product_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.runtime import checkpoint_dataframe, stage_to_parquet
from tillhouse.schemas import FACTS, LOCATION, MONEY, PRODUCT
from tillhouse.sources.inputs import read_inputs

# A product gets the first class whose threshold exceeds the cumulative sales share of all higher-ranked products.
ABC_SHARES = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def lifecycle_stage_changes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the initial lifecycle stage and each dated transition per product ID, based on cumulative units."""
    daily_units = (
        facts.dropna(subset=["invoice_date", "units_sold"])
        .groupBy("product_id", invoice_day().alias("sale_date"))
        .agg(F.sum("units_sold").alias("units_sold"))
        .join(products.select("product_id"), "product_id")
    )
    date_window = Window.partitionBy("product_id").orderBy("sale_date")
    return (
        daily_units.select(
            "product_id",
            "sale_date",
            F.sum("units_sold").over(date_window).alias("cumulative_units"),
        )
        .withColumn("lifecycle_stage", lifecycle_stage(F.col("cumulative_units")))
        .withColumn("previous_stage", F.lag("lifecycle_stage").over(date_window))
        .filter(~F.col("lifecycle_stage").eqNullSafe(F.col("previous_stage")))
        .withColumn(
            "days_in_previous_stage",
            F.datediff("sale_date", F.lag("sale_date").over(date_window)),
        )
    )


def build_launch_cohorts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate active products, units and sales by cohort (month of first sale) and age in months."""
    sum_exprs = [
        F.sum("units_sold").alias("units_sold"),
        F.sum("total_sales").alias("total_sales"),
    ]
    dated_facts = facts.dropna(subset=["invoice_date"]).withColumn(
        "sale_month", invoice_month()
    )
    by_product_id = dated_facts.groupBy("product_id", "sale_month").agg(*sum_exprs)
    monthly_totals = (
        with_product_name(by_product_id, products)
        .groupBy("product_name", "sale_month")
        .agg(*sum_exprs)
    )

    age_months = month_number(F.col("sale_month")) - month_number(F.col("cohort_month"))
    cohorts = (
        monthly_totals.withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("product_name"))
        )
        .groupBy("cohort_month", age_months.alias("age_months"))
        .agg(F.count("*").alias("active_products"), *sum_exprs)
    )
    cohort_size = F.first("active_products").over(
        Window.partitionBy("cohort_month").orderBy("age_months")
    )
    return cohorts.select(
        "cohort_month",
        "age_months",
        cohort_size.alias("cohort_products"),
        "active_products",
        F.col("units_sold").alias("total_units_sold"),
        F.col("total_sales").cast(MONEY),
    )


def assign_abc_classes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive sales and classify them as A, B or C by cumulative sales share."""
    sales = F.col("total_sales")
    by_product_id = facts.groupBy("product_id").agg(F.sum(sales).alias("total_sales"))
    by_name = with_product_name(by_product_id, products).groupBy("product_name")
    totals = checkpoint_dataframe(
        by_name.agg(F.sum(sales).cast(MONEY).alias("total_sales")).filter(sales > 0)
    )
    ranked = with_running_totals(
        totals,
        [sales.desc(), "product_name"],
        {"sales_rank": F.lit(1), "sales_so_far": sales},
    ).withColumn("all_sales", totals.agg(F.sum(sales)).scalar())

    cumulative_sales = F.col("sales_so_far")
    grand_total = F.col("all_sales")
    preceding_sales = (cumulative_sales - sales).cast("decimal(30,2)")
    class_exprs = [
        F.when(preceding_sales < grand_total * F.lit(share), name)
        for name, share in ABC_SHARES.items()
    ]
    return ranked.select(
        "product_name",
        "total_sales",
        "sales_rank",
        percentage(cumulative_sales, grand_total).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def price_volume_bridge(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Split each product's year-over-year sales change into volume (at prior-year price) and residual price effects."""
    sum_exprs = [
        F.sum(column).alias(column) for column in ("total_units_sold", "total_sales")
    ]
    by_product_id = (
        facts.dropna(subset=["invoice_date", "units_sold", "total_sales"])
        .withColumnRenamed("units_sold", "total_units_sold")
        .groupBy("product_id", F.year(invoice_day()).alias("sale_year"))
        .agg(*sum_exprs)
    )
    yearly_totals = (
        with_product_name(by_product_id, products)
        .groupBy("product_name", "sale_year")
        .agg(*sum_exprs)
    )

    units = F.col("total_units_sold")
    sales = F.col("total_sales").cast(MONEY)
    previous_units = F.col("previous_units")
    previous_sales = F.col("previous_sales")
    prior_year_window = (
        Window.partitionBy("product_name").orderBy("sale_year").rangeBetween(-1, -1)
    )
    return (
        yearly_totals.select(
            "product_name",
            "sale_year",
            units,
            F.max(units).over(prior_year_window).alias("previous_units"),
            sales,
            F.max(sales).over(prior_year_window).alias("previous_sales"),
        )
        .filter((units > 0) & (previous_units > 0))
        .withColumn(
            "volume_effect",
            divide_to_cents((units - previous_units) * previous_sales, previous_units),
        )
        .withColumn(
            "price_effect",
            (sales - previous_sales - F.col("volume_effect")).cast(MONEY),
        )
    )


def get_top_products(
    facts: DataFrame, products: DataFrame, locations: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by sales for each state and sales method, breaking ties by name.

    Spark applies the rank limit within each task first, so no single task sorts all rows of a large state.
    """
    market_keys = ["sales_method", "region", "state"]
    sum_exprs = [
        F.sum("total_sales").alias("total_sales"),
        F.sum("units_sold").alias("units_sold"),
    ]
    enriched = with_location_levels(
        facts.dropna(subset=["sales_method", "total_sales"]),
        locations,
        "region",
        "state",
    )
    by_product_id = enriched.groupBy(*market_keys, "product_id").agg(*sum_exprs)
    totals = (
        with_product_name(by_product_id, products)
        .groupBy(*market_keys, "product_name")
        .agg(*sum_exprs)
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("total_sales"), "product_name"
    )
    return (
        totals.withColumn("total_sales", F.col("total_sales").cast(MONEY))
        .select(
            *market_keys,
            F.row_number().over(rank_window).alias("sales_rank"),
            "product_name",
            "total_sales",
            F.col("units_sold").alias("total_units_sold"),
        )
        .filter(F.col("sales_rank") <= n)
    )


def compute_market_reach(
    facts: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count the regions, states and cities each product sells in, with unweighted and sales-weighted city reach."""
    city_keys = LOCATION.natural_key
    sales = F.sum("total_sales").alias("total_sales")
    enriched = with_location_levels(
        facts.filter(F.col("total_sales") > 0), locations, *city_keys
    )
    by_id = enriched.groupBy("product_id", *city_keys).agg(sales)
    by_name = checkpoint_dataframe(
        with_product_name(by_id, products)
        .groupBy("product_name", *city_keys)
        .agg(sales)
    )
    city_totals = stage_to_parquet(by_name.groupBy(*city_keys).agg(sales))

    # Rolling up one level at a time gives exact counts without a distinct aggregate.
    by_city = lookup(by_name.drop("total_sales"), city_totals, city_keys).repartition(
        "product_name"
    )
    by_state = by_city.groupBy("product_name", "region", "state").agg(
        F.count("*").alias("cities"), sales
    )
    by_region = by_state.groupBy("product_name", "region").agg(
        F.count("*").alias("states"), F.sum("cities").alias("cities"), sales
    )
    reach = by_region.groupBy("product_name").agg(
        F.count("*").alias("region_count"),
        F.sum("states").alias("state_count"),
        F.sum("cities").alias("city_count"),
        sales,
    )
    return reach.withColumns(
        {
            "city_reach": percentage(
                F.col("city_count"), city_totals.agg(F.count("*")).scalar()
            ),
            "weighted_reach": percentage(
                F.col("total_sales"), city_totals.agg(sales).scalar()
            ),
        }
    ).drop("total_sales")


def compute_return_rates(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's units sold and returned (netted in the mart), refunds and return rate."""
    units = F.col("units_sold").cast("bigint")
    is_return = F.col("units_sold") < 0
    measures = {
        "units_out": F.greatest(units, F.lit(0)),
        "units_returned": F.greatest(-units, F.lit(0)),
        "refunds": F.coalesce(F.when(is_return, -F.col("total_sales")), F.lit(0)),
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    by_product_id = facts.withColumns(measures).groupBy("product_id").agg(*sum_exprs)
    totals = (
        with_product_name(by_product_id, products)
        .groupBy("product_name")
        .agg(*sum_exprs)
    )
    return_rate = percentage(F.col("units_returned"), F.col("units_out"))
    return totals.withColumns(
        {"refunds": F.col("refunds").cast(MONEY), "return_rate": return_rate}
    )


def run_lifecycle_stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates of each product's lifecycle stage transitions."""
    return lifecycle_stage_changes(*read_inputs(spark, data_dir, FACTS, PRODUCT))


def run_product_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly performance for each product launch cohort."""
    return build_launch_cohorts(*read_inputs(spark, data_dir, FACTS, PRODUCT))


def run_product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and classify them as A, B or C."""
    return assign_abc_classes(*read_inputs(spark, data_dir, FACTS, PRODUCT))


def run_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's year-over-year sales change into volume and price effects."""
    return price_volume_bridge(*read_inputs(spark, data_dir, FACTS, PRODUCT))


def run_top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by sales for each state and sales method."""
    return get_top_products(*read_inputs(spark, data_dir, FACTS, PRODUCT, LOCATION))


def run_product_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's geographic market reach."""
    return compute_market_reach(*read_inputs(spark, data_dir, FACTS, PRODUCT, LOCATION))


def run_product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's return rate and total refunds."""
    return compute_return_rates(*read_inputs(spark, data_dir, FACTS, PRODUCT))
