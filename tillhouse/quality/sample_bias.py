"""Measure the loader's sampling bias against the full feed and compute weights to correct it.

The sample takes one row per stratum regardless of its size, so small strata are overrepresented.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.formatting import format_month
from tillhouse.functions.keys import all_not_null
from tillhouse.functions.money import percentage
from tillhouse.functions.sales import invoice_month
from tillhouse.operators.cleaning import drop_null_keys
from tillhouse.operators.joins import enrich
from tillhouse.runtime import checkpoint_dataframe, stage_to_parquet
from tillhouse.schemas import MONEY, STRATUM_COLUMNS
from tillhouse.sources.feed import read_valid_sales

RAKING_MARGINS = ("sales_method", "region", "sale_month")


def _aggregate_by_stratum_and_month(sales: DataFrame) -> DataFrame:
    """Aggregate row counts and sales by stratum and month. ``is_sampled`` flags the month with the stratum's first row.

    A single pass yields both feed and sample statistics. Each window partition has at most one row per month.
    """
    monthly_stats = sales.groupBy(
        *STRATUM_COLUMNS, invoice_month().alias("sale_month")
    ).agg(
        F.count("*").alias("feed_rows"),
        F.sum("total_sales").alias("feed_sales"),
        F.min("row_seq").alias("row_seq"),
        F.min_by("total_sales", "row_seq").alias("first_sales"),
    )
    is_first = F.col("row_seq") == F.min("row_seq").over(
        Window.partitionBy(F.xxhash64(*STRATUM_COLUMNS), *STRATUM_COLUMNS)
    )
    return monthly_stats.withColumn(
        "is_sampled", all_not_null(STRATUM_COLUMNS) & is_first
    )


def compute_sample_bias(sales: DataFrame) -> DataFrame:
    """Compare feed and sample row counts, sales and sales shares for each sales method, region, state and month."""
    attributes = ["sales_method", "region", "state", "month"]
    cells = checkpoint_dataframe(
        _aggregate_by_stratum_and_month(sales)
        .withColumn("month", format_month(F.col("sale_month")))
        .groupBy(*attributes)
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.count_if("is_sampled").alias("sample_rows"),
            F.sum("feed_sales").alias("feed_sales"),
            F.sum(F.when(F.col("is_sampled"), F.col("first_sales"))).alias(
                "sample_sales"
            ),
        )
    )
    count_columns = ["feed_rows", "sample_rows"]
    amount_columns = ["feed_sales", "sample_sales"]
    marginal_totals = (
        cells.unpivot(count_columns + amount_columns, attributes, "attribute", "member")
        .groupBy("attribute", "member")
        .agg(
            *[F.sum(column).alias(column) for column in count_columns],
            *[
                F.coalesce(F.sum(column), F.lit(0)).cast(MONEY).alias(column)
                for column in amount_columns
            ],
        )
    )
    return marginal_totals.withColumns(
        {
            "feed_share": percentage(
                F.col("feed_sales"), cells.agg(F.sum("feed_sales")).scalar()
            ),
            "sample_share": percentage(
                F.col("sample_sales"), cells.agg(F.sum("sample_sales")).scalar()
            ),
        }
    )


def rake_sample(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Weight the sample so that its row counts match the feed's by sales method, region and month.

    Uses iterative proportional fitting. Rows that match on all three margins always share a weight, so the
    iterations run on one row per cell rather than on the sample itself. A cell's weight is the product of one
    factor per margin, and each step recomputes one margin's small factor table by aggregating the cells.
    """
    monthly_stats = checkpoint_dataframe(
        _aggregate_by_stratum_and_month(drop_null_keys(sales, STRATUM_COLUMNS)).select(
            *RAKING_MARGINS, "feed_rows", "row_seq", "is_sampled"
        )
    )
    cells = checkpoint_dataframe(
        monthly_stats.groupBy(*RAKING_MARGINS).agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.count_if("is_sampled").alias("sample_rows"),
        )
    )
    factors: dict[str, DataFrame] = {}

    def compute_cell_weights(margins: list[str]) -> DataFrame:
        with_factors = enrich(
            cells,
            F.struct(*RAKING_MARGINS),
            [(factors[margin], [margin]) for margin in margins],
        )
        return with_factors.withColumn(
            "weight",
            math.prod((F.col(f"{m}_factor") for m in margins), start=F.lit(1.0)),
        )

    factor = F.try_divide(
        F.sum("feed_rows"), F.sum(F.col("weight") * F.col("sample_rows"))
    )
    for margin in RAKING_MARGINS * num_iterations:
        weighted_cells = compute_cell_weights(
            [other for other in factors if other != margin]
        )
        factors[margin] = stage_to_parquet(
            weighted_cells.groupBy(margin).agg(factor.alias(f"{margin}_factor"))
        )

    weights = stage_to_parquet(
        compute_cell_weights(list(factors)).select(*RAKING_MARGINS, "weight")
    )
    sample = monthly_stats.filter("is_sampled").select("row_seq", *RAKING_MARGINS)
    return enrich(sample, "row_seq", [(weights, RAKING_MARGINS)])


def run_sample_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loader's sample with the full feed by sales method, region, state and month."""
    return compute_sample_bias(read_valid_sales(spark, data_dir))


def run_rake_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the loader's sample so that it is representative of the full feed."""
    return rake_sample(read_valid_sales(spark, data_dir))
