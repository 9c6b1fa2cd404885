"""Daily summary: total sales per invoice date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sales import invoice_day
from tillhouse.schemas import MONEY, Table

DAILY_SALES = Table("daily_sales", {"sale_date": "date", "total_daily_sales": MONEY})

# Sales skipped when only existing dates were updated. The next merge applies them to match a full rebuild.
SKIPPED_SALES = Table("daily_sales_skipped", DAILY_SALES.types)


def _select_sales_amounts(facts: DataFrame) -> DataFrame:
    return facts.select(
        invoice_day().alias("sale_date"),
        F.col("total_sales").alias("total_daily_sales"),
    )


def _sum_by_date(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("sale_date").agg(
        F.sum("total_daily_sales").cast(MONEY).alias("total_daily_sales")
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """Sum sales by invoice date, grouping null dates into one row. A total is null if all its amounts are null."""
    return _sum_by_date(_select_sales_amounts(facts))


def update_existing_dates(summary: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Apply new facts to existing dates only, adding ``previous_sales`` and ``facts_applied`` columns."""
    new_sales = (
        _select_sales_amounts(new_facts)
        .dropna(subset=["sale_date"])
        .withColumn("is_new", F.lit(True))
    )
    combined = summary.withColumn("is_new", F.lit(False)).unionByName(new_sales)
    amount = F.col("total_daily_sales")
    is_new = F.col("is_new")
    daily_totals = combined.groupBy("sale_date").agg(
        F.bool_or(~is_new).alias("is_known"),
        F.max(F.when(~is_new, amount)).alias("previous_sales"),
        F.sum(amount).cast(MONEY).alias("total_daily_sales"),
        F.count_if(is_new).alias("facts_applied"),
    )
    return daily_totals.filter("is_known").drop("is_known")


def merge_daily_sales(
    summary: DataFrame, new_facts: DataFrame, add_new_dates: bool = True
) -> DataFrame:
    """Merge in new facts to match a full rebuild, or update only existing dates if ``add_new_dates`` is false."""
    if add_new_dates:
        return _sum_by_date(summary.unionByName(_select_sales_amounts(new_facts)))
    return update_existing_dates(summary, new_facts).select(*DAILY_SALES.columns)
