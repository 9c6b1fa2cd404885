"""A four-week forecast of each region's daily sales.

The forecast is the product of a recent level, a weekday factor, and the seasonal change across all regions
over the same weeks of the prior year. Each component uses medians, making it robust to an outlier or missing day.
Facts are aggregated by day first, so later steps operate on a bounded calendar per region.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.sales import invoice_day
from tillhouse.operators.facts import with_location_levels
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import FACTS, LOCATION, MONEY
from tillhouse.sources.inputs import read_inputs

_LEVEL_DAYS = 28
_SEASONAL_PERIOD_DAYS = 52 * 7


def _fit_seasonal_model(daily_sales: DataFrame, horizon: int) -> DataFrame:
    """Fit ``level``, ``weekday_factors`` and ``season`` for each region from historical rows (``day`` < 0)."""
    past_sales = daily_sales.filter(F.col("day") < 0)
    calendar = past_sales.groupBy("region").agg(
        F.sequence(F.min("day"), F.lit(-1)).alias("days")
    )
    history = (
        calendar.select("region", F.explode("days").alias("day"))
        .join(past_sales, ["region", "day"], "left")
        .withColumns(
            {
                "sales": F.coalesce(F.col("sales").cast("double"), F.lit(0)),
                "weekday": F.pmod("day", 7),
            }
        )
    )
    week_window = Window.partitionBy("region").orderBy("day").rowsBetween(-3, 3)
    with_factors = history.withColumn(
        "ratio", F.try_divide("sales", F.avg("sales").over(week_window))
    ).withColumn(
        "factor", F.median("ratio").over(Window.partitionBy("region", "weekday"))
    )

    def median_level(first_day: int, num_days: int) -> Column:
        in_period = F.col("day").between(first_day, first_day + num_days - 1)
        return F.median(F.when(in_period, F.try_divide("sales", "factor")))

    weekday_factors = [
        F.max(F.when(F.col("weekday") == weekday, F.col("factor")))
        for weekday in range(7)
    ]
    region_params = checkpoint_dataframe(
        with_factors.groupBy("region").agg(
            F.array(*weekday_factors).alias("weekday_factors"),
            median_level(-_LEVEL_DAYS, _LEVEL_DAYS).alias("level"),
            median_level(-_SEASONAL_PERIOD_DAYS - _LEVEL_DAYS, _LEVEL_DAYS)
            .cast(MONEY)
            .alias("level_then"),
            median_level(-_SEASONAL_PERIOD_DAYS, horizon)
            .cast(MONEY)
            .alias("outcome_then"),
        )
    )
    with_prior_year = region_params.dropna(subset=["level_then", "outcome_then"])
    baseline, outcome = with_prior_year.agg(
        F.sum("level_then"), F.sum("outcome_then")
    ).first()
    return region_params.withColumn(
        "season", F.lit(float(outcome / baseline) if baseline and baseline > 0 else 1.0)
    )


def forecast_daily_sales(
    facts: DataFrame, locations: DataFrame, start: date, horizon: int = 28
) -> DataFrame:
    """Return forecast and actual sales for ``horizon`` days from ``start``, fitting on earlier facts only."""
    daily_sales = checkpoint_dataframe(
        with_location_levels(facts, locations, "region")
        .withColumn("day", F.datediff(invoice_day(), F.lit(start)))
        .filter(F.col("day") < horizon)
        .groupBy("region", "day")
        .agg(F.sum("total_sales").alias("sales"))
    )
    weekday_factor = F.coalesce(F.get("weekday_factors", F.pmod("day", 7)), F.lit(1.0))
    return (
        _fit_seasonal_model(daily_sales, horizon)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .join(daily_sales, ["region", "day"], "left")
        .select(
            "region",
            F.date_add(F.lit(start), "day").alias("sale_date"),
            F.coalesce("sales", F.lit(0)).cast(MONEY).alias("actual_sales"),
            F.greatest(
                F.col("level") * weekday_factor * F.col("season"), F.lit(0.0)
            ).alias("forecast_sales"),
        )
    )


def run_forecast_daily_sales(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 4)
) -> DataFrame:
    """Forecast four weeks of each region's daily sales, and include actual sales for comparison."""
    return forecast_daily_sales(*read_inputs(spark, data_dir, FACTS, LOCATION), start)
