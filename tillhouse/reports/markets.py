"""Sales reports by geography and time. Window functions run on location and date aggregates, never on raw facts."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import percentage
from tillhouse.functions.sales import invoice_day, invoice_month, month_number
from tillhouse.operators.facts import join_dimensions, with_location_levels
from tillhouse.operators.joins import lookup
from tillhouse.schemas import FACTS, LOCATION, MONEY, Table
from tillhouse.sources.inputs import read_inputs
from tillhouse.sources.warehouse import Warehouse

SALES_CUBE = Table(
    "sales_method_cube",
    {
        "all_months": "boolean",
        "all_regions": "boolean",
        "all_methods": "boolean",
        "sale_month": "date",
        "region": "string",
        "sales_method": "string",
        "fact_count": "bigint",
        "product_count": "bigint",
        "total_units_sold": "bigint",
        "total_sales": MONEY,
        "operating_profit": MONEY,
    },
)

# Maps each cube dimension to the grouping flag that marks a row as aggregated over it.
_CUBE_GROUPING_FLAGS = {
    "sale_month": "all_months",
    "region": "all_regions",
    "sales_method": "all_methods",
}
_CUBE_CELL_KEYS = (*_CUBE_GROUPING_FLAGS.values(), *_CUBE_GROUPING_FLAGS)

# Each task in the distinct product count holds up to eight cube cells per fact.
_CUBE_FACTS_PER_TASK = 125_000


def geography_rollup(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up sales to city, state, region and grand total, with each row's share of its parent level."""
    location_totals = facts.groupBy("location_id").agg(
        F.count("*").alias("facts"),
        F.sum("units_sold").alias("units"),
        F.sum("total_sales").alias("sales"),
    )
    rollup_totals = (
        location_totals.join(locations, "location_id", "left")
        .rollup("region", "state", "city")
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("facts").alias("fact_count"),
            F.sum("units").alias("total_units_sold"),
            F.sum("sales").cast(MONEY).alias("total_sales"),
        )
    )
    depth = F.col("depth")
    sales = F.col("total_sales")
    parent_window = Window.partitionBy(
        depth, F.when(depth > 1, F.col("region")), F.when(depth > 2, F.col("state"))
    )
    return rollup_totals.select(
        F.get(F.lit(["total", "region", "state", "city"]), depth).alias("geo_level"),
        *LOCATION.natural_key,
        "fact_count",
        "total_units_sold",
        "total_sales",
        F.when(depth > 0, percentage(sales, F.sum(sales).over(parent_window))).alias(
            "share_of_parent"
        ),
    )


def _count_distinct_products(facts: DataFrame, fact_count: int) -> DataFrame:
    """Return the exact distinct product count for each cube cell.

    A distinct count inside ``cube`` would shuffle eight copies of every product's cells. Instead, the cells
    (a bounded number per product) are repartitioned by product first and then expanded into grouping sets.

    The partition count is derived from ``fact_count``. Adaptive query execution would size partitions by their
    compressed bytes before the expansion, giving each task far more data than fits in memory.
    """
    grouping_sets = [
        F.struct(
            *[
                F.lit(is_total).alias(flag)
                for flag, is_total in zip(_CUBE_GROUPING_FLAGS.values(), mask)
            ],
            *[
                F.when(F.lit(not is_total), F.col(dim)).alias(dim)
                for dim, is_total in zip(_CUBE_GROUPING_FLAGS, mask)
            ],
        )
        for mask in itertools.product((False, True), repeat=len(_CUBE_GROUPING_FLAGS))
    ]
    num_partitions = (
        fact_count // _CUBE_FACTS_PER_TASK
        + facts.sparkSession.sparkContext.defaultParallelism
    )
    base_cells = (
        facts.select("product_id", *_CUBE_GROUPING_FLAGS)
        .distinct()
        .repartition(num_partitions, "product_id")
    )
    expanded_cells = base_cells.select(
        "product_id", F.inline(F.array(*grouping_sets))
    ).distinct()
    return expanded_cells.groupBy(*_CUBE_CELL_KEYS).agg(
        F.count("product_id").alias("product_count")
    )


def build_sales_cube(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate sales, profit and distinct product counts for every grouping set of month, region and sales method."""
    enriched = join_dimensions(facts, {LOCATION: locations}).withColumns(
        {
            "sale_month": invoice_month(),
            "fact_count": F.lit(1),
            "total_units_sold": F.col("units_sold"),
        }
    )
    sums = [
        F.sum(name).alias(name)
        for name in (
            "fact_count",
            "total_units_sold",
            "total_sales",
            "operating_profit",
        )
    ]
    grouping_flags = [
        (F.grouping(dim) == 1).alias(flag) for dim, flag in _CUBE_GROUPING_FLAGS.items()
    ]
    totals = (
        enriched.groupBy(*_CUBE_GROUPING_FLAGS)
        .agg(*sums)
        .cube(*_CUBE_GROUPING_FLAGS)
        .agg(*grouping_flags, *sums)
    )
    return lookup(
        totals, _count_distinct_products(enriched, facts.count()), _CUBE_CELL_KEYS
    ).select(*SALES_CUBE.columns)


def compute_monthly_growth(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each region's monthly sales, market share, and month-over-month and year-over-year growth."""
    sales = F.col("total_sales")
    sales_sum = F.sum(sales).cast(MONEY).alias("total_sales")
    dated_facts = facts.dropna(subset=["invoice_date"]).withColumn(
        "sale_month", invoice_month()
    )
    monthly_sales = (
        join_dimensions(dated_facts, {LOCATION: locations})
        .groupBy("region", "sale_month")
        .agg(sales_sum)
    )
    region_window = Window.partitionBy("region").orderBy(
        month_number(F.col("sale_month"))
    )

    def compute_growth(lag_months: int) -> Column:
        prior_sales = F.max(sales).over(
            region_window.rangeBetween(-lag_months, -lag_months)
        )
        return percentage(sales - prior_sales, F.abs(prior_sales))

    return monthly_sales.withColumns(
        {
            "market_share": percentage(
                sales, F.sum(sales).over(Window.partitionBy("sale_month"))
            ),
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
        }
    )


def compute_daily_moving_sales(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute 7-day, 28-day and year-to-date sales per state for every day from its first sale to its last."""
    state_keys = ("region", "state")
    state_window = Window.partitionBy(*state_keys).orderBy("sale_date")
    daily_totals = (
        with_location_levels(
            facts.dropna(subset=["invoice_date"]), locations, *state_keys
        )
        .groupBy(*state_keys, invoice_day().alias("sale_date"))
        .agg(F.count("*").alias("facts"), F.sum("total_sales").alias("sales"))
    )
    # Fill date gaps by exploding each sale date into one row per day until the next sale date.
    days_to_next = F.coalesce(
        F.datediff(F.lead("sale_date").over(state_window), "sale_date"), F.lit(1)
    )
    is_sale_date = F.col("offset") == 0
    gap_filled = (
        daily_totals.withColumn("days", days_to_next)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .select(
            *state_keys,
            F.date_add("sale_date", "offset").alias("sale_date"),
            F.when(is_sale_date, F.col("facts")).otherwise(0).alias("fact_count"),
            F.coalesce(F.when(is_sale_date, F.col("sales")), F.lit(0))
            .cast(MONEY)
            .alias("daily_sales"),
        )
    )
    windows = {
        "sales_7_days": state_window.rowsBetween(-6, 0),
        "sales_28_days": state_window.rowsBetween(-27, 0),
        "sales_year_to_date": Window.partitionBy(
            *state_keys, F.year("sale_date")
        ).orderBy("sale_date"),
    }
    return gap_filled.withColumns(
        {
            name: F.sum("daily_sales").over(window).cast(MONEY)
            for name, window in windows.items()
        }
    )


def run_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales at the grand total, region, state and city levels."""
    return geography_rollup(*read_inputs(spark, data_dir, FACTS, LOCATION))


def run_sales_method_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the sales cube by month, region and sales method."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return warehouse.replace(
        SALES_CUBE, build_sales_cube(warehouse.read(FACTS), warehouse.read(LOCATION))
    )


def run_region_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year sales growth for each region."""
    return compute_monthly_growth(*read_inputs(spark, data_dir, FACTS, LOCATION))


def run_state_daily_moving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily sales and moving totals for each state."""
    return compute_daily_moving_sales(*read_inputs(spark, data_dir, FACTS, LOCATION))
