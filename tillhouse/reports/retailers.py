"""Retailer reports: performance scorecard, market concentration and entity resolution."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_not_null
from tillhouse.functions.money import percentage
from tillhouse.functions.parsing import is_blank
from tillhouse.functions.sales import invoice_day
from tillhouse.operators.components import connected_components
from tillhouse.operators.facts import with_location_levels
from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import rank_descending
from tillhouse.runtime import checkpoint_dataframe, stage_to_parquet
from tillhouse.schemas import FACTS, LOCATION, MONEY, RETAILER, Table
from tillhouse.sources.inputs import read_inputs
from tillhouse.sources.warehouse import Warehouse

RETAILER_SCORECARD = Table(
    "retailer_scorecard",
    {
        "retailer_id": "bigint",
        "retailer_name": "string",
        "fact_count": "bigint",
        "product_count": "bigint",
        "first_sale_date": "date",
        "last_sale_date": "date",
        "total_sales": MONEY,
        "operating_profit": MONEY,
        "weighted_margin": "double",
        "sales_rank": "bigint",
    },
)


def retailer_scorecard(facts: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compute sales, profit, product count, active period and sales rank per retailer.

    Facts without a retailer are grouped into a separate row. The margin is weighted by sales and uses only
    facts where both profit and sales are non-null.
    """
    has_sales_and_profit = all_not_null(["total_sales", "operating_profit"])
    measures = facts.withColumns(
        {
            "fact_count": F.lit(1),
            "first_sale_date": invoice_day(),
            "last_sale_date": invoice_day(),
            "paired_sales": F.when(has_sales_and_profit, F.col("total_sales")),
            "paired_profit": F.when(has_sales_and_profit, F.col("operating_profit")),
        }
    )
    sum_columns = (
        "fact_count",
        "total_sales",
        "operating_profit",
        "paired_sales",
        "paired_profit",
    )
    agg_exprs = [
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
        *[F.sum(column).alias(column) for column in sum_columns],
    ]
    by_product = measures.groupBy("retailer_entry_id", "product_id").agg(*agg_exprs)
    scorecard = (
        enrich(by_product, "product_id", [(retailers, ["retailer_entry_id"])])
        .groupBy(*RETAILER.natural_key)
        .agg(F.count_distinct("product_id").alias("product_count"), *agg_exprs)
    )
    margin = F.try_divide(
        F.col("paired_profit").cast("double"), F.col("paired_sales").cast("double")
    )
    scorecard = checkpoint_dataframe(scorecard.withColumn("weighted_margin", margin))
    return rank_descending(scorecard, "total_sales", "sales_rank").select(
        *RETAILER_SCORECARD.columns
    )


def retailer_concentration(
    facts: DataFrame, retailers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the top-1 and top-3 retailer sales shares and the Herfindahl index per state and quarter.

    Retailers are identified by business ID, regardless of name, and are included only where their sales are positive.
    """
    market_keys = ["region", "state", "sale_quarter"]
    sales = F.col("total_sales")
    total = F.sum("total_sales").cast(MONEY).alias("total_sales")
    by_entry_id = (
        with_location_levels(
            facts.dropna(subset=["invoice_date"]), locations, "region", "state"
        )
        .withColumn("sale_quarter", F.trunc(invoice_day(), "quarter"))
        .groupBy(*market_keys, "retailer_entry_id")
        .agg(total)
    )
    id_map = retailers.select("retailer_entry_id", "retailer_id").dropna()
    by_retailer = checkpoint_dataframe(
        by_entry_id.join(id_map, "retailer_entry_id")
        .groupBy(*market_keys, "retailer_id")
        .agg(total)
        .filter(sales > 0)
    )
    market_totals = by_retailer.groupBy(*market_keys).agg(
        F.count("*").alias("retailer_count"),
        total,
        F.sum(F.pow(sales, 2)).alias("squares"),
    )
    sales_rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(sales.desc())
    )
    top_retailer_sales = (
        by_retailer.withColumn("place", sales_rank)
        .filter(F.col("place") <= 3)
        .groupBy(*market_keys)
        .agg(F.max(sales).alias("top_one"), F.sum(sales).alias("top_three"))
    )
    return market_totals.join(top_retailer_sales, market_keys).select(
        *market_keys,
        "retailer_count",
        "total_sales",
        percentage(F.col("top_one"), sales).alias("top_share"),
        percentage(F.col("top_three"), sales).alias("top_three_share"),
        (F.col("squares") / F.pow(sales, 2) * 10_000).alias("concentration_index"),
    )


def _build_identity_edges(retailers: DataFrame) -> DataFrame:
    """Build edges from each retailer row to the lowest entry ID with its business ID and the lowest with its name.

    This yields the same connected components as linking all matching pairs, with at most two edges per row.
    """
    key_filters = {
        "retailer_id": F.col("retailer_id").isNotNull(),
        "retailer_name": ~is_blank(F.col("retailer_name")),
    }
    edges = []
    for key, is_valid_key in key_filters.items():
        nodes = retailers.filter(is_valid_key).select(
            key, F.col("retailer_entry_id").alias("right")
        )
        min_ids = nodes.groupBy(key).agg(F.min("right").alias("left"))
        edges.append(
            enrich(nodes, "right", [(min_ids, [key])])
            .filter(F.col("left") != F.col("right"))
            .drop(key)
        )
    return reduce(DataFrame.unionByName, edges)


def build_identity_groups(facts: DataFrame, retailers: DataFrame) -> DataFrame:
    """Group retailer rows that are transitively linked by business ID or name, and sum each group's sales."""
    components = connected_components(_build_identity_edges(retailers)).toDF(
        "retailer_entry_id", "component"
    )
    sales = facts.groupBy("retailer_entry_id").agg(
        F.sum("total_sales").alias("total_sales")
    )
    members = stage_to_parquet(
        retailers.select("retailer_entry_id")
        .join(components, "retailer_entry_id", "left")
        .join(sales, "retailer_entry_id", "left")
        .withColumn("component", F.coalesce("component", "retailer_entry_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("retailer_entry_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("total_sales").cast(MONEY).alias("group_sales"),
    )
    return enrich(members, "retailer_entry_id", [(groups, ["component"])]).drop(
        "component", "total_sales"
    )


def run_retailer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the retailer mart."""
    warehouse = Warehouse.scratch(spark, data_dir)
    scorecard = retailer_scorecard(warehouse.read(FACTS), warehouse.read(RETAILER))
    return warehouse.replace(RETAILER_SCORECARD, scorecard)


def run_retailer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retailer market concentration per state and quarter."""
    return retailer_concentration(
        *read_inputs(spark, data_dir, FACTS, RETAILER, LOCATION)
    )


def run_retailer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve retailer identities across name and ID changes, and sum each business's sales."""
    return build_identity_groups(*read_inputs(spark, data_dir, FACTS, RETAILER))
