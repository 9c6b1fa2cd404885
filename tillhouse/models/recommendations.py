"""Recommend products that a retailer does not sell yet but similar retailers do.

To avoid pairwise comparisons, retailers are assigned to peer groups by several rounds of weighted MinHash. The
more two assortments overlap, the more often their retailers share a group (Das, Datar, Garg and Rajaram, 2007).
A product's score for a retailer is the highest share of members selling it in any of the retailer's groups.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.dimensions import with_latest_id
from tillhouse.operators.groups import number_within
from tillhouse.operators.joins import enrich
from tillhouse.runtime import stage_to_parquet
from tillhouse.schemas import FACTS, PRODUCT, RETAILER
from tillhouse.sources.inputs import read_inputs

_RETAILER_PRODUCT_KEYS = ["retailer_entry_id", "product_id"]

# Added to the group size to penalise small groups, so one peer out of two scores lower than ten out of twenty.
_SHRINKAGE = 2

# The group of all retailers, which provides overall best sellers as a fallback when peers have no new products.
_GLOBAL_GROUP_ID = 0

# Each request for a ranking tier fans out to many rows in the join, so the per-task threshold is much lower.
_REQUESTS_PER_TASK = 1000


def count_retailer_product_sales(
    facts: DataFrame, retailers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count ``sales`` per retailer and product, merging dimension rows that share a natural key."""
    sales_counts = stage_to_parquet(
        facts.groupBy(*_RETAILER_PRODUCT_KEYS).agg(F.count("*").alias("sales"))
    )
    for dimension, dimension_df in ((RETAILER, retailers), (PRODUCT, products)):
        latest_ids = stage_to_parquet(
            with_latest_id(dimension_df, dimension).select(
                dimension.id_column, "latest_id"
            )
        )
        matched = enrich(
            sales_counts,
            F.struct(*_RETAILER_PRODUCT_KEYS),
            [(latest_ids, [dimension.id_column])],
        ).dropna(subset=["latest_id"])
        sales_counts = matched.withColumn(dimension.id_column, F.col("latest_id")).drop(
            "latest_id"
        )
    return sales_counts.groupBy(*_RETAILER_PRODUCT_KEYS).agg(
        F.sum("sales").alias("sales")
    )


def assign_peer_groups(sales_counts: DataFrame, groupings: int) -> DataFrame:
    """Return each retailer's product count (``range_size``) and peer group ids (``groups``).

    Each MinHash round assigns a group by sampling one of the retailer's products, using the same hashes for all
    retailers. Products that the retailer sells often and few others sell get a higher weight, as in TF-IDF.
    """
    seller_counts = sales_counts.groupBy("product_id").agg(
        F.count("*").alias("sellers")
    )
    retailer_count = sales_counts.agg(F.count_distinct("retailer_entry_id")).scalar()
    weighted = enrich(
        sales_counts,
        "retailer_entry_id",
        [(stage_to_parquet(seller_counts), ["product_id"])],
    ).withColumn("weight", F.col("sales") * F.log1p(retailer_count / F.col("sellers")))
    group_ids = []
    for seed in range(groupings):
        product_hash = F.xxhash64(F.lit(seed), "product_id")
        uniform = (F.shiftrightunsigned(product_hash, 11) + 1) / 2**53
        group_ids.append(F.min_by(product_hash, -F.log(uniform) / F.col("weight")))
    return weighted.groupBy("retailer_entry_id").agg(
        F.count("*").alias("range_size"),
        F.array(*group_ids, F.lit(_GLOBAL_GROUP_ID)).alias("groups"),
    )


def _rank_group_products(sales_counts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each group's products with their ``score`` and their rank by descending score (``place``)."""
    sizes = (
        memberships.select(F.explode("groups").alias("group"))
        .groupBy("group")
        .agg(F.count("*").alias("size"))
    )
    seller_counts = (
        enrich(sales_counts, "product_id", [(memberships, ["retailer_entry_id"])])
        .select(F.explode("groups").alias("group"), "product_id")
        .groupBy("group", "product_id")
        .agg(F.count("*").alias("sellers"))
    )
    score = F.col("sellers") / (F.col("size") + _SHRINKAGE)
    with_sizes = enrich(
        stage_to_parquet(seller_counts),
        "product_id",
        [(stage_to_parquet(sizes), ["group"])],
    )
    scores = with_sizes.select("group", "product_id", score.alias("score"))
    return number_within(scores, ["group"], [F.desc("score"), "product_id"], "place")


def _join_top_ranked_products(rankings: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the top ``depth`` products in its group's ranking.

    Ranks are bucketed into tiers that double in size, so even a large ``depth`` needs only a few request rows.
    Skewed join keys, such as the global group's first tier, are salted by retailer.
    """
    tier_requests = requests.withColumn(
        "tier", F.explode(F.sequence(F.lit(0), F.floor(F.log2("depth"))))
    )
    tiered_rankings = stage_to_parquet(
        rankings.withColumn("tier", F.floor(F.log2("place")))
    )
    joined = enrich(
        tier_requests,
        "retailer_entry_id",
        [(tiered_rankings, ["group", "tier"])],
        _REQUESTS_PER_TASK,
    )
    return joined.filter(F.col("place") <= F.col("depth"))


def recommend_products(
    facts: DataFrame,
    retailers: DataFrame,
    products: DataFrame,
    n: int = 10,
    groupings: int = 6,
) -> DataFrame:
    """For each retailer with sales, return the ``n`` highest-scoring products it has not sold.

    A retailer with k products excludes at most k rows of any ranking, so its recommendations are in the top
    k + n of its groups' rankings. This pruning is exact and keeps the work linear in the retailer-product pairs.
    """
    sales_counts = stage_to_parquet(
        count_retailer_product_sales(facts, retailers, products)
    )
    memberships = stage_to_parquet(assign_peer_groups(sales_counts, groupings))
    depth = F.col("range_size") + n
    requests = memberships.select(
        "retailer_entry_id", depth.alias("depth"), F.explode("groups").alias("group")
    )
    candidates = (
        _join_top_ranked_products(
            _rank_group_products(sales_counts, memberships), requests
        )
        .groupBy(*_RETAILER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
        .join(sales_counts, _RETAILER_PRODUCT_KEYS, "left")
        .filter(F.col("sales").isNull())
    )
    rank_window = Window.partitionBy("retailer_entry_id").orderBy(
        F.desc("score"), "product_id"
    )
    top_n = stage_to_parquet(
        candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= n
        )
    )
    # Only the product join can be skewed: a best seller may go to nearly all retailers, but each has at most n rows.
    return (
        enrich(top_n, "retailer_entry_id", [(products, ["product_id"])])
        .join(retailers, "retailer_entry_id")
        .select(
            "retailer_entry_id",
            *RETAILER.natural_key,
            "rank",
            "product_id",
            "product_name",
            "score"
        )
    )


def run_recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each retailer, based on what similar retailers sell."""
    return recommend_products(*read_inputs(spark, data_dir, FACTS, RETAILER, PRODUCT))
