"""Detect spelling variants, typos and hot keys that would cause duplicate dimension members or data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text, typo_distance, typo_blocking_keys
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import FEED, RETAILER
from tillhouse.sources.inputs import read_input, read_inputs

NAME_COLUMNS = (
    "retailer_name",
    "product_name",
    "region",
    "state",
    "city",
    "sales_method",
)

# Expected sample count of a value exactly at the frequency threshold. The value is missed if it is sampled
# less than half as often, which has a probability below 1e-50.
_EXPECTED_SAMPLE_OCCURRENCES = 1000


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return spellings that differ from another only in case, accents or leading and trailing spaces.

    The preferred spelling in each group is the most frequent one, with ties broken by code point order.
    """
    spelling_counts = checkpoint_dataframe(
        df.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", normalize_text(F.col("spelling")))
    )
    sort_key = F.struct((-F.col("row_count")).alias("rarity"), "spelling")
    groups = spelling_counts.groupBy("column_name", "folded").agg(
        F.min(sort_key)["spelling"].alias("preferred_spelling"),
        F.count("*").alias("variant_count"),
    )
    variants = lookup(
        spelling_counts,
        groups.filter(F.col("variant_count") > 1),
        ["column_name", "folded"],
        "inner",
    )
    return variants.select(
        "column_name", "spelling", "preferred_spelling", "row_count", "variant_count"
    )


def _normalize_name(column: str) -> Column:
    return F.lower(F.trim(column))


def _generate_blocking_keys(names: DataFrame, column: str) -> DataFrame:
    """Return each name's blocking keys, replacing the name with its hash to reduce shuffle size."""
    normalized = names.select(
        F.xxhash64(column).alias(f"{column}_hash"),
        _normalize_name(column).alias("form"),
    )
    return normalized.select(
        f"{column}_hash", F.explode(typo_blocking_keys(F.col("form"))).alias("typo_key")
    )


def fuzzy_match_names(feed: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Pair each unmatched feed name with every stored name within one edit, ignoring case and padding.

    Names are joined on blocking keys, so the cost scales with the matches rather than the Cartesian product.
    """
    stored_names = checkpoint_dataframe(
        dimension.select(F.col(column).alias("stored_name")).dropna().distinct()
    )
    unmatched_names = checkpoint_dataframe(
        feed.groupBy(F.col(column).alias("feed_name"))
        .agg(F.count("*").alias("feed_rows"))
        .dropna()
        .join(stored_names, F.col("feed_name") == F.col("stored_name"), "left")
        .filter(F.col("stored_name").isNull())
        .drop("stored_name")
    )
    candidate_pairs = (
        _generate_blocking_keys(unmatched_names, "feed_name")
        .join(_generate_blocking_keys(stored_names, "stored_name"), "typo_key")
        .drop("typo_key")
        .distinct()
        .join(unmatched_names, F.col("feed_name_hash") == F.xxhash64("feed_name"))
        .join(stored_names, F.col("stored_name_hash") == F.xxhash64("stored_name"))
    )
    edit_distance = typo_distance(
        _normalize_name("feed_name"), _normalize_name("stored_name")
    )
    scored_pairs = candidate_pairs.select(
        "feed_name", "stored_name", edit_distance.alias("edit_distance"), "feed_rows"
    )
    return scored_pairs.filter(F.col("edit_distance") >= 0)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return values that occur in at least ``min_share`` of the rows, without shuffling the long tail.

    A sample identifies the candidates, about ``2 / min_share`` per column at most. A full scan then
    counts them.
    """

    def count_values(source_df: DataFrame) -> DataFrame:
        unpivoted = source_df.unpivot(
            [], list(columns), "column_name", "key_value"
        ).dropna()
        return unpivoted.groupBy("column_name", "key_value").agg(
            F.count("*").alias("approx_rows")
        )

    total_rows = max(df.count(), 1)
    fraction = min(1.0, _EXPECTED_SAMPLE_OCCURRENCES / (min_share * total_rows))
    sample_counts = count_values(df.select(*columns).sample(fraction, seed=1))
    candidate_counts = sample_counts.filter(
        F.col("approx_rows") >= min_share * total_rows * fraction / 2
    )
    candidates = [row.key_value for row in candidate_counts.collect()]

    candidate_exprs = [
        F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
        for column in columns
    ]
    return count_values(df.select(*candidate_exprs)).filter(
        F.col("approx_rows") / total_rows >= min_share
    )


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of the feed's names and locations, with the preferred spelling for each."""
    return find_spelling_variants(read_input(spark, data_dir, FEED))


def run_match_misspelled_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stored retailer names within one edit of each unmatched feed name."""
    return fuzzy_match_names(
        *read_inputs(spark, data_dir, FEED, RETAILER), "retailer_name"
    )


def run_approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, retailers and cities that occur in at least 1% of feed rows."""
    return find_frequent_values(
        read_input(spark, data_dir, FEED), ("product_name", "retailer_name", "city")
    )
