"""Deduplication and deterministic sampling.

Rows are identified by a unique ``key`` column. Selection is based on a hash of that key and the seed,
so a sample is the same regardless of input order, partitioning or task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import draw, is_sampled
from tillhouse.operators.cleaning import drop_null_keys
from tillhouse.operators.groups import number_within
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import checkpoint_dataframe

# Spark applies limits below this threshold within each task, before the shuffle.
_PRE_SHUFFLE_LIMIT_THRESHOLD = 1000

_SPARE_DEVIATIONS = 10


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column = "row_seq",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order``, treating nulls as equal. ``count_as`` names a column of group sizes.

    Uses an aggregate rather than a window, so each task shuffles only one row per key. The aggregate is
    sort-based, and the leading hash of the keys avoids nearly all string comparisons.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    grouped_df = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.min_by(F.struct(*non_key_columns), order).alias("_first"),
        F.count("*").alias("_rows"),
    )
    columns = [
        F.col(name) if name in keys else F.col("_first")[name].alias(name)
        for name in df.columns
    ]
    return grouped_df.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def _sample_per_group(
    df: DataFrame, group_keys: Sequence[str], n: int, seed: int, key: str
) -> DataFrame:
    """Sample up to ``n`` rows from each group, numbered in ``draw_no``."""
    hashed_df = df.withColumn("_draw", draw(seed, key))
    order = ["_draw", key]
    if n < _PRE_SHUFFLE_LIMIT_THRESHOLD:
        numbered_df = hashed_df.withColumn(
            "draw_no",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order)),
        )
    else:
        numbered_df = number_within(hashed_df, group_keys, order, "draw_no")
    return numbered_df.filter(F.col("draw_no") <= n).drop("_draw")


def sample_exact(
    df: DataFrame, n: int, seed: int = 1, key: str = "row_seq"
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer, numbered in ``draw_no``."""
    hashed_df = df.withColumn("_draw", draw(seed, key))
    order = ["_draw", key]
    if n < _PRE_SHUFFLE_LIMIT_THRESHOLD:
        candidates = (
            hashed_df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
        )
        numbered_df = candidates.withColumn(
            "draw_no", F.monotonically_increasing_id() + 1
        )
    else:
        # Sort only an oversampled fraction of the rows. Double the fraction if it yields too few.
        row_count = df.count()
        fraction = (n + _SPARE_DEVIATIONS * math.sqrt(n)) / max(row_count, 1)
        while (
            candidates := number_rows(
                hashed_df.filter(is_sampled(fraction, seed, key)), order, "draw_no"
            )
        ).count() < min(n, row_count):
            fraction *= 2
        numbered_df = candidates.filter(F.col("draw_no") <= n)
    return numbered_df.select("draw_no", *df.columns)


def sample_per_stratum(
    df: DataFrame,
    strata: Sequence[str],
    n: int = 1,
    seed: int = 1,
    key: str = "row_seq",
    count_as: str | None = None,
) -> DataFrame:
    """Sample up to ``n`` rows from each stratum, skipping rows with a null in any ``strata`` column."""
    valid_df = drop_null_keys(df, strata)
    if n == 1:
        return dedup_keep_first(valid_df, strata, draw(seed, key), count_as)
    sample_df = _sample_per_group(valid_df, strata, n, seed, key).drop("draw_no")
    if count_as is None:
        return sample_df
    return lookup(
        sample_df, valid_df.groupBy(*strata).agg(F.count("*").alias(count_as)), strata
    )


def unsampled_rows(
    df: DataFrame, sample_df: DataFrame, keys: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Return the rows not in the sample, matching on ``keys`` rather than on row content."""
    return df.join(sample_df.select(*keys), list(keys), "left_anti")


def top_up_sample(
    sample_df: DataFrame,
    remaining_df: DataFrame,
    min_rows: int,
    seed: int = 1,
    key: str = "row_seq",
    per: Sequence[str] = (),
    sample_rows: int | None = None,
) -> DataFrame:
    """Add random remaining rows, flagged ``is_top_up``, until there are ``min_rows`` or none remain.

    The sample is never truncated. With ``per``, the minimum applies to each group of those columns. Without it,
    the sample is counted unless ``sample_rows`` provides its size.
    """
    result = sample_df.withColumn("is_top_up", F.lit(False))
    if per:
        sample_counts = sample_df.groupBy(*per).agg(F.count("*").alias("_sampled"))
        candidates = lookup(
            _sample_per_group(remaining_df, per, min_rows, seed, key),
            sample_counts,
            per,
        )
        top_up_df = candidates.filter(
            F.col("draw_no") + F.coalesce("_sampled", F.lit(0)) <= min_rows
        )
    elif (
        shortfall := min_rows
        - (sample_df.count() if sample_rows is None else sample_rows)
    ) > 0:
        top_up_df = sample_exact(remaining_df, shortfall, seed, key)
    else:
        return result
    return result.unionByName(
        checkpoint_dataframe(
            top_up_df.select(*sample_df.columns, F.lit(True).alias("is_top_up"))
        )
    )


def representative_sample(
    df: DataFrame,
    strata: Sequence[str],
    min_rows: int = 500,
    seed: int = 1,
    key: str = "row_seq",
    per: Sequence[str] = (),
) -> DataFrame:
    """Sample one row from every stratum without nulls, then top up to ``min_rows`` from the remaining rows."""
    stratified_df = checkpoint_dataframe(
        sample_per_stratum(df, [*per, *strata], seed=seed, key=key)
    )
    # Use a different seed for the top-up; the same seed would be biased against rows not selected the first time.
    return top_up_sample(
        stratified_df,
        unsampled_rows(df, stratified_df, [*per, key]),
        min_rows,
        ~seed,
        key,
        per,
    )
