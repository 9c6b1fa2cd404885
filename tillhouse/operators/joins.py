"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_of
from tillhouse.runtime import checkpoint_dataframe, is_broadcastable

# Approximate row count above which a key is considered hot and its rows are split across tasks.
HOT_KEY_ROWS = 100_000

# Hot keys are detected by sampling; this is the expected sample count for a key at the threshold. A key with twice
# the threshold is then missed with probability below 1e-14, and a miss only affects performance.
_SAMPLED_ROWS_AT_THRESHOLD = 100

# Limits the size of the hot key broadcast. Any key beyond the limit has less than a millionth of the rows.
_MAX_HOT_KEYS = 1_000_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the hash and salt bucket count of each key estimated to exceed ``threshold`` rows, or None if none do."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .count()
    )
    bucket_counts = sample_counts.select(
        "_key_hash", F.ceil(F.col("count") / (threshold * fraction)).alias("_parts")
    )
    hot_keys = checkpoint_dataframe(
        bucket_counts.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(_MAX_HOT_KEYS)
    )
    return None if hot_keys.isEmpty() else hot_keys


def with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the salt bucket count ``_parts`` from ``find_hot_keys`` without a shuffle; null if the key is not hot."""
    return df.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
    ).drop("_key_hash")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to ``lookup_df``, which must have at most one row per join key.

    No join hint is set, so Spark broadcasts ``lookup_df`` only if it is below the session's threshold. Otherwise,
    adaptive query execution (AQE) splits skewed partitions across tasks. That requires both sides to be
    shuffled for this join, which is not the case for a plain join on an aggregate's grouping keys. The
    null-safe comparison hashes differently from any ``groupBy``, so this join always qualifies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str | Column,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join by distributing each hot key's rows across salt buckets and replicating its lookup rows per bucket."""
    bucket_count = F.coalesce("_parts", F.lit(1))
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted_df = with_salt_bucket_count(df, keys, hot_keys).withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), bucket_count)
    )
    replicated_df = with_salt_bucket_count(lookup_df, keys, hot_keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return lookup(
        salted_df.drop("_parts"), replicated_df.drop("_parts"), [*keys, "_salt"]
    ).drop("_salt")


def enrich(
    df: DataFrame,
    row_id: str | Column,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each (lookup table, keys) pair to rows that cannot be pre-aggregated, such as facts or feed rows.

    A lookup table that passes the size check is broadcast. For a larger one, the hot keys in ``df`` are salted
    by ``row_id``. Adaptive query execution is not enough here: it detects skew by size in bytes and can miss a
    key whose rows compress well.
    """
    enriched_df = df
    for lookup_df, keys in lookups:
        if is_broadcastable(lookup_df):
            enriched_df = lookup(enriched_df, F.broadcast(lookup_df), keys)
        elif (hot_keys := find_hot_keys(df, keys, hot_rows)) is None:
            enriched_df = lookup(enriched_df, lookup_df, keys)
        else:
            enriched_df = _salted_lookup(enriched_df, lookup_df, keys, row_id, hot_keys)
    return enriched_df


def exclude_matching_keys(
    df: DataFrame,
    exclusion_df: DataFrame,
    keys: Sequence[str],
    row_id: str | None = None,
) -> DataFrame:
    """Return rows whose key is not in ``exclusion_df``. Pass ``row_id`` for salting if ``df`` may have duplicate keys.

    Avoids an anti join, which Spark would push below an aggregate and apply to all of the aggregate's input rows.
    """
    excluded_keys = exclusion_df.select(*keys, F.lit(True).alias("_is_listed"))
    # Duplicate exclusion keys only multiply rows that are dropped anyway, which is cheap for a small table.
    if row_id or not is_broadcastable(exclusion_df):
        excluded_keys = excluded_keys.distinct()
    flagged_df = (
        enrich(df, row_id, [(excluded_keys, keys)])
        if row_id
        else df.join(excluded_keys, list(keys), "left")
    )
    return flagged_df.filter(F.col("_is_listed").isNull()).drop("_is_listed")
