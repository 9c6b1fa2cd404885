"""Skew-aware window functions for groups of any size.

A window processes each group in a single task, which is the cheapest plan for small groups and the worst for a
hot key. Group sizes are therefore estimated first. Small groups use the window; large groups stay distributed
across tasks and get the same result through aggregation and range partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    HOT_KEY_ROWS,
    enrich,
    find_hot_keys,
    with_salt_bucket_count,
)
from tillhouse.operators.ordering import Order, number_rows, with_running_totals
from tillhouse.runtime import stage_to_parquet


def _split_by_size(
    df: DataFrame, group_keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small and large groups. The second result is None if there are no large groups."""
    hot_keys = find_hot_keys(df, group_keys, max_rows)
    if hot_keys is None:
        return df, None
    sized_df = with_salt_bucket_count(df, group_keys, hot_keys)
    is_large = F.col("_parts").isNotNull()
    return sized_df.filter(~is_large).drop("_parts"), sized_df.filter(is_large).drop(
        "_parts"
    )


def _group_window(group_keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by group. The leading hash avoids nearly all key comparisons in the sort."""
    return Window.partitionBy(F.xxhash64(*group_keys), *group_keys)


def _join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Join the large groups' values back to their rows, using a broadcast if they fit and a salted join otherwise."""
    return enrich(
        df, F.struct(*df.columns), [(stage_to_parquet(group_values), keys)], max_rows
    )


def _join_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, Column],
    max_rows: int,
) -> DataFrame:
    group_values = df.groupBy(*group_keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return _join_group_values(df, group_values, group_keys, max_rows)


def with_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, Column],
    max_window_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the named group aggregates to each row. Null keys also form groups."""
    small_df, large_df = _split_by_size(df, group_keys, max_window_rows)
    result = small_df.withColumns(
        {
            name: aggregate.over(_group_window(group_keys))
            for name, aggregate in aggregates.items()
        }
    )
    return (
        result
        if large_df is None
        else result.unionByName(
            _join_aggregates(large_df, group_keys, aggregates, max_window_rows)
        )
    )


def number_within(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    output_column: str,
    aggregates: Mapping[str, Column] | None = None,
    max_window_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Number each group's rows from 1 by ``order``, which must have no ties, and add any group aggregates."""
    aggregates = dict(aggregates or {})
    small_df, large_df = _split_by_size(df, group_keys, max_window_rows)
    ordered_window = _group_window(group_keys).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result = small_df.select(
        "*",
        F.row_number().over(ordered_window).cast("bigint").alias(output_column),
        *[
            aggregate.over(unbounded_window).alias(name)
            for name, aggregate in aggregates.items()
        ],
    )
    if large_df is None:
        return result
    numbered_df = number_rows(large_df, [*group_keys, *order], output_column)
    joined_df = _join_aggregates(
        numbered_df,
        group_keys,
        aggregates | {"_start": F.min(output_column)},
        max_window_rows,
    )
    return result.unionByName(
        joined_df.withColumn(
            output_column, F.col(output_column) - F.col("_start") + 1
        ).drop("_start")
    )


def forward_fill(
    df: DataFrame,
    group_keys: Sequence[str],
    time_column: str,
    value_column: str,
    max_window_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Forward fill ``value_column`` within each group by ``time_column``. Over a union, this is an as-of join.

    A group may have at most one value per timestamp. Large groups are aggregated per timestamp before windowing.
    """
    running_window = (
        _group_window(group_keys)
        .orderBy(time_column, F.asc_nulls_last(value_column))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_value = F.last(value_column, ignorenulls=True).over(running_window)
    small_df, large_df = _split_by_size(df, group_keys, max_window_rows)
    result = small_df.withColumn(value_column, latest_value)
    if large_df is None:
        return result
    filled_df = (
        large_df.groupBy(*group_keys, time_column)
        .agg(F.max(value_column).alias(value_column))
        .withColumn(value_column, latest_value)
    )
    return result.unionByName(
        _join_group_values(
            large_df.drop(value_column),
            filled_df,
            [*group_keys, time_column],
            max_window_rows,
        )
    )


def _compute_range_partitioned_medians(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    output_column: str,
    max_rows: int,
) -> DataFrame:
    """Compute each group's median from the cumulative counts of the distinct values across all groups."""
    value_counts = with_running_totals(
        df.dropna(subset=[value_column]).groupBy(*group_keys, value_column).count(),
        [*group_keys, value_column],
        {"_last": F.col("count")},
    ).withColumn("_first", F.col("_last") - F.col("count") + 1)
    midpoints = value_counts.groupBy(*group_keys).agg(
        ((F.min("_first") + F.max("_last")) / 2).alias("_middle")
    )
    is_at_midpoint = F.col("_middle").between(
        F.col("_first") - 0.5, F.col("_last") + 0.5
    )
    return (
        _join_group_values(value_counts, midpoints, group_keys, max_rows)
        .filter(is_at_midpoint)
        .groupBy(*group_keys)
        .agg(F.avg(value_column).alias(output_column))
    )


def with_median(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    output_column: str,
    max_window_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the exact group median of ``value_column``, which must be a double, to each row."""
    small_df, large_df = _split_by_size(df, group_keys, max_window_rows)
    result = small_df.withColumn(
        output_column, F.median(value_column).over(_group_window(group_keys))
    )
    if large_df is None:
        return result
    medians = _compute_range_partitioned_medians(
        large_df, group_keys, value_column, output_column, max_window_rows
    )
    return result.unionByName(
        _join_group_values(large_df, medians, group_keys, max_window_rows)
    )
