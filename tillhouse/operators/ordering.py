"""Global row numbers, running totals and ranks, computed without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.operators.joins import HOT_KEY_ROWS, enrich
from tillhouse.runtime import checkpoint_dataframe, stage_to_parquet

Order = Sequence[str | Column]

# A block of a sequence spans 2**14 consecutive values.
_BLOCK_BITS = 14


def get_max_value(df: DataFrame, column: str) -> int | None:
    """Return an integer column's maximum, or None if it has no values. Uses per-task maxima: one job, no shuffle."""
    max_row = df.select(column).orderBy(F.desc(column)).first()
    return max_row[0] if max_row else None


def _compute_partition_offsets(
    partitioned_df: DataFrame, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Return, for each named value, its sum over all range partitions preceding the row's partition.

    Collects one row per partition to the driver, so at most the number of shuffle partitions.
    """
    sums_df = partitioned_df.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    partition_sums = {row["_range"]: row.asDict() for row in sums_df.collect()}
    num_partitions = max(partition_sums, default=0) + 1

    def build_offset_column(name: str) -> Column:
        offsets = accumulate(
            (
                partition_sums.get(index, {}).get(name) or 0
                for index in range(num_partitions)
            ),
            initial=0,
        )
        # Use one string instead of thousands of literals. Spark constant-folds it into an array during planning.
        offsets_csv = F.lit(",".join(map(str, offsets)))
        return F.split(offsets_csv, ",").cast(ArrayType(sums_df.schema[name].dataType))[
            F.col("_range")
        ]

    return {name: build_offset_column(name) for name in values}


def number_rows(
    df: DataFrame, order: Order, output_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order``, which must have no ties.

    The sorted range partitions are checkpointed because their boundaries are sampled and would otherwise differ
    between the counting pass and the numbering pass.
    """
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_range": F.spark_partition_id(), "_place": index_in_partition})
    )
    offset = (
        _compute_partition_offsets(partitioned_df, {output_column: F.lit(1)})[
            output_column
        ]
        if partitioned_df.rdd.getNumPartitions() > 1
        else F.lit(0)
    )
    return partitioned_df.select(
        *df.columns, (offset + F.col("_place") + start).alias(output_column)
    )


def with_running_totals(
    df: DataFrame, order: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Add a running total of each named value, sorted by ``order`` and including the current row."""
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _compute_partition_offsets(partitioned_df, values)
    totals = [
        (offsets[name] + F.sum(value).over(running_window)).alias(name)
        for name, value in values.items()
    ]
    return partitioned_df.select(*df.columns, *totals)


def number_by_sequence(
    df: DataFrame,
    sequence_column: str,
    output_column: str,
    start: int = 1,
    per: Sequence[str] = (),
) -> DataFrame:
    """Number rows like ``number_rows`` by a unique integer column, with one shuffle and no checkpoint of the rows.

    Because the column is unique, it splits into blocks of bounded size, and only the block counts need summing.
    With ``per``, the column must be unique within each group of those columns, and groups are numbered in sort order.
    """
    block_id = F.shiftright(sequence_column, _BLOCK_BITS)
    with_block_df = df.withColumn(
        "_block", F.struct(*per, block_id.alias(sequence_column)) if per else block_id
    )
    block_counts = with_running_totals(
        with_block_df.groupBy("_block").count(),
        ["_block"],
        {"_through": F.col("count")},
    )
    # Grouping tells the optimizer that blocks are unique, so it can eliminate the join if the numbers are unused.
    offsets = block_counts.groupBy("_block").agg(
        F.max(F.col("_through") - F.col("count")).alias("_before")
    )
    numbered_df = with_block_df.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy("_block").orderBy(sequence_column)),
    )
    row_number = F.col("_before") + F.col("_place") + (start - 1)
    return numbered_df.join(offsets, "_block", "left").select(
        *df.columns, row_number.alias(output_column)
    )


def rank_descending(
    df: DataFrame, value_column: str, output_column: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add a descending rank: one plus the number of rows with a greater value. Ties share a rank; nulls rank last."""
    value_counts = with_running_totals(
        df.groupBy(value_column).count(),
        [F.desc_nulls_last(value_column)],
        {"_through": F.col("count")},
    )
    ranks = stage_to_parquet(
        value_counts.select(
            value_column, (F.col("_through") - F.col("count") + 1).alias(output_column)
        )
    )
    return enrich(df, F.struct(*df.columns), [(ranks, [value_column])], hot_rows)
