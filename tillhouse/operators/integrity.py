"""Checks for primary and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.facts import Dimensions


class IntegrityError(Exception):
    """Raised when rows about to be published violate a key constraint."""


def check_keys(
    df: DataFrame, table_name: str, primary_key: str, dimensions: Dimensions
) -> DataFrame:
    """Check a table's primary key and its foreign key to each dimension in a single scan.

    Primary key violations are rows with a null id and the extra rows of a duplicate id. They are counted using
    bitmaps of 64 ids each, so only the bitmaps are shuffled. Foreign key violations are rows with no matching
    dimension row; null foreign keys are allowed.
    """
    key_columns = [primary_key, *(dimension.id_column for dimension in dimensions)]
    id_bitmask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col(primary_key).bitwiseAND(63).cast("int"),
    )
    keys = F.array(F.shiftright(primary_key, 6), *key_columns[1:])
    counts = (
        df.select(F.posexplode(keys).alias("check", "key"), id_bitmask.alias("bit"))
        .groupBy("check", "key")
        .agg(F.count("*").alias("rows"), F.bit_count(F.bit_or("bit")).alias("ids"))
    )
    violations = [F.col("rows") - F.col("ids")]
    if dimensions:
        parent_dfs = [
            dimension_df.select(
                F.lit(check_index).alias("check"),
                F.col(dimension.id_column).alias("key"),
            )
            for check_index, (dimension, dimension_df) in enumerate(
                dimensions.items(), 1
            )
        ]
        parent_keys = reduce(DataFrame.union, parent_dfs).withColumn(
            "has_parent", F.lit(True)
        )
        counts = counts.join(parent_keys, ["check", "key"], "left")
        violations += [
            F.when(
                F.col("key").isNotNull() & F.col("has_parent").isNull(), F.col("rows")
            )
        ] * len(parent_dfs)

    def sum_for_check(check_index: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("check") == check_index, value)), F.lit(0))

    check_results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit("foreign_key" if check_index else "primary_key").alias("check_kind"),
            sum_for_check(check_index, violations[check_index]).alias("violations"),
            sum_for_check(
                check_index, F.when(F.col("key").isNull(), F.col("rows"))
            ).alias("null_rows"),
        )
        for check_index, column in enumerate(key_columns)
    ]
    return counts.agg(F.array(check_results).alias("verdicts")).select(
        F.inline("verdicts")
    )


def check_integrity(
    dimensions: Dimensions, fact_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a check result for every key of the dimensions and the named fact tables."""
    checks = [
        check_keys(df, dimension.name, dimension.id_column, {})
        for dimension, df in dimensions.items()
    ]
    checks += [
        check_keys(facts, name, "transaction_id", dimensions)
        for name, facts in fact_tables.items()
    ]
    return reduce(DataFrame.unionByName, checks)


def require_valid_keys(facts: DataFrame, dimensions: Dimensions) -> None:
    """Raise ``IntegrityError`` if the facts have a null or duplicate id, or reference a missing dimension row."""
    failed_checks = (
        check_keys(facts, "new facts", "transaction_id", dimensions)
        .filter(F.col("violations") > 0)
        .collect()
    )
    if failed_checks:
        details = ", ".join(
            f"{check.violations} in {check.column_name}" for check in failed_checks
        )
        raise IntegrityError(f"Key violations among the new facts: {details}")
