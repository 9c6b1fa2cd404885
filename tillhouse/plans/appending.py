"""Append facts from the insert log, enforcing primary and foreign key constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.upkeep import append_facts
from tillhouse.operators.facts import (
    Dimensions,
    join_dimensions,
    deduplicate_inserts,
    with_is_stored,
)
from tillhouse.runtime import checkpoint_dataframe, run_concurrently
from tillhouse.schemas import FACTS, INSERTS, Table
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse

REJECTED_INSERTS = Table(
    "rejected_inserts", INSERTS.types | {"deliveries": "bigint", "outcome": "string"}
)


def validate_inserts(
    inserts: DataFrame, existing_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return one row per id with its ``deliveries`` and ``outcome``: the first constraint it violates, if any."""
    dimension_ids = {
        dimension: dimension_df.select(
            dimension.id_column, F.lit(True).alias(f"known_{dimension.member}")
        )
        for dimension, dimension_df in dimensions.items()
    }
    deduplicated_df = checkpoint_dataframe(deduplicate_inserts(inserts))
    flagged_df = with_is_stored(
        join_dimensions(deduplicated_df, dimension_ids), deduplicated_df, existing_df
    )

    outcome = F.when(F.col("is_stored"), "duplicate_id")
    for dimension in dimensions:
        is_unknown = (
            F.col(dimension.id_column).isNotNull()
            & F.col(f"known_{dimension.member}").isNull()
        )
        outcome = outcome.when(is_unknown, f"unknown_{dimension.member}")
    return flagged_df.select(
        *INSERTS.columns, "deliveries", outcome.otherwise("appended").alias("outcome")
    )


def append_valid_inserts(warehouse: Warehouse, inserts: DataFrame) -> DataFrame:
    """Append inserts that satisfy the key constraints, quarantine the rest, and return all with their outcome."""
    with warehouse.change() as change:
        validated_df = checkpoint_dataframe(
            validate_inserts(inserts, change.read(FACTS), change.dimensions())
        )
        is_accepted = F.col("outcome") == "appended"
        run_concurrently(
            warehouse.spark,
            partial(append_facts, change, validated_df.filter(is_accepted)),
            partial(change.append, REJECTED_INSERTS, validated_df.filter(~is_accepted)),
        )
    return validated_df


def run_append_checked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid rows from the insert log to the fact table and return the outcome for each transaction id."""
    validated_df = append_valid_inserts(
        Warehouse.scratch(spark, data_dir), read_input(spark, data_dir, INSERTS)
    )
    return validated_df.select("transaction_id", "deliveries", "outcome")
