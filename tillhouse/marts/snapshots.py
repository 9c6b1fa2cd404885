"""Snapshot history of the market mart, intended to be updated by a daily scheduled job."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.marts.market import (
    MARKET_PERFORMANCE,
    MARKET_SUMS,
    compute_market_mart,
    compute_market_totals,
)
from tillhouse.operators.facts import filter_new_inserts
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import FACTS, INSERTS, LOCATION, PRODUCT, Table
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse

MARKET_HISTORY = Table(
    "market_performance_history", {"snapshot_date": "date"} | MARKET_PERFORMANCE.types
)


def _insert_date() -> Column:
    return F.col("inserted_at").cast("date")


def aggregate_by_insert_date(
    warehouse: Warehouse, inserts: DataFrame | None
) -> DataFrame:
    """Compute market totals by ``snapshot_date``: the insert date for new facts, or null for stored facts."""
    facts = warehouse.read(FACTS).withColumn("snapshot_date", F.lit(None).cast("date"))
    if inserts is not None:
        new_facts = filter_new_inserts(inserts, facts).withColumn(
            "snapshot_date", _insert_date()
        )
        facts = facts.unionByName(new_facts.drop("inserted_at"))
    totals = compute_market_totals(
        facts, warehouse.read(LOCATION), warehouse.read(PRODUCT), by=["snapshot_date"]
    )
    return checkpoint_dataframe(totals)


def build_market_snapshots(totals: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build the market mart as of each date, using running totals over ``aggregate_by_insert_date`` output."""
    regions = totals.select("region", "is_matched").distinct()
    date_spine = regions.withColumns(
        {"snapshot_date": F.explode(F.lit(list(dates))), "is_wanted": F.lit(True)}
    )
    cumulative_window = Window.partitionBy("region", "is_matched").orderBy(
        F.asc_nulls_first("snapshot_date")
    )
    running_totals = totals.unionByName(
        date_spine, allowMissingColumns=True
    ).withColumns(
        {
            column: F.sum(column).over(cumulative_window).cast(sql_type)
            for column, sql_type in MARKET_SUMS.items()
        }
    )
    return compute_market_mart(
        running_totals.filter(F.col("is_wanted") & (F.col("fact_count") > 0)),
        by=["snapshot_date"],
    )


def upsert_snapshots(
    warehouse: Warehouse, totals: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Write snapshots for ``dates``, replacing any existing ones for those dates, and return the full history."""
    if not dates:
        return warehouse.read(MARKET_HISTORY)
    with warehouse.change() as txn:
        unchanged_snapshots = txn.read(MARKET_HISTORY).filter(
            ~F.col("snapshot_date").isin(*dates)
        )
        return txn.replace(
            MARKET_HISTORY,
            unchanged_snapshots.unionByName(build_market_snapshots(totals, dates)),
        )


def snapshot_market_performance(
    warehouse: Warehouse, as_of: date | Iterable[date], inserts: DataFrame | None = None
) -> DataFrame:
    """Snapshot the market mart as of one or more dates, reading the facts once for all of them.

    Each snapshot includes the stored facts plus those in the ``inserts`` log inserted on or before its date.
    """
    dates = [as_of] if isinstance(as_of, date) else sorted(set(as_of))
    return upsert_snapshots(
        warehouse, aggregate_by_insert_date(warehouse, inserts), dates
    )


def run_snapshot_market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a snapshot for each date in the insert log, then rerun the last date to simulate a retry."""
    warehouse = Warehouse.scratch(spark, data_dir)
    inserts = read_input(spark, data_dir, INSERTS)
    dates = sorted(inserts.agg(F.collect_set(_insert_date())).first()[0])
    totals = aggregate_by_insert_date(warehouse, inserts)
    upsert_snapshots(warehouse, totals, dates)
    return upsert_snapshots(warehouse, totals, dates[-1:])
