"""Incremental maintenance of stored summary tables.

Every job adds facts through ``append_facts``, which updates the warehouse's existing summaries in the same
transaction. This keeps facts and summaries consistent and makes inserts idempotent: a redelivered or replayed
insert is skipped because its id is already in the fact table. A job that changes a dimension without adding
facts calls ``propagate_dimension_changes`` to keep the summaries consistent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_SUM_TYPE, PER_UNIT_SUM_TYPE
from tillhouse.functions.sales import lifecycle_stage
from tillhouse.marts.daily import (
    DAILY_SALES,
    SKIPPED_SALES,
    daily_sales,
    merge_daily_sales,
    update_existing_dates,
)
from tillhouse.marts.market import (
    MARKET_PERFORMANCE,
    MARKET_SUMS,
    compute_market_mart,
    aggregate_at_current_prices,
    aggregate_by_region_and_product,
    backfill_regions,
)
from tillhouse.marts.product import (
    PRODUCT_ANALYTICS,
    compute_product_mart,
    product_totals,
)
from tillhouse.operators.facts import filter_new_inserts
from tillhouse.runtime import checkpoint_dataframe, run_concurrently, scratch_scope
from tillhouse.schemas import (
    FACTS,
    INSERTS,
    LOCATION,
    PRODUCT,
    FACTS_WITH_LINEAGE,
    Table,
)
from tillhouse.sources.inputs import read_input
from tillhouse.sources.streams import split_into_batches
from tillhouse.sources.warehouse import BatchMarker, Transaction, Warehouse

_PRODUCT_SUMS = {
    "total_units_sold": "bigint",
    "total_sales": MONEY_SUM_TYPE,
    "unit_price_sum": PER_UNIT_SUM_TYPE,
    "unit_price_count": "bigint",
    "new_facts": "bigint",
}
PRODUCT_TOTALS = Table(
    "product_totals",
    {"product_id": "bigint", "date_first_sold": "date"} | _PRODUCT_SUMS,
)

_REGIONAL_KEYS = {
    "region": "string",
    "has_location": "boolean",
    "location_id": "bigint",
    "product_id": "bigint",
}
_REGIONAL_SUMS = {
    column: sql_type
    for column, sql_type in MARKET_SUMS.items()
    if "margin" not in column
}
REGIONAL_TOTALS = Table("regional_product_totals", _REGIONAL_KEYS | _REGIONAL_SUMS)

BASELINE_UNITS = Table(
    "lifecycle_baseline_units", {"product_id": "bigint", "previous_units": "bigint"}
)
ADDED_UNITS = Table(
    "lifecycle_added_units", {"product_id": "bigint", "units_sold": "bigint"}
)
STAGE_TRANSITIONS = Table(
    "lifecycle_stage_moves",
    {
        "product_id": "bigint",
        "previous_units": "bigint",
        "total_units_sold": "bigint",
        "previous_stage": "string",
        "lifecycle_stage": "string",
    },
)


@dataclass(frozen=True)
class IncrementalSummary:
    """A stored summary that is maintained incrementally once its ``table`` exists.

    ``build`` computes it from all facts, ``merge`` applies new facts, and ``derive`` applies dimension changes.
    """

    table: Table
    build: Callable[[Transaction], None]
    merge: Callable[[Transaction, DataFrame], None]
    derive: Callable[[Transaction], None] | None = None


def _store_daily_summary(change: Transaction, daily_totals: DataFrame) -> None:
    change.replace(DAILY_SALES, daily_totals)
    change.declare(SKIPPED_SALES)


def _build_daily_summary(change: Transaction) -> None:
    _store_daily_summary(change, daily_sales(change.read(FACTS)))


def _merge_daily_summary(change: Transaction, new_facts: DataFrame) -> None:
    existing_totals = change.read(DAILY_SALES).union(change.read(SKIPPED_SALES))
    _store_daily_summary(change, merge_daily_sales(existing_totals, new_facts))


def _derive_product_mart(change: Transaction) -> None:
    change.replace(
        PRODUCT_ANALYTICS,
        compute_product_mart(change.read(PRODUCT_TOTALS), change.read(PRODUCT)),
    )


def _store_product_mart(change: Transaction, totals: DataFrame) -> None:
    change.replace(PRODUCT_TOTALS, totals)
    _derive_product_mart(change)


def _build_product_mart(change: Transaction) -> None:
    _store_product_mart(
        change, product_totals(change.read(FACTS)).withColumn("new_facts", F.lit(0))
    )


def _merge_product_mart(change: Transaction, new_facts: DataFrame) -> None:
    new_totals = product_totals(new_facts).withColumnRenamed("fact_count", "new_facts")
    combined = change.read(PRODUCT_TOTALS).unionByName(new_totals)
    sum_exprs = [F.sum(column).alias(column) for column in _PRODUCT_SUMS]
    first_sold = F.min("date_first_sold").alias("date_first_sold")
    _store_product_mart(
        change, combined.groupBy("product_id").agg(first_sold, *sum_exprs)
    )


def _derive_market_mart(change: Transaction) -> None:
    totals = backfill_regions(change.read(REGIONAL_TOTALS), change.read(LOCATION))
    change.replace(
        MARKET_PERFORMANCE,
        compute_market_mart(
            checkpoint_dataframe(
                aggregate_at_current_prices(totals, change.read(PRODUCT))
            )
        ),
    )


def _build_market_mart(change: Transaction) -> None:
    change.replace(
        REGIONAL_TOTALS,
        aggregate_by_region_and_product(change.read(FACTS), change.read(LOCATION)),
    )
    _derive_market_mart(change)


def _merge_market_mart(change: Transaction, new_facts: DataFrame) -> None:
    combined = change.read(REGIONAL_TOTALS).unionByName(
        aggregate_by_region_and_product(new_facts, change.read(LOCATION))
    )
    sum_exprs = [F.sum(column).alias(column) for column in _REGIONAL_SUMS]
    change.replace(REGIONAL_TOTALS, combined.groupBy(*_REGIONAL_KEYS).agg(*sum_exprs))
    _derive_market_mart(change)


def _build_lifecycle_tracker(change: Transaction) -> None:
    units = (
        change.read(FACTS)
        .groupBy("product_id")
        .agg(F.sum("units_sold").alias("previous_units"))
    )
    change.replace(BASELINE_UNITS, units)
    change.declare(ADDED_UNITS)
    change.declare(STAGE_TRANSITIONS)


def find_stage_transitions(
    baseline: DataFrame, increments: DataFrame, products: DataFrame
) -> DataFrame:
    """Return products whose lifecycle stage changes, or is first assigned, as a result of the added units."""
    previous_units = F.col("previous_units")
    added_units = F.col("units_sold")
    total_units = F.coalesce(previous_units + added_units, previous_units, added_units)
    return (
        increments.join(products, "product_id", "left_semi")
        .join(
            baseline.withColumn("previous_stage", lifecycle_stage(previous_units)),
            "product_id",
            "left",
        )
        .withColumns(
            {
                "total_units_sold": total_units,
                "lifecycle_stage": lifecycle_stage(total_units),
            }
        )
        .filter(~F.col("lifecycle_stage").eqNullSafe(F.col("previous_stage")))
        .select(*STAGE_TRANSITIONS.columns)
    )


def _derive_stage_transitions(change: Transaction) -> None:
    change.replace(
        STAGE_TRANSITIONS,
        find_stage_transitions(
            *map(change.read, (BASELINE_UNITS, ADDED_UNITS, PRODUCT))
        ),
    )


def _merge_lifecycle_tracker(change: Transaction, new_facts: DataFrame) -> None:
    combined = change.read(ADDED_UNITS).unionByName(
        new_facts.select(*ADDED_UNITS.columns)
    )
    units = combined.groupBy("product_id").agg(F.sum("units_sold").alias("units_sold"))
    change.replace(ADDED_UNITS, units)
    _derive_stage_transitions(change)


DAILY_SUMMARY = IncrementalSummary(
    DAILY_SALES, _build_daily_summary, _merge_daily_summary
)

# The product mart is derived from unrounded totals stored in a separate table.
PRODUCT_MART = IncrementalSummary(
    PRODUCT_TOTALS, _build_product_mart, _merge_product_mart, _derive_product_mart
)

# The market mart is also derived from separately stored, unrounded totals.
MARKET_MART = IncrementalSummary(
    REGIONAL_TOTALS, _build_market_mart, _merge_market_mart, _derive_market_mart
)

# Tracks products whose lifecycle stage has changed since the last mart refresh.
LIFECYCLE_TRACKER = IncrementalSummary(
    STAGE_TRANSITIONS,
    _build_lifecycle_tracker,
    _merge_lifecycle_tracker,
    _derive_stage_transitions,
)


def get_maintained_summaries(change: Transaction) -> list[IncrementalSummary]:
    summaries = (DAILY_SUMMARY, PRODUCT_MART, MARKET_MART, LIFECYCLE_TRACKER)
    return [summary for summary in summaries if change.has(summary.table)]


def start_upkeep(warehouse: Warehouse, *summaries: IncrementalSummary) -> None:
    """Build the summaries from all stored facts. Later transactions maintain them incrementally."""
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        run_concurrently(
            change.spark, *[partial(summary.build, change) for summary in summaries]
        )


def propagate_dimension_changes(change: Transaction) -> None:
    """Recompute maintained summaries with the transaction's prices and dimension rows, without reading facts."""
    tasks = [
        partial(summary.derive, change)
        for summary in get_maintained_summaries(change)
        if summary.derive
    ]
    run_concurrently(change.spark, *tasks)


def append_facts(
    change: Transaction, facts: DataFrame, leave: IncrementalSummary | None = None
) -> DataFrame:
    """Append facts with new ids, merge them into every maintained summary except ``leave``, and return them."""
    appended = change.append(
        FACTS_WITH_LINEAGE if "row_seq" in facts.columns else FACTS, facts
    )
    summaries = [
        summary for summary in get_maintained_summaries(change) if summary is not leave
    ]
    run_concurrently(
        change.spark,
        *[partial(summary.merge, change, appended) for summary in summaries]
    )
    return appended


def apply_inserts(
    warehouse: Warehouse, inserts: DataFrame, mark: BatchMarker | None = None
) -> DataFrame:
    """Apply an insert log batch, deduplicated by id and without foreign key checks, and return the new facts."""
    with scratch_scope(warehouse.spark), warehouse.change(mark) as change:
        return append_facts(change, filter_new_inserts(inserts, change.read(FACTS)))


def update_known_daily_sales(warehouse: Warehouse, inserts: DataFrame) -> DataFrame:
    """Apply an insert log batch without adding dates to the daily summary, and return a per-date report."""
    with warehouse.change() as change:
        summary = change.read(DAILY_SALES)
        new_facts = append_facts(
            change, filter_new_inserts(inserts, change.read(FACTS)), leave=DAILY_SUMMARY
        )
        report = checkpoint_dataframe(update_existing_dates(summary, new_facts))
        change.replace(DAILY_SALES, report)
        skip_candidates = merge_daily_sales(change.read(SKIPPED_SALES), new_facts)
        change.replace(
            SKIPPED_SALES, skip_candidates.join(summary, "sale_date", "left_anti")
        )
    return report


def run_update_known_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert log to the daily summary, updating existing dates only."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_upkeep(warehouse, DAILY_SUMMARY)
    return update_known_daily_sales(warehouse, read_input(spark, data_dir, INSERTS))


def run_merge_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the insert log into the daily summary, one batch at a time."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _, batch_dirs = run_concurrently(
        spark,
        partial(start_upkeep, warehouse, DAILY_SUMMARY),
        partial(split_into_batches, read_input(spark, data_dir, INSERTS), batches=2),
    )
    for batch_dir in batch_dirs:
        apply_inserts(warehouse, spark.read.schema(INSERTS.ddl).parquet(batch_dir))
    return warehouse.read(DAILY_SALES)


def run_merge_product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the insert log into the product mart, and return the mart with each product's new fact count."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_upkeep(warehouse, PRODUCT_MART)
    apply_inserts(warehouse, read_input(spark, data_dir, INSERTS))
    new_fact_counts = warehouse.read(PRODUCT_TOTALS).select("product_id", "new_facts")
    return warehouse.read(PRODUCT_ANALYTICS).join(new_fact_counts, "product_id")
