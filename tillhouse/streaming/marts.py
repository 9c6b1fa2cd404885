"""Incremental updates to the daily summary and marts from fact streams. Late data is always accepted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.marts.daily import DAILY_SALES
from tillhouse.marts.market import MARKET_PERFORMANCE
from tillhouse.marts.upkeep import (
    DAILY_SUMMARY,
    LIFECYCLE_TRACKER,
    MARKET_MART,
    STAGE_TRANSITIONS,
    append_facts,
    apply_inserts,
    start_upkeep,
)
from tillhouse.operators.facts import filter_new_inserts
from tillhouse.runtime import scratch_scope
from tillhouse.schemas import DIMENSIONS, FACTS, INSERTS
from tillhouse.sources.inputs import read_input
from tillhouse.sources.streams import replay_as_stream
from tillhouse.sources.warehouse import BatchMarker, Warehouse
from tillhouse.streaming.sink import start_stream


def stream_inserts(
    inserts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append streamed inserts, deduplicated by id, and update the warehouse's summary tables.

    Duplicates are detected against the fact table, which avoids unbounded streaming state.
    """
    return start_stream(
        inserts, warehouse, "inserts", partial(apply_inserts, warehouse), every
    )


def stream_market_performance(
    facts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append streamed facts, deduplicated by id, and keep the market mart equivalent to a full rebuild."""

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        with scratch_scope(warehouse.spark), warehouse.change(marker) as txn:
            append_facts(txn, filter_new_inserts(batch_df, txn.read(FACTS)))
            if not txn.has(MARKET_MART.table):
                MARKET_MART.build(txn)

    return start_stream(facts, warehouse, "market_performance", process_batch, every)


def run_stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the insert log into the daily summary."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_upkeep(warehouse, DAILY_SUMMARY)
    replay_as_stream(
        read_input(spark, data_dir, INSERTS),
        INSERTS,
        partial(stream_inserts, warehouse=warehouse),
    )
    return warehouse.read(DAILY_SALES)


def run_stream_product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the insert log and return the resulting product lifecycle stage transitions."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_upkeep(warehouse, LIFECYCLE_TRACKER)
    replay_as_stream(
        read_input(spark, data_dir, INSERTS),
        INSERTS,
        partial(stream_inserts, warehouse=warehouse),
    )
    return warehouse.read(STAGE_TRANSITIONS)


def run_stream_market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all facts into the market mart."""
    warehouse = Warehouse.scratch(spark, data_dir, DIMENSIONS)
    replay_as_stream(
        read_input(spark, data_dir, FACTS),
        FACTS,
        partial(stream_market_performance, warehouse=warehouse),
    )
    return warehouse.read(MARKET_PERFORMANCE)
