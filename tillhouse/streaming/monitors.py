"""Monitoring reports on the insert stream, maintained independently of the fact table.

Duplicates can arrive at any time, so each monitor must track every id it has seen. The ids are stored in a
Parquet table rather than in streaming state: the table costs a few bytes per id, a micro-batch reads only the
id ranges it touches, and duplicates of an id are pre-aggregated before the shuffle instead of skewing one task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sales import invoice_day
from tillhouse.operators.facts import (
    join_dimensions,
    deduplicate_inserts,
    with_is_stored,
)
from tillhouse.runtime import checkpoint_dataframe, run_concurrently, scratch_scope
from tillhouse.schemas import DIMENSIONS, INSERTS, LOCATION, MONEY, Table
from tillhouse.sources.inputs import read_input
from tillhouse.sources.streams import replay_as_stream
from tillhouse.sources.warehouse import BatchMarker, TableReader, Warehouse
from tillhouse.streaming.sink import start_stream

ROLLING_SALES = Table(
    "rolling_region_sales",
    {
        "window_start": "date",
        "window_end": "date",
        "region": "string",
        "sales_method": "string",
        "fact_count": "bigint",
        "total_units_sold": "bigint",
        "total_sales": MONEY,
    },
)

LATE_ARRIVALS = Table(
    "late_arrivals",
    {
        "insert_date": "date",
        "lateness": "string",
        "deliveries": "bigint",
        "fact_count": "bigint",
        "total_sales": MONEY,
        "max_delay_days": "int",
    },
)


@dataclass(frozen=True)
class Monitor:
    """A report table and the rules for merging each micro-batch into it.

    Attributes:
        table: The report table.
        keys: The grouping columns that uniquely identify a report row.
        measure: Computes report rows from a micro-batch's deduplicated inserts, which carry an ``is_new`` flag.
        maxima: The non-key columns aggregated with ``max``. All other non-key columns are summed.
    """

    table: Table
    keys: Sequence[str]
    measure: Callable[[DataFrame, TableReader], DataFrame]
    maxima: Sequence[str] = ()

    @property
    def seen_ids(self) -> Table:
        return Table(f"{self.table.name}_seen_ids", {"transaction_id": "bigint"})

    def fold(self, df: DataFrame) -> DataFrame:
        metric_columns = [
            column for column in self.table.columns if column not in self.keys
        ]
        agg_exprs = [
            (F.max if column in self.maxima else F.sum)(column).alias(column)
            for column in metric_columns
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)


def _compute_seven_day_windows(inserts: DataFrame, tables: TableReader) -> DataFrame:
    """Expand daily totals into seven-day sliding windows. Pre-aggregating avoids copying each fact seven times."""
    new_facts_df = inserts.filter("is_new").dropna(subset=["invoice_date"])
    daily_totals_df = (
        join_dimensions(new_facts_df, {LOCATION: tables.read(LOCATION)})
        .groupBy(
            invoice_day().cast("timestamp_ntz").alias("day"), "region", "sales_method"
        )
        .agg(
            F.count("*").alias("fact_count"),
            F.sum("units_sold").alias("total_units_sold"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    windowed_df = daily_totals_df.select("*", F.window("day", "7 days", "1 day"))
    window_bounds = {
        f"window_{bound}": F.col("window")[bound].cast("date")
        for bound in ("start", "end")
    }
    return windowed_df.withColumns(window_bounds).select(*ROLLING_SALES.columns)


def _compute_arrival_delays(inserts: DataFrame, _: TableReader) -> DataFrame:
    insert_date = F.col("inserted_at").cast("date")
    delay_days = F.datediff(insert_date, invoice_day())
    lateness = (
        F.when(delay_days.isNull(), "undated")
        .when(delay_days < 0, "ahead")
        .when(delay_days == 0, "same_day")
        .when(delay_days <= 7, "week")
        .when(delay_days <= 31, "month")
        .otherwise("older")
    )
    return inserts.select(
        insert_date.alias("insert_date"),
        lateness.alias("lateness"),
        "deliveries",
        F.col("is_new").cast("int").alias("fact_count"),
        F.when(F.col("is_new"), F.col("total_sales")).alias("total_sales"),
        delay_days.alias("max_delay_days"),
    )


ROLLING_SALES_MONITOR = Monitor(
    ROLLING_SALES,
    ("window_start", "window_end", "region", "sales_method"),
    _compute_seven_day_windows,
)
LATE_ARRIVALS_MONITOR = Monitor(
    LATE_ARRIVALS,
    ("insert_date", "lateness"),
    _compute_arrival_delays,
    ("max_delay_days",),
)


def stream_monitor(
    inserts: DataFrame, warehouse: Warehouse, monitor: Monitor, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the monitor's report from the insert stream."""

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        with scratch_scope(warehouse.spark), warehouse.change(marker) as txn:
            flagged_df = with_is_stored(
                deduplicate_inserts(batch_df), batch_df, txn.read(monitor.seen_ids)
            )
            flagged_df = checkpoint_dataframe(
                flagged_df.withColumn("is_new", ~F.col("is_stored"))
            )
            report_df = monitor.fold(
                txn.read(monitor.table).unionByName(monitor.measure(flagged_df, txn))
            )
            run_concurrently(
                warehouse.spark,
                partial(txn.append, monitor.seen_ids, flagged_df.filter("is_new")),
                partial(txn.replace, monitor.table, report_df),
            )

    return start_stream(inserts, warehouse, monitor.table.name, process_batch, every)


def _replay_monitor(monitor: Monitor, spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir, DIMENSIONS)
    start_query = partial(stream_monitor, warehouse=warehouse, monitor=monitor)
    replay_as_stream(read_input(spark, data_dir, INSERTS), INSERTS, start_query)
    return warehouse.read(monitor.table)


def run_stream_rolling_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the insert log and return sales per region and sales method in seven-day windows sliding daily."""
    return _replay_monitor(ROLLING_SALES_MONITOR, spark, data_dir)


def run_stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the insert log and return a daily report of arrival delays and delivery counts."""
    return _replay_monitor(LATE_ARRIVALS_MONITOR, spark, data_dir)
