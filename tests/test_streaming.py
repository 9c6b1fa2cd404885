"""Test streaming queries with restarts, replayed batches and out-of-order data."""

from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    create_arrow_table,
    make_fact_row,
    make_feed_row,
    create_df,
    collect_sorted_rows,
)
from tillhouse.marts.daily import DAILY_SALES
from tillhouse.marts.market import MARKET_PERFORMANCE
from tillhouse.marts.upkeep import (
    DAILY_SUMMARY,
    LIFECYCLE_TRACKER,
    STAGE_TRANSITIONS,
    start_upkeep,
)
from tillhouse.plans.loading import QUARANTINE
from tillhouse.schemas import (
    FACTS,
    FEED,
    INSERTS,
    LOCATION,
    PRODUCT,
    FACTS_WITH_LINEAGE,
)
from tillhouse.sources.folders import Folder
from tillhouse.sources.streams import read_stream
from tillhouse.streaming.loading import (
    STRATUM_LOG,
    build_file_report,
    first_per_stratum,
    stream_first_per_stratum,
    stream_load_feed,
    watch_csv_folder,
)
from tillhouse.streaming.marts import stream_inserts, stream_market_performance
from tillhouse.streaming.monitors import (
    LATE_ARRIVALS,
    LATE_ARRIVALS_MONITOR,
    stream_monitor,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a helper that crashes a query just after it publishes a batch, then restarts it to replay the batch."""
    original_publish = Folder.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("made-up crash")

    def crash_and_restart(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Folder, "publish_text", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


@pytest.fixture
def deliver(spark, inbox, warehouse, run_with_crash):
    """Return a helper that writes rows to the source directory and runs the job on all available data."""
    file_numbers = count()

    def write_and_process(job, table, rows, crash=False):
        pq.write_table(
            create_arrow_table(table.types, rows),
            inbox / f"{next(file_numbers)}.parquet",
        )
        start_query = partial(job, read_stream(spark, str(inbox), table), warehouse)
        if crash:
            run_with_crash(start_query)
        else:
            start_query().awaitTermination()

    return write_and_process


def test_late_batch_preserves_ids_and_does_not_overwrite_newer_price(
    deliver, warehouse
):
    deliver(
        stream_load_feed,
        FEED,
        [make_feed_row(9, price_per_unit=None), make_feed_row(8, units_sold="x")],
        crash=True,
    )
    deliver(
        stream_load_feed, FEED, [make_feed_row(1, product_name="Hat"), make_feed_row(2)]
    )
    assert collect_sorted_rows(warehouse.read(PRODUCT)) == [
        (1, "Cap", None),
        (2, "Hat", 10),
    ]
    assert collect_sorted_rows(
        warehouse.read(FACTS_WITH_LINEAGE), "transaction_id", "row_seq"
    ) == [(1, 9), (2, 1), (3, 2)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "row_seq") == [(8,)]


def test_csv_stream_ingests_each_file_exactly_once(inbox, warehouse, run_with_crash):
    csv_text = (
        f"{HEADER}\nAcme,101,5/1/2021,East,Maine,Portland,Cap,$10,2,$20,$6,30%,Online\n"
    )
    start_query = partial(watch_csv_folder, str(inbox), warehouse)
    Path(inbox, "b.csv").write_text(csv_text)
    Path(inbox, "torn.csv").write_text(csv_text[:-20])
    run_with_crash(start_query)
    Path(inbox, "a.csv").write_text(csv_text)
    Path(inbox, "b.csv").write_text(csv_text.replace("Cap", "Hat"))
    start_query().awaitTermination()
    assert collect_sorted_rows(build_file_report(warehouse)) == [
        ("a.csv", "ok", 1, 2, 20),
        ("b.csv", "ok", 1, 2, 20),
        ("torn.csv", "broken", 0, None, None),
    ]


def test_first_per_stratum_handles_out_of_order_rows(deliver, warehouse, monkeypatch):
    monkeypatch.setattr("tillhouse.streaming.loading._MAX_LOG_BATCHES", 2)
    deliver(
        stream_first_per_stratum,
        FEED,
        [make_feed_row(5), make_feed_row(6, state=None)],
        crash=True,
    )
    deliver(
        stream_first_per_stratum, FEED, [make_feed_row(7), make_feed_row(8, state=None)]
    )
    assert collect_sorted_rows(
        first_per_stratum(warehouse), "row_seq", "stratum_rows"
    ) == [(5, 2), (6, 2)]
    deliver(stream_first_per_stratum, FEED, [make_feed_row(1, total_sales=None)])
    assert collect_sorted_rows(
        first_per_stratum(warehouse), "row_seq", "total_sales"
    ) == [(1, None), (6, "$20.00")]
    assert warehouse.read(STRATUM_LOG).count() == 2


def test_summaries_are_current_after_each_batch(spark, deliver, warehouse):
    warehouse.append(PRODUCT, create_df(spark, PRODUCT, [(1, "Cap", "1")]))
    warehouse.append(FACTS, create_df(spark, FACTS, [make_fact_row(1, units_sold=499)]))
    start_upkeep(warehouse, DAILY_SUMMARY)
    start_upkeep(warehouse, LIFECYCLE_TRACKER)

    deliver(
        stream_inserts,
        INSERTS,
        [make_fact_row(1), make_fact_row(2), make_fact_row(2)],
        crash=True,
    )
    assert collect_sorted_rows(warehouse.read(DAILY_SALES)) == [(date(2023, 1, 5), 40)]
    assert collect_sorted_rows(warehouse.read(STAGE_TRANSITIONS)) == [
        (1, 499, 501, "Introduction", "Growth")
    ]

    deliver(
        stream_inserts,
        INSERTS,
        [
            make_fact_row(2),
            make_fact_row(3, invoice_date="1999-12-31 23:59", units_sold=-2),
        ],
    )
    assert collect_sorted_rows(warehouse.read(DAILY_SALES)) == [
        (date(1999, 12, 31), 20),
        (date(2023, 1, 5), 40),
    ]
    assert warehouse.read(STAGE_TRANSITIONS).isEmpty()


def test_replayed_batch_is_not_double_counted_in_market_mart(spark, deliver, warehouse):
    warehouse.append(PRODUCT, create_df(spark, PRODUCT, [(1, "Cap", "4")]))
    warehouse.append(
        LOCATION, create_df(spark, LOCATION, [(1, "East", "Maine", "Bangor")])
    )
    deliver(stream_market_performance, FACTS, [make_fact_row(1)], crash=True)
    assert collect_sorted_rows(warehouse.read(MARKET_PERFORMANCE)) == [
        ("East", 20, 2, 10, 6, 100)
    ]
    deliver(
        stream_market_performance,
        FACTS,
        [
            make_fact_row(2, units_sold=1),
            make_fact_row(3, product_id=7, total_sales="40"),
        ],
    )
    assert collect_sorted_rows(warehouse.read(MARKET_PERFORMANCE)) == [
        ("East", 40, 3, 15, 11, 50)
    ]


def test_redeliveries_are_counted_but_replays_are_not(deliver, warehouse):
    job = partial(stream_monitor, monitor=LATE_ARRIVALS_MONITOR)
    deliver(job, INSERTS, [make_fact_row(1), make_fact_row(1)], crash=True)
    deliver(job, INSERTS, [make_fact_row(1), make_fact_row(2)])
    assert collect_sorted_rows(warehouse.read(LATE_ARRIVALS)) == [
        (date(2024, 1, 1), "older", 4, 2, 40, 361)
    ]


def test_query_with_trigger_interval_stays_active(spark, inbox, warehouse):
    query = stream_inserts(
        read_stream(spark, str(inbox), INSERTS), warehouse, every="100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            pq.write_table(
                create_arrow_table(INSERTS.types, [make_fact_row(file_number)]),
                inbox / "_arriving",
            )
            (inbox / "_arriving").rename(inbox / f"{file_number}.parquet")
            while warehouse.read(FACTS).count() < file_number:
                query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
