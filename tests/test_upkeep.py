"""Test that incrementally maintained marts, summaries and views match a full rebuild after every kind of change."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    make_fact_row,
    make_feed_row,
    create_df,
    collect_sorted_rows,
)
from tillhouse.marts.daily import DAILY_SALES
from tillhouse.marts.product import PRODUCT_ANALYTICS
from tillhouse.marts.refresh import refresh_marts
from tillhouse.marts.upkeep import (
    DAILY_SUMMARY,
    apply_inserts,
    start_upkeep,
    update_known_daily_sales,
)
from tillhouse.plans.corrections import correct_stored_facts, delete_delivery_facts
from tillhouse.plans.live_views import enable_view_maintenance
from tillhouse.plans.loading import FULL_LOAD, load_sales
from tillhouse.plans.members import insert_new_members, reprice_products
from tillhouse.quality.reconciliation import reconcile_summaries
from tillhouse.schemas import FACTS, FEED, INSERTS, LOCATION, PRODUCT, RETAILER
from tillhouse.sources.feed import parse_feed
from tillhouse.sources.streams import read_stream
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.marts import stream_market_performance


@pytest.fixture
def stocked(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(RETAILER, create_df(spark, RETAILER, [(1, 101, "Acme")]))
        txn.append(PRODUCT, create_df(spark, PRODUCT, [(1, "Cap", "4")]))
        txn.append(
            LOCATION, create_df(spark, LOCATION, [(1, "East", "Maine", "Portland")])
        )
        txn.append(FACTS, create_df(spark, FACTS, [make_fact_row(1)]))
    return warehouse


def collect_mismatches(warehouse, output_pattern="%"):
    return collect_sorted_rows(
        reconcile_summaries(warehouse.spark, warehouse.location).filter(
            f"output_name like '{output_pattern}'"
        )
    )


def test_views_reflect_inserts_price_updates_and_new_locations(spark, stocked):
    enable_view_maintenance(stocked)
    start_upkeep(stocked, DAILY_SUMMARY)
    apply_inserts(
        Warehouse.open(spark, stocked.location),
        create_df(spark, INSERTS, [make_fact_row(2, location_id=2)]),
    )
    assert collect_sorted_rows(spark.table("market_penetration")) == [
        ("East", 20, 2, 10, 6, 50)
    ]

    feed_df = create_df(
        spark,
        FEED,
        [
            make_feed_row(1, price_per_unit="$9", region="West"),
            make_feed_row(2, product_name="Hat"),
        ],
    )
    reprice_products(stocked, parse_feed(feed_df), add_unknown=False)
    assert collect_sorted_rows(stocked.read(PRODUCT)) == [(1, "Cap", 9)]
    assert collect_sorted_rows(
        spark.table("product_lifecycle_profitability"), "total_profit", "avg_unit_cost"
    ) == [(4, 9)]
    insert_new_members(stocked, feed_df, LOCATION)
    assert collect_sorted_rows(spark.table("market_penetration")) == [
        ("East", 20, 2, 10, 1, 50),
        ("West", 20, 2, 10, 1, 50),
    ]
    assert collect_mismatches(stocked) == []


def test_catalog_view_reflects_other_sessions_but_not_warehouse_copy(
    spark, stocked, tmp_path
):
    spark.sql("CREATE DATABASE upkeep")
    enable_view_maintenance(stocked, "upkeep")
    apply_inserts(
        Warehouse.open(spark.newSession(), stocked.location),
        create_df(spark, INSERTS, [make_fact_row(2)]),
    )
    assert collect_sorted_rows(
        spark.table("upkeep.market_penetration"), "total_sales"
    ) == [(40,)]

    warehouse_copy = Warehouse.open(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    apply_inserts(warehouse_copy, create_df(spark, INSERTS, [make_fact_row(3)]))
    view_df = spark.table("upkeep.market_penetration")
    assert collect_sorted_rows(view_df, "total_sales") == [(40,)]
    assert not [
        folder
        for folder in stocked.unused_folders()
        if folder[-32:] in "".join(view_df.inputFiles())
    ]


def test_stream_updates_existing_market_mart_in_bounded_batches(
    spark, stocked, tmp_path
):
    refresh_marts(stocked)
    (source_dir := tmp_path / "inbox").mkdir()
    for transaction_id in (2, 3):
        pq.write_table(
            create_arrow_table(FACTS.types, [make_fact_row(transaction_id)]),
            source_dir / f"{transaction_id}.parquet",
        )
    query = stream_market_performance(
        read_stream(spark, str(source_dir), FACTS, max_batch_bytes=1), stocked
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert collect_sorted_rows(spark.table("market_penetration"), "total_sales") == [
        (60,)
    ]
    assert collect_mismatches(stocked, "market_performance") == []


def test_merge_backfills_dates_skipped_by_update_only_load(spark, stocked):
    start_upkeep(stocked, DAILY_SUMMARY)
    for batch in (
        [make_fact_row(2), make_fact_row(3, invoice_date="2024-01-01")],
        [make_fact_row(4, invoice_date=None)],
    ):
        update_known_daily_sales(stocked, create_df(spark, INSERTS, batch))
    assert [row[3:] for row in collect_mismatches(stocked, "daily_sales")] == [
        (None, "missing", None, None, 20),
        (date(2024, 1, 1), "missing", None, None, 20),
    ]
    for transaction_id in (5, 6):
        apply_inserts(
            stocked,
            create_df(
                spark,
                INSERTS,
                [make_fact_row(transaction_id, invoice_date="2024-01-01")],
            ),
        )
    assert collect_sorted_rows(stocked.read(DAILY_SALES)) == [
        (None, 20),
        (date(2023, 1, 5), 40),
        (date(2024, 1, 1), 60),
    ]


def test_reconciliation_reports_mismatches_and_is_read_only(spark, stocked):
    refresh_marts(stocked)
    stocked.replace(
        FACTS,
        create_df(spark, FACTS, [make_fact_row(1, location_id=None, units_sold=None)]),
    )
    version = stocked.version
    mismatched_columns = "avg_unit_price,lifecycle_stage,total_profit,total_units_sold"
    assert collect_mismatches(stocked) == [
        ("market_performance", None, "East", None, "surplus", None, 20, None),
        ("product_analytics", 1, None, None, "differs", mismatched_columns, 20, 20),
    ]
    assert stocked.version == version


def test_deleting_delivery_keeps_identical_sales_from_other_files(spark, stocked):
    original_folders = stocked.folders(FACTS)
    rows = [
        make_feed_row(1, source_file="wrong.csv"),
        make_feed_row(2, source_file="wrong.csv", product_name="Hat"),
        make_feed_row(3, source_file="wrong.csv", invoice_date="5/1/2023"),
        make_feed_row(4, invoice_date="5/1/2023"),
    ]
    load_sales(create_df(spark, FEED, rows), stocked, FULL_LOAD)
    refresh_marts(stocked)
    assert delete_delivery_facts(spark, stocked.location, "wrong.csv") == 3
    assert (
        collect_sorted_rows(stocked.read(FACTS), "transaction_id") == [(1,), (5,)]
        and stocked.folders(FACTS)[:-1] == original_folders
    )
    assert collect_sorted_rows(
        stocked.read(PRODUCT_ANALYTICS), "product_id", "date_first_sold"
    ) == [(1, date(2023, 1, 5))]
    assert collect_mismatches(stocked) == []
    version = stocked.version
    assert (
        delete_delivery_facts(spark, stocked.location, "wrong.csv") == 0
        and stocked.version == version
    )


def test_corrections_apply_latest_amounts_and_are_idempotent(spark, stocked):
    stocked.append(
        FACTS,
        create_df(
            spark,
            FACTS,
            [
                make_fact_row(2, invoice_date="2023-01-05 09:30"),
                make_fact_row(3, sales_method=None),
            ],
        ),
    )
    refresh_marts(stocked)
    row_overrides = [
        {"total_sales": "$1"},
        {"total_sales": "$30", "operating_profit": None},
        {"sales_method": None},
    ]
    feed_df = create_df(
        spark,
        FEED,
        [
            make_feed_row(n, invoice_date="5/1/2023", **overrides)
            for n, overrides in enumerate(row_overrides)
        ],
    )
    for is_changed in (True, False):
        corrections_df = correct_stored_facts(feed_df, stocked.location)
        assert collect_sorted_rows(
            corrections_df, "transaction_id", "row_seq", "is_changed"
        ) == [(n, 1, is_changed) for n in (1, 2)]
        assert collect_sorted_rows(
            stocked.read(FACTS), "total_sales", "operating_profit"
        ) == [(20, 6), (30, 6), (30, 6)]
    assert collect_sorted_rows(spark.table("market_penetration"), "total_sales") == [
        (80,)
    ]
    assert collect_mismatches(stocked) == []
