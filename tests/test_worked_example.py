"""End-to-end tests from CSV to views, using ten synthetic sales and hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import HEADER, make_fact_row, create_df, collect_sorted_rows
from tillhouse.marts.daily import DAILY_SALES, merge_daily_sales
from tillhouse.marts.market import market_performance
from tillhouse.marts.product import product_analytics
from tillhouse.marts.refresh import refresh_marts
from tillhouse.marts.snapshots import snapshot_market_performance
from tillhouse.marts.views import publish_views
from tillhouse.plans.csv_loading import load_csv_folder, rebuild_from_csv_folder
from tillhouse.plans.loading import LOAD_COUNTS, LoadOptions, load_audit
from tillhouse.schemas import (
    DIMENSIONS,
    FACTS,
    LOCATION,
    PRODUCT,
    RETAILER,
    STAR_SCHEMA,
)
from tillhouse.sources.warehouse import Warehouse

# The ninth sale is in the same stratum as the first, and the tenth is missing its state.
SALES_CSV = f"""{HEADER}
Acme,101,05/01/2021,East,Maine,Portland,Cap,$10.00,499,"$4,990.00","$1,497.00",30%,Online
Acme,101,5/1/2021,East,Maine,Portland,Sock,$5.00,200,"$1,000.00",$125.00,12.5%,Online
Bolt,101,06/01/2021,West,Oregon,Portland,Sock,$6.00,300,"$1,800.00",$540.00,30%,In-store
Bolt,202,06/01/2021,West,Oregon,Salem,Tee,$20.00,"2,000","$40,000.00","$14,000.00",35%,Online
Acme,101,13/01/2021,East,Maine,Bangor,Boot,"$1,200.00","2,001","$2,401,200.00","$960,480.00",40%,In-store
Core,303,13/01/2021,South,Texas,Austin,Bag,$30.00,"4,000","$120,000.00","$30,000.00",25%,In-store
Core,303,14/01/2021,South,Texas,Austin,Bag,$40.00,"1,000","$40,000.00",-$400.00,-1%,Online
Bolt,202,14/01/2021,West,Oregon,Salem,Ball,$15.00,"5,001","$75,015.00 ","$15,003.00",20%,Online
Dart,404,15/01/2021,East,Maine,Bangor,Cap,$11.00,50,$550.00,$110.00,20%,Online
Core,303,15/01/2021,South,,Dallas,Cap,$12.00,10,$120.00,$24.00,20%,Online
"""

EXPECTED_PRODUCT_VIEW = [
    "Bag 2021-01-13 5000 160000.00 -40000.00 Maturity 35.00 40.00",
    "Ball 2021-01-14 5001 75015.00 0.00 Decline 15.00 15.00",
    "Boot 2021-01-13 2001 2401200.00 0.00 Maturity 1200.00 1200.00",
    "Cap 2021-01-05 499 4990.00 0.00 Introduction 10.00 10.00",
    "Sock 2021-01-05 500 2800.00 300.00 Growth 5.50 5.00",
    "Tee 2021-01-06 2000 40000.00 0.00 Growth 20.00 20.00",
]
EXPECTED_MARKET_VIEW = [
    "East 2407190.00 2700 405.00 0.00 89.69",
    "South 160000.00 5000 35.00 -5.00 5.96",
    "West 116815.00 7301 13.67 0.33 4.35",
]
EXPECTED_DAILY_SALES = [
    "2021-01-05 5990.00",
    "2021-01-06 41800.00",
    "2021-01-13 2521200.00",
    "2021-01-14 115015.00",
]

LOAD_OPTIONS = LoadOptions(min_rows=8)


def format_rows(df, *columns):
    return [" ".join(map(str, row)) for row in collect_sorted_rows(df, *columns)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("sales")
    (path / "sales.csv").write_text(SALES_CSV)
    return str(path)


@pytest.fixture(scope="module")
def built(spark, folder, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("built"))
    rebuild_from_csv_folder(spark, folder, location, LOAD_OPTIONS)
    return Warehouse.open(spark, location)


@pytest.fixture
def copy(built, warehouse):
    with warehouse.change() as change:
        for table in STAR_SCHEMA:
            change.declare(table, built.folders(table))
    return warehouse


def test_row_counts(built):
    assert dict(
        collect_sorted_rows(load_audit(built.read(LOAD_COUNTS)), "stage", "row_count")
    ) == {
        "read": 10,
        "valid": 10,
        "deduplicated": 9,
        "sampled": 8,
        "new_retailers": 4,
        "new_products": 6,
        "new_locations": 5,
        "facts": 8,
    }
    assert [built.read(table).count() for table in STAR_SCHEMA] == [4, 6, 5, 8]
    assert format_rows(built.read(RETAILER)) == [
        "1 101 Acme",
        "2 101 Bolt",
        "3 202 Bolt",
        "4 303 Core",
    ]


def test_views_and_daily_summary(spark, built):
    publish_views(built)
    assert (
        format_rows(spark.table("product_lifecycle_profitability"))
        == EXPECTED_PRODUCT_VIEW
    )
    assert format_rows(spark.table("market_penetration")) == EXPECTED_MARKET_VIEW
    assert format_rows(built.read(DAILY_SALES)) == EXPECTED_DAILY_SALES


def test_catalog_views_are_visible_in_other_sessions(spark, built):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    publish_views(built, "shop")
    assert (
        format_rows(spark.newSession().table("shop.product_lifecycle_profitability"))
        == EXPECTED_PRODUCT_VIEW
    )
    assert (
        format_rows(spark.newSession().table("shop.market_penetration"))
        == EXPECTED_MARKET_VIEW
    )


@pytest.mark.parametrize(
    ("options", "sampled", "facts", "cap_prices"),
    [
        (LoadOptions(min_rows=3), 8, 8, {10}),
        (LoadOptions(), 9, 8, {12}),
        (LoadOptions(sample=False), 9, 8, {12}),
        (LoadOptions(dedup=False, min_rows=8), 8, 8, {10, 11}),
        (LoadOptions(dedup=False, sample=False), 10, 9, {12}),
    ],
)
def test_load_options(spark, folder, warehouse, options, sampled, facts, cap_prices):
    report = load_csv_folder(spark, folder, warehouse.location, options)
    assert dict(collect_sorted_rows(report.audit))["sampled"] == sampled
    assert collect_sorted_rows(report.facts, "transaction_id") == [
        (n,) for n in range(1, facts + 1)
    ]
    assert (
        dict(
            collect_sorted_rows(
                warehouse.read(PRODUCT), "product_name", "price_per_unit"
            )
        )["Cap"]
        in cap_prices
    )


def test_second_load_appends_and_views_are_stale_until_refresh(
    spark, folder, built, copy
):
    refresh_marts(copy)
    load_csv_folder(spark, folder, copy.location, LOAD_OPTIONS)
    assert collect_sorted_rows(copy.read(FACTS), "transaction_id") == [
        (n,) for n in range(1, 17)
    ]
    assert all(
        collect_sorted_rows(copy.read(table)) == collect_sorted_rows(built.read(table))
        for table in DIMENSIONS
    )
    assert collect_sorted_rows(copy.read(DAILY_SALES))[0] == (
        date(2021, 1, 5),
        Decimal("11980.00"),
    )
    assert (
        format_rows(publish_views(copy)["market_penetration"]) == EXPECTED_MARKET_VIEW
    )

    folders_before = [copy.folders(table) for table in STAR_SCHEMA]
    totals = collect_sorted_rows(refresh_marts(copy))
    assert {sales for *_, sales in totals} == {Decimal("5368010.00")}
    assert collect_sorted_rows(refresh_marts(copy)) == totals
    assert [copy.folders(table) for table in STAR_SCHEMA] == folders_before


def test_rebuild_overwrites_existing_data(spark, folder, copy):
    assert (
        format_rows(rebuild_from_csv_folder(spark, folder, copy.location, LOAD_OPTIONS))
        == EXPECTED_PRODUCT_VIEW
    )


def test_market_share_denominator_includes_unmatched_sales(spark, built):
    facts = built.read(FACTS).unionByName(
        create_df(
            spark, FACTS, [make_fact_row(9, location_id=None, total_sales="2684005")]
        )
    )
    mart = market_performance(facts, built.read(LOCATION), built.read(PRODUCT))
    assert format_rows(mart, "region", "market_share") == [
        "East 44.84",
        "South 2.98",
        "West 2.18",
    ]


def test_zero_units_null_units_and_large_totals(spark):
    facts = [
        make_fact_row(1, units_sold=0, total_sales="60000000"),
        make_fact_row(2, units_sold=-1, total_sales="60000000"),
        make_fact_row(3, product_id=2, units_sold=None),
    ]
    mart = product_analytics(
        create_df(spark, FACTS, facts),
        create_df(spark, PRODUCT, [(1, "a", "5"), (2, "b", "5")]),
    )
    assert format_rows(
        mart,
        "product_id",
        "total_sales",
        "total_profit",
        "avg_unit_price",
        "lifecycle_stage",
    ) == [
        "1 120000000.00 120000005.00 -60000000.00 Introduction",
        "2 20.00 None None Decline",
    ]


def test_merge_daily_sales_inserts_new_dates_unless_disabled(spark, built):
    sales = [("2021-01-05", "10"), ("2021-01-05", None), ("2021-02-01", "7")]
    new_facts = create_df(
        spark,
        FACTS,
        [
            make_fact_row(0, invoice_date=day, total_sales=amount)
            for day, amount in sales
        ],
    )
    summary = built.read(DAILY_SALES)
    expected_existing = ["2021-01-05 6000.00", *EXPECTED_DAILY_SALES[1:]]
    assert format_rows(merge_daily_sales(summary, new_facts)) == [
        *expected_existing,
        "2021-02-01 7.00",
    ]
    assert (
        format_rows(merge_daily_sales(summary, new_facts, add_new_dates=False))
        == expected_existing
    )


def test_snapshot_rerun_overwrites_only_its_date(spark, copy):
    first_date = date(2021, 2, 1)
    second_date = date(2021, 2, 2)
    snapshot_market_performance(copy, [first_date, second_date])
    copy.append(
        FACTS,
        create_df(
            spark, FACTS, [make_fact_row(9, location_id=None, total_sales="2684005")]
        ),
    )
    history = snapshot_market_performance(copy, second_date)
    assert format_rows(history)[:3] == [
        f"2021-02-01 {row}" for row in EXPECTED_MARKET_VIEW
    ]
    assert [row[-1] for row in collect_sorted_rows(history)[3:]] == [
        Decimal("44.84"),
        Decimal("2.98"),
        Decimal("2.18"),
    ]
