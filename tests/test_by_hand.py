"""Test jobs against hand-computed results on small synthetic inputs covering nulls, ties and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from math import log

import pytest

from tests.support import make_fact_row, make_feed_row, write_inputs
from tillhouse.jobs import all_jobs
from tillhouse.schemas import FACTS, FEED, INSERTS, LOCATION, PRODUCT, RETAILER

DIMENSIONS = {
    RETAILER: [
        (1, 101, "Acme"),
        (2, 101, "Acme Ltd"),
        (3, 102, "Bolt"),
        (4, 103, "Core"),
        (5, 104, "Dune"),
    ],
    PRODUCT: [
        (1, "Cap", 4),
        (2, "Cap", 5),
        (3, "Hat", None),
        (4, None, 1),
        (5, "boot", 2),
        (6, "Vest", 3),
    ],
    LOCATION: [
        (1, "East", "Maine", "Portland"),
        (2, "West", "Oregon", "Portland"),
        (3, "East", "Maine", "Bangor"),
    ],
}


def facts(columns, *rows, table=FACTS):
    """Build fact rows numbered from 1. Defaults: 2 caps for 20.00, sold online in Portland, Maine on 2023-01-05."""
    return {
        table: [
            make_fact_row(n, **dict(zip(columns.split(), row, strict=True)))
            for n, row in enumerate(rows, 1)
        ]
    }


def feed(columns, *rows):
    """Build feed rows numbered from 1. Defaults: 2 caps at $10.00 on 2021-01-05, from a.csv."""
    return {
        FEED: [
            make_feed_row(n, **dict(zip(columns.split(), row, strict=True)))
            for n, row in enumerate(rows, 1)
        ]
    }


JAN, FEB = "2023-01-01", "2023-02-01"
MAINE = ("East", "Maine")

# Job name -> (input tables, expected rows, optional filter applied to the result before comparison).
CASES = {
    "geography_rollup": (
        facts("location_id total_sales", (1, 30), (3, -30), (99, 50), (2, None)),
        [
            ("total", None, None, None, 4, 8, 50, None),
            ("region", "East", None, None, 2, 4, 0, 0),
            ("region", "West", None, None, 1, 2, None, None),
            ("region", None, None, None, 1, 2, 50, 100),
            ("state", *MAINE, None, 2, 4, 0, None),
            ("state", "West", "Oregon", None, 1, 2, None, None),
            ("state", None, None, None, 1, 2, 50, 100),
            ("city", *MAINE, "Portland", 1, 2, 30, None),
            ("city", *MAINE, "Bangor", 1, 2, -30, None),
            ("city", "West", "Oregon", "Portland", 1, 2, None, None),
            ("city", None, None, None, 1, 2, 50, 100),
        ],
    ),
    "sales_method_cube": (
        facts(
            "sales_method product_id total_sales",
            ("Online", 1, 20),
            ("Online", 1, 5),
            (None, None, None),
        ),
        [
            (month is None, region is None, is_all_methods, month, region, *measures)
            for month in (JAN, None)
            for region in ("East", None)
            for is_all_methods, *measures in [
                (False, "Online", 2, 1, 4, 25, 12),
                (False, None, 1, 0, 2, None, 6),
                (True, None, 3, 1, 6, 25, 18),
            ]
        ],
    ),
    "region_monthly_growth": (
        facts(
            "location_id invoice_date total_sales",
            *[
                (1, "2022-02-28", -10),
                (1, "2023-01-31 23:59", 0),
                (1, FEB, 30),
                (1, "2023-04-01", 5),
                (1, None, 7),
            ],
            *[(None, JAN, 20), (None, FEB, 10)],
        ),
        [
            ("East", "2022-02-01", -10, 100, None, None),
            ("East", JAN, 0, 0, None, None),
            ("East", FEB, 30, 75, None, 400),
            ("East", "2023-04-01", 5, 100, None, None),
            (None, JAN, 20, 100, None, None),
            (None, FEB, 10, 25, -50, None),
        ],
    ),
    "state_daily_moving_sales": (
        facts(
            "invoice_date total_sales",
            ("2022-12-31", 10),
            (JAN, 1),
            ("2023-01-28", None),
            (None, 99),
        ),
        [
            (*MAINE, "2022-12-31", 1, 10, 10, 10, 10),
            (*MAINE, JAN, 1, 1, 11, 11, 1),
            (*MAINE, "2023-01-06", 0, 0, 11, 11, 1),
            (*MAINE, "2023-01-07", 0, 0, 1, 11, 1),
            (*MAINE, "2023-01-27", 0, 0, 0, 11, 1),
            (*MAINE, "2023-01-28", 1, 0, 0, 1, 1),
        ],
        "day(sale_date) in (1, 6, 7) or day(sale_date) > 26",
    ),
    "product_price_history": (
        feed(
            "invoice_date price_per_unit",
            *[
                ("9/1/2023", "$7"),
                ("1/1/2023", "$9"),
                ("1/1/2023", "$7"),
                ("3/1/2023", "$7"),
                ("5/1/2023", "$8"),
            ],
            *[("5/1/2023", None), (None, "$1"), ("6/1/2023", "N/A")],
        ),
        [
            ("Cap", JAN, "2023-01-05", 7, 1),
            ("Cap", "2023-01-05", "2023-01-09", 8, 2),
            ("Cap", "2023-01-09", None, 7, 3),
        ],
    ),
    "profit_at_historical_price": (
        feed("invoice_date price_per_unit", ("5/1/2023", "$7"), ("9/1/2023", "$8"))
        | facts(
            "product_id invoice_date",
            *[
                (1, "2023-01-04 23:59"),
                (1, "2023-01-05"),
                (1, "2023-01-09"),
                (1, None),
                (3, FEB),
                (4, FEB),
                (99, FEB),
            ],
        ),
        [
            (1, 4, 2, 80 - 2 * (4 + 7 + 8 + 4), 48),
            (3, 1, 0, None, None),
            (4, 1, 0, 18, 18),
        ],
    ),
    "restate_profit_after_repricing": (
        feed(
            "product_name price_per_unit",
            ("Cap", "$1"),
            ("Cap", "$6"),
            ("Hat", None),
            ("boot", None),
            ("Vest", "$9"),
        )
        | facts("product_id", (1,), (2,), (3,), (5,)),
        [(2, "Cap", 5, 6, 10, 8, -2), (5, "boot", 2, None, 16, None, None)],
    ),
    "unit_price_outliers": (
        facts(
            "product_id total_sales",
            (9, 4),
            (9, 5),
            (9, 16),
            (9, 24),
            (9, 80),
            (9, 81),
            (9, -900),
            (1, 900),
        ),
        [(1, 9, 2, 10), (6, 9, 40.5, 10)],
    ),
    "lifecycle_stage_changes": (
        facts(
            "invoice_date units_sold",
            *[
                (JAN, 499),
                ("2023-01-02", 1),
                ("2023-01-03", 1500),
                ("2023-01-05", 1),
                ("2023-01-06", 2999),
            ],
            *[
                ("2023-01-10", 1),
                ("2023-01-11", -5000),
                ("2023-01-12", 900),
                ("2023-01-12", -900),
                (None, 900),
            ],
        ),
        [
            (1, JAN, 499, "Introduction", None, None),
            (1, "2023-01-02", 500, "Growth", "Introduction", 1),
            (1, "2023-01-05", 2001, "Maturity", "Growth", 3),
            (1, "2023-01-10", 5001, "Decline", "Maturity", 5),
            (1, "2023-01-11", 1, "Introduction", "Decline", 1),
        ],
    ),
    "product_launch_cohorts": (
        facts(
            "product_id invoice_date total_sales",
            (1, "2023-01-31", 5),
            (2, FEB, None),
            (3, JAN, 1),
            (4, JAN, 9),
        ),
        [(JAN, 0, 2, 2, 4, 6), (JAN, 1, 2, 1, 2, None)],
    ),
    "product_abc_classes": (
        facts(
            "product_id total_sales",
            (1, 100),
            (2, -20),
            (3, 10),
            (5, 5),
            (6, 5),
            (4, 50),
        ),
        [
            ("Cap", 80, 1, 80, "A"),
            ("Hat", 10, 2, 90, "B"),
            ("Vest", 5, 3, 95, "B"),
            ("boot", 5, 4, 100, "C"),
        ],
    ),
    "price_volume_bridge": (
        facts(
            "product_id invoice_date units_sold total_sales",
            *[(1, "2022-12-31", 2, "0.05"), (2, JAN, 1, 1), (2, JAN, 7, None)],
            *[
                (3, "2021-01-01", 1, 1),
                (3, JAN, 1, 1),
                (5, "2022-01-01", 0, 1),
                (5, JAN, 1, 1),
            ],
        ),
        [("Cap", 2023, 1, 2, 1, 0.05, -0.03, 0.98)],
    ),
    "top_products_per_state": (
        {PRODUCT: [(n, name, 1) for n, name in enumerate("abcdefABCDEF")]}
        | facts(
            "product_id units_sold total_sales",
            *[(n, None, 5) for n in range(12)],
            (5, 3, 1),
            (4, 9, None),
        ),
        [("Online", *MAINE, 1, "f", 6, 3)]
        + [
            ("Online", *MAINE, rank, name, 5, None)
            for rank, name in enumerate("ABCDEFabc", 2)
        ],
    ),
    "product_market_reach": (
        facts(
            "product_id location_id total_sales",
            (1, 1, 10),
            (2, 2, 20),
            (3, 2, 30),
            (3, 3, 40),
            (1, 3, -5),
        ),
        [("Cap", 2, 2, 2, 200 / 3, 60), ("Hat", 2, 2, 2, 200 / 3, 90)],
    ),
    "product_return_rates": (
        facts(
            "product_id units_sold total_sales",
            (1, 8, 80),
            (2, -2, -15),
            (3, -1, None),
            (5, None, 4),
        ),
        [("Cap", 8, 2, 15, 25), ("Hat", 0, 1, 0, None), ("boot", 0, 0, 0, None)],
    ),
    "retailer_scorecard": (
        facts(
            "retailer_entry_id total_sales operating_profit invoice_date",
            *[
                (1, 10, 5, JAN),
                (1, 10, None, FEB),
                (3, 20, None, None),
                (4, None, 1, JAN),
            ],
            *[(None, 3, 1, JAN), (99, -3, 1, JAN)],
        ),
        [
            (101, "Acme", 2, 1, JAN, FEB, 20, 5, 0.5, 1),
            (102, "Bolt", 1, 1, None, None, 20, None, None, 1),
            (None, None, 2, 1, JAN, JAN, 0, 2, None, 3),
            (103, "Core", 1, 1, JAN, JAN, None, 1, None, 4),
        ],
    ),
    "retailer_concentration": (
        facts(
            "retailer_entry_id invoice_date total_sales",
            *[
                (1, JAN, 25),
                (2, FEB, 15),
                (3, JAN, 20),
                (4, JAN, 20),
                (5, "2023-03-31", 20),
            ],
            *[(1, "2023-04-01", 7), (3, "2023-04-01", -1)],
        ),
        [
            (*MAINE, JAN, 4, 100, 40, 80, 2800),
            (*MAINE, "2023-04-01", 1, 7, 100, 100, 10_000),
        ],
    ),
    "retailer_identity_groups": (
        {
            RETAILER: [
                (7, 1, "A"),
                (3, 1, "B"),
                (5, 2, "B"),
                (8, 3, " "),
                (9, 4, " "),
                (10, None, "b"),
                (11, None, None),
            ]
        }
        | facts("retailer_entry_id", (7,), (5,), (9,)),
        [(3, 3, 3, 40), (5, 3, 3, 40), (7, 3, 3, 40), (8, 8, 1, None), (9, 9, 1, 20)]
        + [(10, 10, 1, None), (11, 11, 1, None)],
    ),
    "repeated_feed_rows": (
        feed(
            "source_file city",
            ("z.csv", None),
            ("a.csv", ""),
            ("a.csv", None),
            ("b.csv", None),
            ("a.csv", " "),
        ),
        [(3, "a.csv", 1, "z.csv", 2), (4, "b.csv", 1, "z.csv", 3)],
    ),
    "repeated_facts": (
        facts(
            "total_sales invoice_date",
            (None, JAN),
            (5, JAN),
            (None, JAN),
            (5, JAN),
            (5, "2023-01-01 00:01"),
        ),
        [(3, 1, 2, None), (4, 2, 2, 5)],
    ),
    "already_loaded_rows": (
        feed(
            "product_name units_sold",
            ("Cap", "2"),
            ("Cap", "x"),
            ("Cap", "2"),
            ("Cap", "2"),
            (None, "2"),
        )
        | facts(
            "product_id invoice_date",
            (2, "2021-01-05 09:00"),
            (99, "2021-01-05"),
            (1, "2021-01-05"),
            (1, JAN),
        ),
        [(1, "a.csv", 1), (3, "a.csv", 3), (5, "a.csv", 2)],
    ),
    "price_elasticity": (
        facts(
            "product_id units_sold total_sales",
            *[(1, 16, 16), (2, 4, 8)] * 10,
            *([(3, 16, 16), (3, 4, 8)] * 10)[1:],
            *[(5, 2, 16), (5, 2, 8), (6, 1, 5), (6, 2, 10)] * 10,
        ),
        [("Cap", 20, -2, log(16), 1)],
    ),
    "sample_bias_report": (
        feed(
            "state invoice_date total_sales",
            ("Maine", None, "10"),
            ("Maine", "5/1/2023", "30"),
            (None, None, None),
        ),
        [
            ("sales_method", "Online", 3, 1, 40, 10, 100, 100),
            ("region", "East", 3, 1, 40, 10, 100, 100),
            ("state", "Maine", 2, 1, 40, 10, 100, 100),
            ("state", None, 1, 0, 0, 0, 0, 0),
            ("month", "2023-01", 1, 0, 30, 0, 75, 0),
            ("month", None, 2, 1, 10, 10, 25, 100),
        ],
    ),
    "profile_feed_columns": (
        feed(
            "city state",
            *[
                (city, None)
                for city in (None, "", "  ", "\t", "😀" * 255, "x" * 256, "x" * 256)
            ],
        ),
        [
            ("a.csv", "city", 7, 1, 2, 5, 256, 2),
            ("a.csv", "state", 7, 7, 0, 0, None, 0),
        ],
        "column_name in ('city', 'state')",
    ),
    "check_feed_arithmetic": (
        feed(
            "total_sales operating_profit",
            ("$21.02", "$6"),
            ("$21.03", None),
            ("$20", "$7.20"),
            ("$20", "$4.79"),
        ),
        [(2, 1.03, None, True, False), (4, 0, -1.21, False, True)],
    ),
    "check_export_restores": (
        facts(
            "product_id invoice_date total_sales",
            (1, JAN, "1200.50"),
            (4, JAN, 7),
            (1, None, -1),
            (99, FEB, 2),
        ),
        [(JAN, 2, 1207.5, 1, 1200.5), (FEB, 1, 2, 0, None), (None, 1, -1, 1, -1)],
    ),
    "unsampled_rows": (
        feed(
            "state units_sold",
            ("Maine", "x"),
            ("Maine", "2"),
            (None, "2"),
            ("maine", "2"),
            (None, "2"),
        ),
        [
            (2, "a.csv", "repeated_stratum", 1),
            *[(n, "a.csv", "incomplete_stratum", None) for n in (3, 5)],
        ],
    ),
    "latest_key_map": (
        {
            RETAILER: [(1, 7, None), (2, 7, None)],
            PRODUCT: [(9, "Cap", 1), (2, "Cap", 2), (3, "Cap ", 1)],
            LOCATION: [],
        },
        [("retailer", 1, 1, 1), ("retailer", 2, 2, 1)]
        + [("product", 2, 9, 2), ("product", 9, 9, 2), ("product", 3, 3, 1)],
    ),
    "update_known_daily_sales": (
        facts("invoice_date total_sales", (JAN, None), (FEB, 5), (None, 1))
        | facts(
            "invoice_date total_sales",
            *[(JAN, 99)] * 3,
            *[("2023-01-01 23:59", 2), (FEB, None), (None, 4), ("2023-03-01", 8)],
            table=INSERTS,
        ),
        [(JAN, None, 2, 1), (FEB, 5, 5, 1), (None, 1, 1, 0)],
    ),
    "stream_rolling_region_sales": (
        {
            INSERTS: [make_fact_row(1, invoice_date="2023-01-07 23:59", location_id=99)]
            * 4
            + [
                make_fact_row(
                    2, invoice_date="2023-01-13", location_id=None, total_sales=None
                ),
                make_fact_row(3, invoice_date=None),
            ]
        },
        [
            (f"2023-01-{day:02}", f"2023-01-{day + 7:02}", None, "Online", *measures)
            for day, measures in enumerate(
                [(1, 2, 20)] * 6 + [(2, 4, 20)] + [(1, 2, None)] * 6, 1
            )
        ],
    ),
}


def plain(rows):
    def normalize_value(value):
        if isinstance(value, int | float | Decimal):
            return round(float(value), 9) + 0.0
        return str(value) if isinstance(value, date) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected cases to a thread pool up front and yield their futures by job name."""

    def run_job(name, data_dir):
        tables, _, *condition = CASES[name]
        result_df = all_jobs()[name](
            spark.newSession(), write_inputs(data_dir, DIMENSIONS | tables)
        )
        return result_df.filter(*condition or ["true"]).collect()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert plain(results[name].result()) == plain(CASES[name][1])
