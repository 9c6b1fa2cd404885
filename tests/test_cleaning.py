"""Tests for parsing, formatting and exact money arithmetic. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import make_feed_row, create_df, collect_sorted_rows, settings
from tillhouse.functions.money import (
    count_per_unit,
    divide_to_cents,
    mean_to_cents,
    sum_per_unit,
)
from tillhouse.operators.cleaning import (
    clean_counts,
    clean_currency,
    clean_dates,
    clean_percent,
    conform_to_schema,
    drop_null_keys,
    rename_columns,
)
from tillhouse.plans.export import format_as_feed_text
from tillhouse.quality.values import STAGED_FEED
from tillhouse.schemas import FEED, MARGIN, MONEY, Table
from tillhouse.sources.feed import FEED_PARSERS, clean_feed

TEXT_SCHEMA = {"text": "string"}
FEW_EXAMPLES = hypothesis_settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
AMOUNTS = st.decimals("-9999999999999999.99", "9999999999999999.99", places=2)
COUNTS = st.integers(-(2**31), 2**31 - 1)

VALID_CASES = [
    (
        clean_currency,
        {
            "$1.005": Decimal("1.01"),
            "-$0.005": Decimal("-0.01"),
            "$75,015.00 ": 75015,
            "$-4": -4,
        },
    ),
    (
        clean_counts,
        {"7": 7, "2,001": 2001, " -3": -3, "+007": 7, "2,147,483,647": 2**31 - 1},
    ),
    (
        clean_percent,
        {"35": Decimal("0.35"), "12.5%": Decimal("0.125"), "0.35": Decimal("0.0035")},
    ),
    (
        clean_dates,
        {
            "5/1/2021": date(2021, 1, 5),
            " 13/01/2021 ": date(2021, 1, 13),
            "29/2/2024": date(2024, 2, 29),
        },
    ),
]
MALFORMED_CASES = [
    (
        clean_currency,
        [
            "($5.00)",
            "N/A",
            "$",
            "1e3",
            "1.2.3",
            "5-",
            "5\n",
            "٣",
            "9999999999999999.995",
        ],
    ),
    (clean_counts, ["12.5", "3,000,000,000", "5.", "twelve", "$5", "1 000"]),
    (clean_percent, ["250000%", "%", "1,5%", "n/a"]),
    (
        clean_dates,
        [
            "31/02/2021",
            "1/13/2021",
            "5/1/21",
            "2021-01-05",
            "5/1/0999",
            "005/1/2021",
            "5/1/2021\n",
        ],
    ),
]


def apply_cleaner(spark, cleaner, texts, **options):
    return [
        row.text
        for row in cleaner(
            create_df(spark, TEXT_SCHEMA, [(text,) for text in texts]),
            ["text"],
            **options
        ).collect()
    ]


def mean_per_unit():
    amount, units = F.col("amount"), F.col("units")
    return mean_to_cents(sum_per_unit(amount, units), count_per_unit(amount, units))


def to_cents(ratio):
    cents = int(abs(ratio) * 100 + Fraction(1, 2))
    return Decimal(cents if ratio >= 0 else -cents).scaleb(-2)


@pytest.mark.parametrize(("clean", "values"), VALID_CASES)
def test_valid_values_parse_and_blanks_become_null(spark, clean, values):
    assert apply_cleaner(spark, clean, [*values, "", "  ", None]) == [
        *values.values(),
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("clean", "texts"), MALFORMED_CASES)
def test_malformed_values_raise_or_become_null(spark, clean, texts, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_cleaner(spark, clean, texts, on_error="null") == [None] * len(
            texts
        )
        with pytest.raises(
            SparkRuntimeException, match="Malformed value in column text"
        ):
            apply_cleaner(spark, clean, texts)


def test_parses_dates_with_custom_pattern(spark):
    assert apply_cleaner(spark, clean_dates, ["1/13/2021"], pattern="M/d/yyyy") == [
        date(2021, 1, 13)
    ]


def test_rejects_unknown_error_mode(spark):
    with pytest.raises(ValueError, match="on_error"):
        apply_cleaner(spark, clean_counts, ["1"], on_error="skip")


def test_margin_avoids_double_rounding(spark):
    feed = create_df(
        spark,
        FEED,
        [
            make_feed_row(n, operating_margin=text)
            for n, text in enumerate(["12.5%", "12.49999"])
        ],
    )
    assert collect_sorted_rows(clean_feed(feed), "row_seq", "operating_margin") == [
        (0, Decimal("0.13")),
        (1, Decimal("0.12")),
    ]


def test_strict_mode_error_includes_column_name(spark):
    feed = create_df(
        spark, FEED, [make_feed_row(1), make_feed_row(2, units_sold="12.5")]
    )
    assert collect_sorted_rows(
        clean_feed(feed), "row_seq", "units_sold", "is_valid"
    ) == [(1, 2, True), (2, None, False)]
    with pytest.raises(SparkRuntimeException, match="units_sold: 12.5"):
        clean_feed(feed, strict=True).collect()


def test_rename_preserves_unmapped_columns_and_raises_on_missing(spark):
    df = create_df(spark, {"Product": "string", "Notes": "string"}, [])
    assert rename_columns(df, {"Product": "product_name"}).columns == [
        "product_name",
        "Notes",
    ]
    with pytest.raises(ValueError, match="Missing columns: City"):
        rename_columns(df, {"City": "city"})


def test_conform_to_schema_reorders_casts_and_rounds(spark):
    df = create_df(
        spark,
        {"extra": "int", "margin": "double", "day": "date"},
        [(1, 0.125, date(2021, 1, 5))],
    )
    table = Table("t", {"day": "timestamp_ntz", "margin": MARGIN})
    assert collect_sorted_rows(conform_to_schema(df, table)) == [
        (datetime(2021, 1, 5), Decimal("0.13"))
    ]


def test_drop_null_keys_keeps_empty_strings(spark):
    df = create_df(
        spark, {"id": "int", "name": "string"}, [(1, ""), (2, None), (None, "a")]
    )
    assert collect_sorted_rows(drop_null_keys(df, ["id", "name"])) == [(1, "")]


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.dates(min_value=date(1000, 1, 1)),
            AMOUNTS,
            COUNTS,
            AMOUNTS,
            st.none() | AMOUNTS,
            st.decimals("-999.99", "999.99", places=2),
        ),
        min_size=20,
    )
)
def test_format_and_clean_round_trip(spark, rows):
    sales = create_df(
        spark, STAGED_FEED, [dict(zip(FEED_PARSERS, row)) for row in rows]
    )
    assert collect_sorted_rows(
        clean_feed(format_as_feed_text(sales), strict=True).drop("is_valid")
    ) == collect_sorted_rows(sales)


@FEW_EXAMPLES
@given(st.lists(st.tuples(AMOUNTS, st.sampled_from([2, -2, 6]) | COUNTS), min_size=30))
def test_division_is_exact(spark, pairs):
    df = create_df(spark, {"amount": MONEY, "units": "int"}, pairs)
    quotients = [
        row[0]
        for row in df.select(divide_to_cents(F.col("amount"), F.col("units"))).collect()
    ]
    assert quotients == [
        to_cents(Fraction(amount) / units) if units else None for amount, units in pairs
    ]


@FEW_EXAMPLES
@given(
    st.lists(
        st.lists(
            st.tuples(st.none() | AMOUNTS, st.none() | COUNTS), min_size=1, max_size=8
        ),
        min_size=15,
    )
)
def test_means_are_exact(spark, groups):
    schema = {"group": "int", "amount": MONEY, "units": "int"}
    df = create_df(
        spark,
        schema,
        [(group_id, *sale) for group_id, sales in enumerate(groups) for sale in sales],
    )
    ratios = [
        [
            Fraction(amount) / units
            for amount, units in sales
            if amount is not None and units
        ]
        for sales in groups
    ]
    expected = [
        to_cents(sum(group) / len(group)) if group else None for group in ratios
    ]
    assert collect_sorted_rows(df.groupBy("group").agg(mean_per_unit())) == list(
        enumerate(expected)
    )


def test_half_cent_means_round_away_from_zero(spark):
    # Each group's ratios are repeating decimals, but their mean is an exact half-cent rounding tie.
    groups = [
        [
            (sign * Decimal(cents).scaleb(-2), units)
            for cents in (
                base_cents,
                base_cents,
                3 * half_cents * units // 2 - 2 * base_cents,
            )
        ]
        for sign in (1, -1)
        for units in (6, 14, 18, 2002)
        for base_cents in (1, 2, 5)
        for half_cents in (1, 2001, 10**9 + 1)
    ]
    schema = {"group": "int", "amount": MONEY, "units": "int"}
    df = create_df(
        spark,
        schema,
        [(group_id, *sale) for group_id, sales in enumerate(groups) for sale in sales],
    )
    means = df.groupBy("group").agg(mean_per_unit())
    exact_means = [
        sum(Fraction(amount) / units for amount, units in sales) / len(sales)
        for sales in groups
    ]
    assert all(mean * 200 % 2 == 1 for mean in exact_means)
    assert collect_sorted_rows(means) == list(enumerate(map(to_cents, exact_means)))
