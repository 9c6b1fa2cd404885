"""Parsers for the feed's string columns. Each returns null for a blank or malformed value and never raises."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY

Parser = Callable[[Column], Column]


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def _parse_number(text: Column, symbols: str, sql_type: str) -> Column:
    stripped = text
    for symbol in symbols:
        stripped = F.replace(stripped, F.lit(symbol))
    # The cast validates format and range, but on its own would also accept exponents, tabs and
    # non-ASCII digits.
    is_plain_number = text.rlike(rf"\A[-+. {symbols}]*+[0-9][0-9. {symbols}]*+\z")
    return F.when(is_plain_number, stripped.try_cast(sql_type))


def parse_currency(text: Column) -> Column:
    """Parse a currency amount, rounding half away from zero, e.g. ``$1,200.005`` as 1200.01."""
    return _parse_number(text, "$,", MONEY)


def parse_count(text: Column) -> Column:
    """Parse an integer with optional thousands separators, e.g. ``2,001`` as 2001."""
    return _parse_number(text, ",", "int")


def parse_percent(text: Column, places: int = 2) -> Column:
    """Parse ``12.5%`` or ``12.5`` as a fraction below 1000, rounded once to ``places`` (at least 2) decimals."""
    percent = _parse_number(text, "%", f"decimal({places + 3},{places - 2})")
    return (percent * F.lit("0.01").cast("decimal(2,2)")).cast(
        f"decimal({places + 3},{places})"
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a date like ``13/01/2023`` or ``5/1/2023``, regardless of the session time zone and parser policy."""
    day_month_year = F.split(F.trim(text), "/")
    return F.when(
        text.rlike(r"\A *[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3} *\z"),
        F.array_join(F.reverse(day_month_year), "-").try_cast("date"),
    )


def parse_identifier(text: Column) -> Column:
    """Parse an unsigned integer string as a bigint."""
    return F.when(text.rlike(r"\A *[0-9]+ *\z"), text.try_cast("bigint"))
