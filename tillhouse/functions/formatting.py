"""Formatters that convert typed values to the feed's string formats; the inverse of ``parsing``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def format_currency(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``$1,200.00`` or ``-$0.50``."""
    return F.concat(
        F.when(amount < 0, "-$").otherwise("$"), F.format_number(F.abs(amount), 2)
    )


def format_count(count: Column) -> Column:
    """Format an integer with thousands separators, e.g. ``2,001`` or ``-3``."""
    return F.format_number(count, 0)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a whole percentage, e.g. 0.35 as ``35%``."""
    return F.concat(F.round(fraction * 100).cast("bigint").cast("string"), F.lit("%"))


def format_day_first_date(date: Column) -> Column:
    """Format a date as ``dd/MM/yyyy``. Uses date parts to stay independent of the session time zone."""
    slash = F.lit("/")
    return F.concat(
        _zero_pad(F.day(date), 2),
        slash,
        _zero_pad(F.month(date), 2),
        slash,
        _zero_pad(F.year(date), 4),
    )


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.concat(_zero_pad(F.year(date), 4), F.lit("-"), _zero_pad(F.month(date), 2))
