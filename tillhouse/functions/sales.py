"""Derived sales columns shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive thresholds on units sold: Growth minimum, Growth maximum and Maturity maximum.
LIFECYCLE_BOUNDS = (500, 2000, 5000)


def lifecycle_stage(
    units: Column, bounds: tuple[int, int, int] = LIFECYCLE_BOUNDS
) -> Column:
    """Classify a product by units sold only. Both best sellers and null totals map to ``Decline``."""
    growth_min, growth_max, maturity_max = bounds
    return (
        F.when(units < growth_min, "Introduction")
        .when(units <= growth_max, "Growth")
        .when(units <= maturity_max, "Maturity")
        .otherwise("Decline")
    )


def invoice_day() -> Column:
    """Return the invoice's calendar date, without time zone conversion."""
    return F.col("invoice_date").cast("date")


def invoice_month() -> Column:
    """Return the first day of the invoice's month."""
    return F.trunc(invoice_day(), "month")


def month_number(date: Column) -> Column:
    """Return a month index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)


def is_paid_sale() -> Column:
    """Return true where units and amount are both positive, excluding returns, free items and nulls."""
    return (F.col("units_sold") > 0) & (F.col("total_sales") > 0)


def unit_price() -> Column:
    """Return the price charged per unit. Uses integer operands so that equal prices produce identical doubles."""
    return (F.col("total_sales") * 100).cast("bigint") / (
        F.col("units_sold").cast("bigint") * 100
    )
