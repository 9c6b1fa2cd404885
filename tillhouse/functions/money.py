"""Money arithmetic that rounds only the final result, half away from zero."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY

# Type for sums of per-unit amounts. Precision is one below the maximum, so two sums can be subtracted
# without Spark reducing the scale.
PER_UNIT_SUM_TYPE = "decimal(37,18)"
MONEY_SUM_TYPE = "decimal(28,2)"

# Whole cents, then 16 more decimal places in groups small enough to sum 9e12 rows without bigint overflow.
_DIGIT_GROUPS = (0, 6, 5, 5)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def sum_per_unit(amount: Column, units: Column) -> Column:
    """Sum ``amount / units`` (money by int) to 18 decimal places, skipping rows with zero units.

    Uses long division on bigints, a few digits at a time, and sums each digit group separately. This is
    several times faster than dividing and adding high-precision decimals row by row.
    """
    remainder = (amount * 100).cast("bigint")
    scale = 2
    partial_sums = []
    for digits in _DIGIT_GROUPS:
        remainder = remainder * 10**digits
        scale = scale + digits
        partial_sums.append(
            F.sum(_integer_divide(remainder, units)) * F.lit(Decimal(1).scaleb(-scale))
        )
        remainder = F.try_mod(remainder, units)
    return reduce(lambda acc, x: acc.cast(PER_UNIT_SUM_TYPE) + x, partial_sums).cast(
        PER_UNIT_SUM_TYPE
    )


def count_per_unit(amount: Column, units: Column) -> Column:
    """Count the rows included in ``sum_per_unit``."""
    return F.count(F.when(units != 0, amount))


def mean_to_cents(per_unit_sum: Column, count: Column) -> Column:
    """Return the mean of ``count`` per-unit amounts, rounded to cents.

    Each amount was truncated to 18 decimal places, which can push a mean on an exact half-cent boundary just
    below it. Rounding to 16 places first removes this truncation error.
    """
    return F.round(F.try_divide(per_unit_sum.cast(PER_UNIT_SUM_TYPE), count), 16).cast(
        MONEY
    )


def divide_to_cents(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to two decimal places, or null if the divisor is zero.

    Decimal division first rounds to an intermediate scale. Integer division in half cents avoids double rounding.
    """
    half_cents = _integer_divide(dividend * 200, divisor)
    return (half_cents * F.lit(Decimal("0.005"))).cast(MONEY)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part.cast("double"), total.cast("double")) * 100


def profit_at_price(sales: Column, units: Column, price: Column) -> Column:
    """Return ``sales`` minus the value of ``units`` at the given price."""
    return (sales - units * price).cast(MONEY)
