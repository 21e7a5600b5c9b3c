"""Exact arithmetic on monetary amounts with four decimal places.

Doubles round ties incorrectly, and decimal division introduces double rounding. Quotients are
therefore computed by integer division and truncated to one digit beyond the target scale. That
guard digit makes the result round the same way as the exact value.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, raise_error, when

from tillhouse.datasets import MONEY, MONEY_TOTAL

MONEY_SCALE_FACTOR = 10_000


def to_units(amount: Column) -> Column:
    """Convert a scale-4 decimal to an integer number of ten-thousandths."""
    return (amount * MONEY_SCALE_FACTOR).cast("bigint")


def from_units(units: Column) -> Column:
    return (units * lit(Decimal(1) / MONEY_SCALE_FACTOR)).cast(MONEY)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unsafe for decimals: the quotient can overflow."""
    return call_function("div", dividend, lit(divisor))


def discount(
    amount: Column, price: Column, quantity: Column, *, strict: bool = False
) -> Column:
    """Compute ``1 - amount / (price * quantity)``, rounded once to scale 4, ties away from zero.

    The result is a fraction, negative for a line item sold above its list price. It is null if an
    input is null, the quantity is not positive, or the result overflows the column type. A price
    of 0 also returns null, or fails the query when ``strict`` is set.
    """
    gross = price * quantity
    gross_units = to_units(price) * quantity
    # Fast path: typical line items fit 64-bit integers, several times faster than decimals.
    fits_int64 = (F.abs(amount) < 10**9) & (F.abs(price) < 10**5) & (quantity < 10**4)
    scaled_rate = integer_divide((gross_units - to_units(amount)) * 10**5, gross_units)
    rate = when(fits_int64, scaled_rate * lit(Decimal("0.00001"))).otherwise(
        _divide_truncated(gross - amount, gross, places=5)
    )
    result = when((quantity > 0) & (price != 0), rate.try_cast(MONEY))
    if strict:
        zero_price_error = raise_error("a sold product has a list price of 0")
        result = result.when((quantity > 0) & (price == 0), zero_price_error)
    return result


def mean_from_totals(total: Column, count: Column) -> Column:
    """Compute the scale-8 ``avg`` of scale-4 values from their sum and count; null if empty."""
    return when(
        count > 0, _divide_truncated(total, count, places=9).cast("decimal(22,8)")
    )


def prorate(total: Column, weight: Column, total_weight: Column) -> Column:
    """Compute ``total * weight / total_weight``, rounded once to scale 4, ties away from zero."""
    return _divide_truncated(total * weight, total_weight, places=5).cast(MONEY_TOTAL)


def _divide_truncated(dividend: Column, divisor: Column, places: int) -> Column:
    scaled = dividend * 10**places
    quotient = ((scaled - scaled % divisor) / divisor).cast("decimal(28,0)")
    return quotient * lit(Decimal(1).scaleb(-places))


def coalesce_money_total(total: Column | str) -> Column:
    """Cast a total to ``MONEY_TOTAL``, replacing the null of an empty sum with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)
