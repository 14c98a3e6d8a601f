"""Exact decimal arithmetic. Every result is rounded once, half away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)
GRAND_TOTAL = DecimalType(38, 2)


def net_amount(
    quantity: Column,
    unit_price: Column,
    discount_pct: Column,
    result_type: DecimalType = MONEY,
) -> Column:
    """Return the line amount after discount, or null if any operand is null."""
    discount_factor = (Decimal(100) - discount_pct) * Decimal("0.01")
    return (quantity * unit_price * discount_factor).cast(result_type)


def total_cost(
    quantity: Column, unit_cost: Column, result_type: DecimalType = MONEY
) -> Column:
    """Return the cost of a purchase, or null if either operand is null."""
    return (quantity * unit_cost).cast(result_type)


def total(amount: Column | str, result_type: DecimalType = MONEY) -> Column:
    """Aggregate: return the sum of `amount`, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(result_type)


def ratio(
    numerator: Column, denominator: Column, result_type: DecimalType = MONEY
) -> Column:
    """Divide two counts or amounts, returning null unless the denominator is positive.

    Decimal division and `avg` round to an intermediate scale, so casting their result would round
    twice. Integer division in the result type's smallest unit avoids that.
    """
    divisor = when(denominator > 0, denominator)
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    scaled_numerator = numerator.cast(GRAND_TOTAL) * (2 * 10**result_type.scale)
    minor_units = call_function("div", scaled_numerator + rounding_offset, divisor * 2)
    return (minor_units * Decimal(1).scaleb(-result_type.scale)).cast(result_type)


def percentage(
    part: Column, whole: Column, result_type: DecimalType = PERCENT
) -> Column:
    """Return `part` as a percentage of `whole`, or null unless `whole` is positive."""
    return ratio(part * 100, whole, result_type)


def mean(value: Column | str, result_type: DecimalType = MONEY) -> Column:
    """Aggregate: return the exact mean of the non-null values, or null if there are none."""
    return ratio(F.sum(value), count(value), result_type)
