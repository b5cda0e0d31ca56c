"""Numeric parsing, sums and ratios. None of these raises on invalid input or division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_or_null(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer. Anything else returns null."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def finite_or_null(text: Column) -> Column:
    """Parse text as a double, returning null if it is invalid or too large."""
    return F.nullif(text.try_cast("double"), F.lit(float("inf")))


def total(value: Column | str) -> Column:
    """Sum over a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def at_least_one(value: Column | str) -> Column:
    """Clamp a value to a minimum of 1 for use as a safe divisor. Null becomes 1."""
    return F.greatest(value, F.lit(1))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return `percent` to two decimal places. Decimal arithmetic rounds ties away from zero."""
    unrounded = F.try_divide(
        numerator.cast("decimal(19, 0)") * 100, denominator.cast("decimal(19, 0)")
    )
    return F.round(unrounded, 2).cast("double")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero. Return null if the divisor is 0."""
    return F.when(
        divisor != 0, F.call_function("div", dividend.cast("bigint"), divisor)
    )
