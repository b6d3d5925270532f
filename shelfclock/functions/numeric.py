"""Exact percentages and other arithmetic helpers.

Percentages use decimal types: with doubles, 23 out of 160 rounds to 14.37 instead of 14.38.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

# Shares range from 0 to 100; other percentages are unbounded.
SHARE_TYPE = "decimal(5,2)"
PERCENT_TYPE = "decimal(24,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def unrounded_percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` for integers, to 15 decimals, or null if ``whole`` is zero."""
    quotient = try_divide(part.cast("decimal(19,0)") * 100, whole.cast("decimal(19,0)"))
    return quotient.cast("decimal(36,15)")


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` to two decimals, rounding half away from zero."""
    return F.round(unrounded_percent(part, whole), 2).cast(PERCENT_TYPE)


def mean_percent(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` unrounded percentages that sum to ``total``, to two decimals.

    Rounding error accumulates in the 15th decimal. Rounding to 14 decimals first ensures that an
    exact tie rounds half up even when the inputs are repeating decimals, such as thirds.
    """
    return F.round(F.round(try_divide(total, count), 14), 2).cast(PERCENT_TYPE)


def average_two_percents(first: Column, second: Column) -> Column:
    """Return the unweighted mean of two decimal percentages, to two decimals."""
    return F.round((first + second) / 2, 2).cast(PERCENT_TYPE)


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clamped = least(greatest(value, lit(low)), lit(high))
    return when(value.isNotNull(), clamped)


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide exactly by a positive integer, rounding toward negative infinity."""
    return truncating_divide(dividend - pmod(dividend, lit(divisor)), divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
