"""Totals and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    nullifzero,
    rint,
    try_divide,
)


def total(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient truncated toward zero, exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as a percentage, rounded half to even to one decimal in double precision.

    This matches pandas and NumPy rounding, so reports agree with analysts' notebooks.
    """
    return rint(try_divide(numerator, denominator) * 100 * 10) / 10


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of two counts as a string like ``6.2%``, with exact half-to-even rounding."""
    denominator = nullifzero(denominator)
    tenths = integer_divide(numerator * 1000, denominator)
    twice_remainder = numerator * 1000 % denominator * 2
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (tenths % 2 == 1)
    )
    rounded_tenths = (tenths + round_up.cast("long")).cast("decimal(18,0)")
    return concat((rounded_tenths / 10).cast("decimal(18,1)").cast("string"), lit("%"))
