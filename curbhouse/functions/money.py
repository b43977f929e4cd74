"""Currency helpers. Sums use integer cents, so they are exact and independent of row order."""

from __future__ import annotations

from pyspark.sql import Column

from curbhouse.functions.numbers import integer_divide

# The loyalty program gives ten points per currency unit.
CENTS_PER_POINT = 10


def to_cents(price: Column) -> Column:
    """Convert a decimal price to cents as a 64-bit integer."""
    return (price * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert cents to currency units as the nearest double, for final report output."""
    return cents / 100


def loyalty_points(cents: Column) -> Column:
    """Calculate the loyalty points for an order total, truncated toward zero."""
    return integer_divide(cents, CENTS_PER_POINT)
