"""Exact decimal division with half-away-from-zero rounding.

Spark rounds decimal quotients to a fixed scale before a later ``round`` can
see them, which can round twice. These helpers divide integers exactly with a
quotient and remainder instead, so ratios such as percent changes and means
round exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator ÷ denominator rounded half away from zero to an integer.

    Both sides must hold whole numbers. Null when either is null or the
    denominator is zero.
    """
    a = F.abs(numerator.cast(_INT))
    b = F.abs(denominator.cast(_INT))
    remainder = a % b
    quotient = ((a - remainder) / b).cast(_INT)
    magnitude = quotient + F.when(remainder * 2 >= b, F.lit(1)).otherwise(F.lit(0))
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(denominator != 0, signed.cast(_INT))


def percent_change(change: Column, previous: Column) -> Column:
    """change ÷ previous × 100, exact, rounded half away from zero to two places.

    Null when either input is null or ``previous`` is zero.
    """
    hundredths = rounded_ratio(change.cast(_INT) * F.lit(10000), previous)
    return hundredths.cast("double") / F.lit(100.0)


def rounded_mean_cents(total: Column, count: Column) -> Column:
    """Mean of a two-decimal total over ``count`` rows, rounded to cents exactly (decimal(38,2))."""
    cents = (total * F.lit(100)).cast(_INT)
    return (rounded_ratio(cents, count) / F.lit(100)).cast("decimal(38,2)")
