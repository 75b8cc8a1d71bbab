"""Human-readable amounts and audit lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(value: Column, decimals: int = 2) -> Column:
    """Comma thousands separators and exactly ``decimals`` places, e.g. ``63,500.00``.

    The value is rounded half away from zero first (``format_number`` alone
    rounds half to even).
    """
    return F.format_number(F.round(value, decimals), decimals)


def format_revenue(value: Column) -> Column:
    """Thousands separators; no decimals when whole, else two; ``null`` when missing."""
    whole = (value % 1) == 0
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(whole, F.format_number(value, 0))
        .otherwise(format_amount(value, 2))
    )


def audit_line(transaction_id: Column, revenue: Column, category: Column) -> Column:
    """``Transaction T1: Revenue=3,000 → Category=Medium`` (arrow U+2192)."""
    return F.concat(
        F.lit("Transaction "),
        F.coalesce(transaction_id, F.lit("null")),
        F.lit(": Revenue="),
        format_revenue(revenue),
        F.lit(" → Category="),
        F.coalesce(category, F.lit("null")),
    )
