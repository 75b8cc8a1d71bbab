"""Money arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """quantity × price in 64-bit integers; null when either side is null.

    Both sides are widened before multiplying, so 32-bit products that would
    overflow are exact.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("bigint") * p.cast("bigint")


def nan_to_null(value: Column) -> Column:
    """Turn a floating NaN into null so that it sorts and compares like a missing value."""
    return F.when(~F.isnan(value), value)
