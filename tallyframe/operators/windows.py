"""Row-framed moving averages and previous-row values.

Frames count rows, not calendar time: gaps in dates are neither filled nor
skipped. Without ``partition_by`` the window runs in one task, so callers
aggregate first (one row per day) before using it on a whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]


def with_moving_average(
    df: DataFrame,
    value: str,
    order_by: Sequence[str | Column],
    rows: int = 7,
    partition_by: Sequence[str] = (),
    name: str = "moving_avg",
) -> DataFrame:
    """Mean of ``value`` over this row and up to ``rows - 1`` rows before it (nulls skipped)."""
    window = (
        Window.partitionBy(*partition_by).orderBy(*_asc(order_by)).rowsBetween(-(rows - 1), 0)
    )
    return df.withColumn(name, F.avg(F.col(value)).over(window))


def with_previous(
    df: DataFrame,
    value: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "previous",
    offset: int = 1,
) -> DataFrame:
    """The ``value`` of the row ``offset`` rows earlier; null on the first rows."""
    window = Window.partitionBy(*partition_by).orderBy(*_asc(order_by))
    return df.withColumn(name, F.lag(F.col(value), offset).over(window))


def with_running_total(
    df: DataFrame,
    value: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "running_total",
) -> DataFrame:
    """Sum of ``value`` over this row and all earlier rows of its partition."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*_asc(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(name, F.sum(F.col(value)).over(window))
