"""The catalog as it was at any time: each version with the period in which it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(versions: DataFrame, key: str, tiebreak: str) -> DataFrame:
    """Versions of each ``key`` with ``valid_from`` and ``valid_to`` (exclusive, null for the latest).

    Of versions with one ``updated_at``, the one with the smallest ``tiebreak``
    holds. A key has few versions, so its window is small.
    """
    others = [c for c in versions.columns if c not in (key, "updated_at", tiebreak)]
    first = F.min(F.struct(tiebreak, *others)).alias("version")
    chosen = versions.groupBy(key, F.col("updated_at").alias("valid_from")).agg(first)
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return chosen.select(key, "valid_from", until.alias("valid_to"), "version.*")


def valid_at(time: Column) -> Column:
    """Whether a version's period holds ``time``."""
    return (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
