"""Approximate figures from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(column: str, lg_entries: int = 14) -> Column:
    """Estimated number of distinct non-null values, the empty string included.

    A theta sketch over 64-bit hashes is merged map-side. It counts exactly up to
    ``2 ** lg_entries`` values; beyond that its relative standard error is
    ``2 ** (-lg_entries / 2)``, about 0.8% by default.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, lg_entries))
