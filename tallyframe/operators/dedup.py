"""Duplicate audits, idempotent loads and latest-version selection.

Row contents are compared through a 96-bit fingerprint (two independent hashes
over every column plus its null flag), so the shuffles carry a key and a
fingerprint instead of whole rows. All aggregates here are decomposable, so
Spark combines them map-side before the shuffle; a hot key costs one partial
row per map task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A struct of two hashes of the listed columns (default: all), null-position aware."""
    cols = list(columns) if columns is not None else df.columns
    parts: list[Column] = []
    for name in cols:
        parts += [F.col(name), F.col(name).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: ``copies`` (rows) and ``versions`` (distinct contents)."""
    fp = row_fingerprint(df)
    per_version = df.groupBy(*keys, fp.alias("fp")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(*keys)
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def duplicate_keys_with_times(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """As :func:`duplicate_keys`, plus the first and last ``time_col`` of each key."""
    fp = row_fingerprint(df)
    per_version = df.groupBy(*keys, fp.alias("fp")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(time_col).alias("first_t"),
        F.max(time_col).alias("last_t"),
    )
    return (
        per_version.groupBy(*keys)
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_t").alias("first_t"),
            F.max("last_t").alias("last_t"),
        )
        .where(F.col("copies") > 1)
    )


def single_version_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose rows are all identical; keys with differing rows are dropped.

    Exact repeats collapse to one row. The result does not depend on row order or
    on how the input was split into loads.
    """
    fp = row_fingerprint(df)
    cols = df.columns
    grouped = df.groupBy(*key).agg(
        F.min(fp).alias("_lo"),
        F.max(fp).alias("_hi"),
        F.any_value(F.struct(*cols)).alias("_row"),
    )
    return grouped.where(F.col("_lo") == F.col("_hi")).select("_row.*")


def conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys whose rows differ in some column (the complement of :func:`single_version_rows`)."""
    fp = row_fingerprint(df)
    return (
        df.groupBy(*key)
        .agg(F.min(fp).alias("_lo"), F.max(fp).alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select(*key)
    )


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key (rows tied there must be identical).

    Implemented as a ``max`` over a struct led by ``order_col``: a decomposable
    aggregate, so each map task keeps only its latest row per key.
    """
    cols = [c for c in df.columns if c != order_col]
    latest = df.groupBy(*key).agg(F.max(F.struct(order_col, *cols)).alias("_row"))
    return latest.select("_row.*").select(*df.columns)


def latest_per_key_checked(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Latest row per key plus ``_conflict``: rows tied at the latest time differ.

    Two maxima over ``(order_col, fingerprint)`` and ``(order_col, ~fingerprint)``
    give the largest and smallest fingerprint among the latest rows.
    """
    fp = row_fingerprint(df)
    cols = [c for c in df.columns if c != order_col]
    flipped = F.struct(F.bitwise_not(fp["h1"]).alias("h1"), F.bitwise_not(fp["h2"]).alias("h2"))
    grouped = df.groupBy(*key).agg(
        F.max(F.struct(F.col(order_col).alias("_t"), fp.alias("_fp"), F.struct(order_col, *cols).alias("_r"))).alias("_hi"),
        F.max(F.struct(F.col(order_col).alias("_t"), flipped.alias("_fp"))).alias("_lo"),
    )
    conflict = (F.col("_hi._fp.h1") != F.bitwise_not(F.col("_lo._fp.h1"))) | (
        F.col("_hi._fp.h2") != F.bitwise_not(F.col("_lo._fp.h2"))
    )
    return grouped.select("_hi._r.*", conflict.alias("_conflict")).select(*df.columns, "_conflict")
