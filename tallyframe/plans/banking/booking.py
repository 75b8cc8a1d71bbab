"""The booked ledger: each entry booked once, however often it is delivered.

Deliveries append their unseen row versions to a change log. The booked ledger
is one row per ``entry_id`` whose versions all agree; an entry id seen with
different contents is quarantined with every version, never booked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import conflicting_keys, row_fingerprint, single_version_rows
from tallyframe.plans.banking.ledger import LEDGER_COLUMNS
from tallyframe.sources.change_log import (
    BUCKET,
    append_new_versions,
    kept_on_disk,
    log_rows,
    refresh_partitions,
    touched_buckets,
)


# Entry ids per change-log partition (ids grow as entries are booked).
ENTRIES_PER_PARTITION = 1_000_000


def book_entries(spark: SparkSession, delivery: DataFrame, log_path: str, touched: list | None = None) -> int:
    """Record one delivery; returns the number of new row versions stored."""
    return append_new_versions(
        spark, delivery.select(*LEDGER_COLUMNS), log_path, ["entry_id"], bucket=_entry_bucket(), touched=touched
    )


def _entry_bucket():
    return F.floor(F.col("entry_id") / F.lit(ENTRIES_PER_PARTITION))


def _entry_state(log: DataFrame) -> DataFrame:
    """One row per entry id with a flag telling whether its versions disagree."""
    fp = row_fingerprint(log, LEDGER_COLUMNS)
    grouped = log.groupBy("entry_id").agg(
        F.min(fp).alias("_lo"),
        F.max(fp).alias("_hi"),
        F.any_value(F.struct(*LEDGER_COLUMNS, BUCKET)).alias("_row"),
    )
    return grouped.select("_row.*", (F.col("_lo") != F.col("_hi")).alias("_conflict"))


def book_entries_into_table(spark: SparkSession, delivery: DataFrame, folder: str) -> int:
    """Record a delivery in the change log, then refresh the booked-ledger table.

    Only the entry-id ranges the delivery touches are recomputed (from the
    matching log partitions) and replaced; conflicting entry ids stay in the
    table flagged, so later reads leave them out without rescanning the log.
    """
    log, table = os.path.join(folder, "entry_versions"), os.path.join(folder, "booked")
    with kept_on_disk(delivery.select(*LEDGER_COLUMNS)) as entries:
        buckets = touched_buckets(entries, _entry_bucket())
        stored = book_entries(spark, entries, log, buckets)
    refresh_partitions(spark, log, table, buckets, _entry_state)
    return stored


def booked_ledger_table(spark: SparkSession, folder: str) -> DataFrame:
    """The booked ledger read from its table: one row per entry, conflicts left out."""
    table = spark.read.parquet(os.path.join(folder, "booked"))
    return table.where(~F.col("_conflict")).select(*LEDGER_COLUMNS)


def booked_ledger(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per booked entry, all columns unchanged."""
    return single_version_rows(log_rows(spark, log_path, LEDGER_COLUMNS), ["entry_id"])


def quarantined_entries(spark: SparkSession, log_path: str) -> DataFrame:
    """Every version of entry ids delivered with differing contents."""
    versions = log_rows(spark, log_path, LEDGER_COLUMNS)
    return versions.join(conflicting_keys(versions, ["entry_id"]), "entry_id")
