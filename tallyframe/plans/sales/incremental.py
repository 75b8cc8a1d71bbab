"""Keeping sales tables current as batches of sales lines arrive.

Current lines: one row per ``(order_id, line_no)`` — the version with the
greatest ``loaded_at``; when different versions tie at that time the key is
quarantined rather than guessed. Versions are kept in an append-only change
log, so re-running a batch or splitting batches differently changes nothing,
and each batch is merged into a current-lines table by recomputing only the
order-id ranges it touches.

Daily revenue: each batch (whole UTC load dates) writes its contribution per
``(load_date, order_date)`` into partitions of its own load dates; re-running
a batch overwrites exactly those partitions, and the daily table is the sum of
contributions, so only the dates present in a batch ever change.
"""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.money import line_revenue
from tallyframe.operators.dedup import latest_per_key_checked
from tallyframe.sources.change_log import (
    BUCKET,
    append_new_versions,
    kept_on_disk,
    log_rows,
    refresh_partitions,
    touched_buckets,
)
from tallyframe.sources.tables import read_table

LINE_KEY = ("order_id", "line_no")
LINE_COLUMNS = (
    "order_id", "line_no", "order_date", "customer_id", "region", "product", "quantity", "price", "loaded_at",
)


# Orders per change-log partition: order ids grow over time, so a batch of
# mostly new lines touches only the newest partitions.
ORDERS_PER_PARTITION = 100_000


def _line_bucket():
    return F.floor(F.col("order_id") / F.lit(ORDERS_PER_PARTITION))


def merge_sales_batch(spark: SparkSession, batch: DataFrame, log_path: str, touched: list | None = None) -> int:
    """Merge one batch of sales lines into the change log; returns the new versions stored."""
    return append_new_versions(
        spark, batch.select(*LINE_COLUMNS), log_path, LINE_KEY, bucket=_line_bucket(), touched=touched
    )


def _latest_state(log: DataFrame) -> DataFrame:
    return latest_per_key_checked(log.select(*LINE_COLUMNS, BUCKET), list(LINE_KEY), "loaded_at")


def merge_sales_batch_into_table(spark: SparkSession, batch: DataFrame, folder: str) -> int:
    """Merge a batch into the change log and then into the current-lines table.

    Only the table partitions (ranges of order ids) the batch touches are
    recomputed, from the matching log partitions, and replaced. Keys whose
    latest versions conflict stay in the table flagged, so a partition never
    empties and later batches can still resolve them.
    """
    folders = sales_folders(folder)
    with kept_on_disk(batch.select(*LINE_COLUMNS)) as lines:
        buckets = touched_buckets(lines, _line_bucket())
        stored = merge_sales_batch(spark, lines, folders["log"], buckets)
    refresh_partitions(spark, folders["log"], folders["current"], buckets, _latest_state)
    return stored


def current_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current line of every key, read from the merged table (conflicts left out)."""
    table = spark.read.parquet(sales_folders(folder)["current"])
    return table.where(~F.col("_conflict")).select(*LINE_COLUMNS)


def _latest(spark: SparkSession, log_path: str) -> DataFrame:
    return latest_per_key_checked(log_rows(spark, log_path, LINE_COLUMNS), list(LINE_KEY), "loaded_at")


def current_sales_lines(spark: SparkSession, log_path: str) -> DataFrame:
    """The current line of every key whose latest versions agree."""
    return _latest(spark, log_path).where(~F.col("_conflict")).drop("_conflict")


def quarantined_sales_keys(spark: SparkSession, log_path: str) -> DataFrame:
    """Keys whose latest versions conflict, with all their versions at that time."""
    latest = _latest(spark, log_path).where(F.col("_conflict")).select(*LINE_KEY, "loaded_at")
    return log_rows(spark, log_path, LINE_COLUMNS).join(latest, [*LINE_KEY, "loaded_at"])


def conflicting_latest_lines(lines: DataFrame) -> DataFrame:
    """Distinct versions, with copies, of keys whose rows at the latest ``loaded_at`` differ.

    These are the keys an upsert leaves out of the current lines; the same
    rows whatever the batching, since only the latest load time matters.
    """
    rows = lines.select(*LINE_COLUMNS)
    latest = latest_per_key_checked(rows, list(LINE_KEY), "loaded_at")
    keys = latest.where(F.col("_conflict")).select(*LINE_KEY, "loaded_at")
    versions = rows.join(keys, [*LINE_KEY, "loaded_at"]).groupBy(*LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return versions.select(*LINE_COLUMNS, "copies")


def conflicting_latest_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_latest_lines(read_table(spark, tables_dir, "order_lines"))


def apply_daily_revenue_batch(spark: SparkSession, batch: DataFrame, folder: str, batch_id: str) -> None:
    """Count a batch into the daily revenue table, and refresh only the dates it holds.

    ``batch_id`` names the delivery. Batches with different names add up, whatever
    load dates they share; applying a batch again under its name changes nothing.
    """
    folders = sales_folders(folder)
    contributions = batch.groupBy("order_date").agg(
        F.sum(line_revenue()).alias("daily_revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    own = os.path.join(folders["contributions"], f"batch={quote(batch_id, safe='')}")
    contributions.write.mode("overwrite").parquet(own)
    dates = spark.read.parquet(own).select(F.col("order_date").alias("_date"))
    stored = spark.read.schema(contributions.schema).parquet(folders["contributions"])
    touched = stored.join(dates, stored.order_date.eqNullSafe(dates["_date"]), "left_semi")
    daily = touched.groupBy("order_date").agg(
        F.sum("daily_revenue").alias("daily_revenue"),
        F.sum("lines").alias("lines"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    # One file a date: each date is replaced on its own.
    daily.repartition("order_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "order_date"
    ).parquet(folders["daily"])


def daily_revenue_table(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, line count and last load time per order_date, as last refreshed."""
    table = spark.read.parquet(sales_folders(folder)["daily"])
    return table.select(F.col("order_date").cast("date").alias("order_date"), "daily_revenue", "lines", "last_loaded_at")


def sales_folders(folder: str) -> dict[str, str]:
    return {
        "log": os.path.join(folder, "line_versions"),
        "current": os.path.join(folder, "current_lines"),
        "contributions": os.path.join(folder, "daily_contributions"),
        "daily": os.path.join(folder, "daily_revenue"),
    }
