"""Merging catalog change batches into the current catalog.

Each batch of product versions is appended to a change log of distinct
versions; the current catalog is the latest version of every product, absent
when that version is a deletion. Inserts, updates and deletions all follow
from "latest version wins", so re-applying a batch or applying batches in any
split gives the same catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import latest_per_key
from tallyframe.plans.catalog.products import CATALOG_COLUMNS, current_catalog
from tallyframe.sources.change_log import (
    BUCKET,
    append_new_versions,
    log_rows,
    refresh_partitions,
    touched_buckets,
)

VERSION_COLUMNS = (
    "product_id", "product_name", "category", "list_price", "attrs", "updated_at", "deleted",
)


# Product ids per change-log partition.
PRODUCTS_PER_PARTITION = 100_000


def _product_bucket():
    return F.floor(F.col("product_id") / F.lit(PRODUCTS_PER_PARTITION))


def merge_catalog_changes(spark: SparkSession, batch: DataFrame, log_path: str) -> int:
    """Merge one batch of catalog changes; returns the new versions stored."""
    return append_new_versions(
        spark, batch.select(*VERSION_COLUMNS), log_path, ["product_id"], bucket=_product_bucket()
    )


def merge_catalog_changes_into_table(spark: SparkSession, batch: DataFrame, folder: str) -> int:
    """Merge a batch into the change log, then refresh the catalog table's touched partitions.

    The table keeps each product's latest version, deletions included, so a
    deleted product stays deleted when older versions arrive later.
    """
    log, table = os.path.join(folder, "product_versions"), os.path.join(folder, "catalog")
    stored = merge_catalog_changes(spark, batch, log)
    refresh_partitions(
        spark,
        log,
        table,
        touched_buckets(batch, _product_bucket()),
        lambda rows: latest_per_key(rows.select(*VERSION_COLUMNS, BUCKET), ["product_id"], "updated_at"),
    )
    return stored


def catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalog read from the merged table (deleted products left out)."""
    table = spark.read.parquet(os.path.join(folder, "catalog"))
    return table.where(~F.col("deleted")).select(*CATALOG_COLUMNS)


def catalog_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The current catalog after every merged batch."""
    return current_catalog(log_rows(spark, log_path, VERSION_COLUMNS))
