"""The clean sales table: one current line each, regions spelled one way, unusable lines set aside."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import latest_per_key_checked
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

KEY = ("order_id", "line_no")


@dataclass
class CleaningRun:
    """The clean table and how many lines went into it and were set aside."""

    table: DataFrame
    clean: int
    set_aside: int


def trimmed(region: str = "region") -> Column:
    return F.btrim(region, F.lit(" \t"))


def region_spellings(sales: DataFrame) -> DataFrame:
    """``(folded, spelling)``: the most frequent trimmed spelling of each region, ties to the smallest."""
    counts = sales.where("region is not null").groupBy(trimmed().alias("spelling")).count()
    common = F.min(F.struct((-F.col("count")).alias("rows"), "spelling")).alias("best")
    return counts.groupBy(F.lower("spelling").alias("folded")).agg(common).select("folded", F.col("best.spelling").alias("spelling"))


def write_clean_sales(spark: SparkSession, sales: DataFrame, path: str) -> CleaningRun:
    """Write ``clean`` and ``set_aside`` tables under ``path``, replacing what they held.

    Of each line's rows only those loaded last count. A line is set aside, with the
    ``reason``, if these differ (``conflicting``) or a column is null (``missing``
    and the column's name).
    """
    latest = latest_per_key_checked(sales, KEY, "loaded_at")
    reason = F.when(F.col("_conflict"), "conflicting")
    for name in sales.columns:
        reason = reason.when(F.col(name).isNull(), f"missing {name}")
    spelled = latest.withColumn("reason", reason).withColumn("folded", F.lower(trimmed())).join(region_spellings(sales), "folded", "left")
    folder = fresh_folder(spark, "cleaning")
    region = F.when(F.col("reason").isNull(), F.col("spelling")).otherwise(F.col("region")).alias("region")
    columns = [region if c == "region" else F.col(c) for c in sales.columns]
    spelled.select(*columns, "reason").write.parquet(folder)
    checked = spark.read.parquet(folder)
    clean, aside = os.path.join(path, "clean"), os.path.join(path, "set_aside")
    checked.where("reason is null").select(*sales.columns).write.mode("overwrite").parquet(clean)
    checked.where("reason is not null").select(*sales.columns, "reason").write.mode("overwrite").parquet(aside)
    table = spark.read.parquet(clean)
    return CleaningRun(table, table.count(), spark.read.parquet(aside).count())


def clean_sales_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all sales lines into a new folder."""
    return write_clean_sales(spark, read_table(spark, tables_dir, "order_lines"), fresh_folder(spark, "clean-sales")).table
