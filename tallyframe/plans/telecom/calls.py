"""Telecom call detail records: time-range usage, cell traffic and top contacts.

Rows sharing a ``record_id`` are identical re-sends and count once. Range
filters are applied before de-duplication so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.sketches import approx_distinct
from tallyframe.functions.timeparts import utc_hour
from tallyframe.operators.ranking import top_k
from tallyframe.sources.tables import read_table


def distinct_records(calls: DataFrame) -> DataFrame:
    """One row per record_id."""
    return calls.dropDuplicates(["record_id"])


def voice_seconds() -> Column:
    """Sum of non-null durations of voice records as recorded (negatives too), 0 if none."""
    voice = F.col("record_type") == "voice"
    return F.coalesce(F.sum(F.when(voice, F.col("duration_s"))), F.lit(0)).cast("bigint")


def data_volume() -> Column:
    """Sum of ``data_kb`` of data records, 0 if none."""
    data = F.col("record_type") == "data"
    return F.coalesce(F.sum(F.when(data, F.col("data_kb"))), F.lit(0)).cast("bigint")


def subscriber_usage_in_range(
    calls: DataFrame,
    start: dt.datetime | str = "2024-03-01T00:00:00Z",
    end: dt.datetime | str = "2024-04-01T00:00:00Z",
) -> DataFrame:
    """Records, voice seconds, sms count and data volume per caller for calls in ``[start, end)``."""
    started = F.col("started_at")
    in_range = calls.where(
        (started >= F.to_timestamp(F.lit(str(start)))) & (started < F.to_timestamp(F.lit(str(end))))
    )
    return distinct_records(in_range).groupBy("caller").agg(
        F.count(F.lit(1)).alias("records"),
        voice_seconds().alias("voice_seconds"),
        F.count_if(F.col("record_type") == "sms").alias("sms"),
        data_volume().alias("data_kb"),
    )


def hourly_call_volume_by_cell(calls: DataFrame) -> DataFrame:
    """Records, voice seconds, data volume and distinct callers per cell and UTC hour."""
    return distinct_records(calls).groupBy("cell_id", utc_hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        voice_seconds().alias("voice_seconds"),
        data_volume().alias("data_kb"),
        F.countDistinct("caller").alias("callers"),
    )


def top_callees_per_subscriber(calls: DataFrame, k: int = 3) -> DataFrame:
    """Each caller's k most contacted numbers by voice and sms records, keeping ties."""
    contacts = distinct_records(
        calls.where(F.col("record_type").isin("voice", "sms") & F.col("callee").isNotNull())
    )
    pairs = contacts.groupBy("caller", "callee").agg(F.count(F.lit(1)).alias("records"))
    ranked = top_k(pairs, "records", k, partition_by=["caller"], name="callee_rank")
    return ranked.select(
        "caller", "callee", "records", F.col("callee_rank").cast("bigint").alias("callee_rank")
    )


def approx_distinct_callees(calls: DataFrame) -> DataFrame:
    """Estimated distinct callees per caller (exact for small counts), with the exact row count."""
    return calls.groupBy("caller").agg(
        approx_distinct("callee").alias("approx_callees"),
        F.count(F.lit(1)).alias("records"),
    )


# -------------------------------------------------------------- job wrappers


def _calls(spark, tables_dir):
    return read_table(spark, tables_dir, "call_records")


def subscriber_usage_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_usage_in_range(_calls(spark, tables_dir))


def hourly_call_volume_by_cell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_call_volume_by_cell(_calls(spark, tables_dir))


def top_callees_per_subscriber_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_callees_per_subscriber(_calls(spark, tables_dir))


def approx_distinct_callees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_callees(_calls(spark, tables_dir))
