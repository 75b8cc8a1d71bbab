"""Structured Streaming pipelines: ingestion, rollups and continuous classification.

Every pipeline takes a streaming DataFrame, keeps its progress and state in a
checkpoint folder, and writes exactly once, so it can be stopped and restarted
at any point without losing or repeating rows:

* Ingestion appends to a Parquet table partitioned by a date. Each micro-batch
  leaves out the keys that its dates' partitions already hold, so a row is kept
  however late it arrives, and a replayed batch adds nothing.
* Continuous aggregates run in update mode. Each micro-batch's changed rows
  are written to a change log under their batch id (a replayed batch rewrites
  its own folder), and the result is the newest row per key.
* Hourly sensor windows use an event-time watermark and append mode, so each
  closed window is emitted once and never revised.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyframe.functions.money import line_revenue
from tallyframe.functions.parsing import parse_transactions
from tallyframe.functions.rules import transaction_category
from tallyframe.functions.timeparts import utc_date
from tallyframe.plans.telecom.calls import data_volume, voice_seconds
from tallyframe.plans.sensors.readings import counted_value
from tallyframe.sources.change_log import read_log


# ------------------------------------------------------------------ sources


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Files under ``path`` (searched recursively) as a stream, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --------------------------------------------------------------- ingestion


def append_new_keys(batch: DataFrame, key: Sequence[str], date_col: str, table_path: str) -> None:
    """Append the rows whose ``key`` the table lacks, reading only the date partitions the batch falls in."""
    rows = batch.dropDuplicates(list(key))
    stored = read_log(batch.sparkSession, table_path)
    if stored is not None:
        # At most one value for each calendar day.
        dates = [r[0] for r in batch.select(date_col).distinct().collect()]
        there = F.col(date_col).isin([d for d in dates if d is not None])
        if None in dates:
            there = there | F.col(date_col).isNull()
        known = stored.where(there).select(*[F.col(k).alias(f"_known_{k}") for k in key])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in key])
        rows = rows.join(known, same, "left_anti")
    rows.write.mode("append").partitionBy(date_col).parquet(table_path)


def deduplicated_ingest(
    stream: DataFrame,
    key: Sequence[str],
    date_col: str,
    date_source: str,
    table_path: str,
    checkpoint_path: str,
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Append distinct rows (by ``key``) to ``table_path``, partitioned by ``date_col``.

    Repeats of a key must share its date. ``trigger`` is passed to Spark, such as
    ``{"processingTime": "1 minute"}`` to keep running; by default the query stops
    once it has caught up.
    """
    return (
        stream.withColumn(date_col, utc_date(date_source))
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _: append_new_keys(batch, key, date_col, table_path))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingest_call_records(
    stream: DataFrame, table_path: str, checkpoint_path: str, trigger: dict[str, object] | None = None
) -> StreamingQuery:
    """Call records, once per record_id, into a table partitioned by call_date."""
    return deduplicated_ingest(stream, ["record_id"], "call_date", "started_at", table_path, checkpoint_path, trigger)


def ingest_sensor_readings(
    stream: DataFrame, table_path: str, checkpoint_path: str, trigger: dict[str, object] | None = None
) -> StreamingQuery:
    """Sensor readings, once per (sensor_id, ts), into a table partitioned by reading_date."""
    return deduplicated_ingest(stream, ["sensor_id", "ts"], "reading_date", "ts", table_path, checkpoint_path, trigger)


# ----------------------------------------------------- continuous aggregates


def _log_changes(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_path, f"batch={batch_id}"))

    return write


def updating_aggregate(aggregated: DataFrame, log_path: str, checkpoint_path: str) -> StreamingQuery:
    """Run an aggregation in update mode, logging each micro-batch's changed rows."""
    return (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_log_changes(log_path))
        .trigger(availableNow=True)
        .start()
    )


def latest_aggregates(spark: SparkSession, log_path: str, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest logged row of every key: the aggregate's current result."""
    log = spark.read.parquet(log_path)
    # One max_by for each value, not a maximum of structs: Spark then hashes the rows and need not sort them.
    return log.groupBy(*key).agg(*[F.max_by(v, "batch").alias(v) for v in values])


def stream_daily_revenue(lines: DataFrame, log_path: str, checkpoint_path: str) -> StreamingQuery:
    """Daily revenue and line count per order_date, late lines included (state per date)."""
    daily = lines.groupBy("order_date").agg(
        F.sum(line_revenue()).alias("daily_revenue"), F.count(F.lit(1)).alias("lines")
    )
    return updating_aggregate(daily, log_path, checkpoint_path)


DAILY_REVENUE_KEY, DAILY_REVENUE_VALUES = ("order_date",), ("daily_revenue", "lines")


def stream_subscriber_daily_usage(
    calls: DataFrame, log_path: str, checkpoint_path: str, lateness: str = "73 hours"
) -> StreamingQuery:
    """Per caller and UTC day: records, voice seconds and data volume, re-sends ignored.

    Records up to ``lateness`` behind the newest call start still count; the
    per-day state is dropped once the watermark has passed the day.
    """
    distinct = calls.withWatermark("started_at", lateness).dropDuplicatesWithinWatermark(["record_id"])
    usage = distinct.groupBy("caller", F.window("started_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        voice_seconds().alias("voice_seconds"),
        data_volume().alias("data_kb"),
    )
    usage = usage.select(
        "caller", utc_date(F.col("w.start")).alias("day"), "records", "voice_seconds", "data_kb"
    )
    return updating_aggregate(usage, log_path, checkpoint_path)


USAGE_KEY, USAGE_VALUES = ("caller", "day"), ("records", "voice_seconds", "data_kb")


def merge_each_batch(stream: DataFrame, merge, target_path: str, checkpoint_path: str) -> StreamingQuery:
    """Apply an idempotent merge (``merge(spark, batch, target_path)``) to every micro-batch.

    The merges of ``sources.change_log`` skip row versions already stored, so a
    micro-batch replayed after a failure changes nothing; the checkpoint
    records which files have been merged.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge(batch.sparkSession, batch, target_path)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


# -------------------------------------------------------------- sensor rollup


def stream_sensor_rollup(
    readings: DataFrame, output_path: str, checkpoint_path: str, delay: str = "10 minutes"
) -> StreamingQuery:
    """Hourly statistics per sensor, each closed hour emitted once (append mode)."""
    distinct = readings.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["sensor_id", "ts"])
    value = counted_value(F.col("value"))
    hourly = distinct.groupBy("sensor_id", F.window("ts", "1 hour").alias("w")).agg(
        F.count(value).alias("readings"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("avg_value"),
    )
    rows = hourly.select(
        "sensor_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "min_value",
        "max_value",
        "avg_value",
    )
    return (
        rows.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ------------------------------------------------------------ abandoned carts


def stream_idle_carts(
    lines: DataFrame, output_path: str, checkpoint_path: str, idle_minutes: int = 30, trigger: dict[str, object] | None = None
) -> StreamingQuery:
    """Report each visit to a cart once it has been left alone for ``idle_minutes``.

    A visit is a cart's lines that each follow the previous one sooner than that. It
    is kept as stream state until the newest line read is ``idle_minutes`` past its last
    one (to the millisecond, as Spark keeps event time), then appended to the output and
    dropped. Lines must arrive in the order of ``added_at``. ``trigger`` is passed to
    Spark, such as ``{"processingTime": "1 minute"}`` to keep running; by default the
    query stops once it has caught up.
    """
    # Spark joins lines exactly one gap apart, which here are two visits: hence a microsecond less.
    gap = f"{idle_minutes * 60 - 1} seconds 999999 microseconds"
    visits = lines.withWatermark("added_at", "0 seconds").groupBy("cart_id", F.session_window("added_at", gap)).agg(
        F.min("added_at").alias("first_added_at"),
        F.max("added_at").alias("last_added_at"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
    )
    return (
        visits.drop("session_window")
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# ------------------------------------------------- continuous classification


def stream_classify_transactions(
    feed: DataFrame, output_path: str, quarantine_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Label transactions as their files arrive; invalid rows go to the quarantine folder.

    Each micro-batch writes into a folder named by its batch id, replaced if the
    batch is replayed after a failure, so every row is written exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_transactions(batch)
        valid = F.col("failed_column").isNull()
        parsed.where(valid).select(
            "transaction_id",
            "revenue",
            transaction_category(F.col("revenue")).alias("category"),
            "source_file",
        ).write.mode("overwrite").parquet(os.path.join(output_path, f"batch={batch_id}"))
        parsed.where(~valid).select(
            "transaction_id", "source_file", "failed_column", "raw_price", "raw_quantity"
        ).write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch={batch_id}"))

    return (
        feed.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def classified_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """Everything the classification stream has written so far."""
    return spark.read.parquet(output_path).select("transaction_id", "revenue", "category", "source_file")
