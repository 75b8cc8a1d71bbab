"""Capacity planning: how many sessions a cell carries at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ranking import running_sums_within_groups
from tallyframe.sources.tables import read_table

SECOND, DAY = 1_000_000, 86_400_000_000


def session_days(calls: DataFrame) -> DataFrame:
    """``(cell_id, day, start, stop)`` in microseconds: voice and data sessions, cut at midnight UTC.

    ``day`` counts from 1970. Re-sent records count once; those without a positive
    duration are no sessions.
    """
    active = calls.where(F.col("record_type").isin("voice", "data") & (F.col("duration_s") > 0)).dropDuplicates(["record_id"])
    start = F.unix_micros("started_at")
    whole = active.select("cell_id", start.alias("from"), (start + F.col("duration_s").cast("bigint") * SECOND).alias("to"))
    first, last = F.floor(F.col("from") / DAY), F.floor((F.col("to") - 1) / DAY)
    cut = whole.select("cell_id", "from", "to", F.explode(F.sequence(first, last)).alias("day"))
    begin, end = F.col("day") * DAY, (F.col("day") + 1) * DAY
    return cut.select("cell_id", "day", F.greatest("from", begin).alias("start"), F.least("to", end).alias("stop"))


def peak_cell_load(calls: DataFrame) -> DataFrame:
    """Per cell and UTC day: the most sessions active at one moment, and the first such moment.

    A sweep over the times at which sessions start (+1) and end (-1). Equal times are
    added up first, so a session that ends as another starts doesn't overlap it. The
    running sums are split over many tasks, however busy one cell is.
    """
    pieces = session_days(calls)
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))))
    changes = pieces.select("cell_id", "day", change.alias("c")).select("cell_id", "day", "c.*")
    steps = changes.groupBy("cell_id", "day", "at").agg(F.sum("change").alias("change"))
    loads = running_sums_within_groups(steps, ["cell_id", "day"], [F.asc("at")], "change", "sessions")
    peak = F.max(F.struct("sessions", (-F.col("at")).alias("before"))).alias("peak")
    return loads.groupBy("cell_id", "day").agg(peak).select(
        "cell_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.sessions").cast("bigint").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )


def peak_cell_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_cell_load(read_table(spark, tables_dir, "call_records"))
