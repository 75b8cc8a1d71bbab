"""Sensor histories on one common time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.sensors.readings import SENTINEL, counted, distinct_readings
from tallyframe.sources.tables import read_table

MINUTE, DAY = 60_000_000, 86_400_000_000


def sensor_aligned_series(readings: DataFrame, step_minutes: int = 15, max_gap_minutes: int = 30) -> DataFrame:
    """``(sensor_id, grid_time, value)`` at 00:00 UTC of each day and every full step after it.

    A reading on the grid keeps its value; between two readings at most
    ``max_gap_minutes`` apart the value lies on the straight line. Longer gaps stay
    empty. Missing values (null, NaN, the sentinel) are no readings.

    Only readings close in time depend on each other, so each sensor's history is cut
    into days, and the last ``max_gap_minutes`` of a day are copied into the next.
    """
    step, gap = step_minutes * MINUTE, max_gap_minutes * MINUTE
    span = max(1, -(-gap // DAY)) * DAY
    present = readings.where(counted(F.col("value")) & (F.col("value") != SENTINEL))
    at = distinct_readings(present).select("sensor_id", F.unix_micros("ts").alias("at"), "value")
    here = F.floor(F.col("at") / span)
    near_end = F.pmod(F.col("at"), F.lit(span)) >= span - gap
    blocks = F.when(near_end, F.array(here, here + 1)).otherwise(F.array(here))
    tiled = at.select("*", here.alias("own"), F.explode(blocks).alias("block"))
    before = Window.partitionBy("sensor_id", "block").orderBy("at")
    pairs = tiled.select("*", F.lag(F.struct("at", "value")).over(before).alias("last")).where("block = own")
    joined = F.coalesce(F.col("at") - F.col("last.at") <= gap, F.lit(False))
    # Grid times after the previous reading, up to this one; a lone reading only has its own time.
    pairs = pairs.select("sensor_id", "at", "value", "last", F.when(joined, F.col("last.at") + 1).otherwise(F.col("at")).alias("since"))
    days = F.explode(F.sequence(F.floor(F.col("since") / DAY), F.floor(F.col("at") / DAY)))
    pairs = pairs.select("*", days.alias("day")).withColumn("midnight", F.col("day") * DAY)
    first = F.ceil((F.greatest("since", "midnight") - F.col("midnight")) / step)
    final = F.floor((F.least(F.col("at"), F.col("midnight") + (DAY - 1)) - F.col("midnight")) / step)
    steps = F.when(first <= final, F.sequence(first, final))
    grid = pairs.select("*", F.explode(steps).alias("k")).withColumn("grid", F.col("midnight") + F.col("k") * step)
    part = (F.col("grid") - F.col("last.at")) / (F.col("at") - F.col("last.at"))
    line = F.col("last.value") + (F.col("value") - F.col("last.value")) * part
    inside = F.greatest(F.least(line, F.greatest("value", "last.value")), F.least("value", "last.value"))
    value = F.when(F.col("grid") == F.col("at"), F.col("value")).otherwise(inside)
    return grid.select("sensor_id", F.timestamp_micros("grid").alias("grid_time"), value.alias("value"))


def sensor_aligned_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_aligned_series(read_table(spark, tables_dir, "sensor_readings"))
