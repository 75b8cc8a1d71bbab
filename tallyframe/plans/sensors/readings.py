"""IoT sensor readings: hourly history, latest values, outages, rolling means and delays.

Rows sharing ``(sensor_id, ts)`` are identical repeats and count once. A value
*counts* when it is neither null nor NaN; the -999.0 sentinel is kept as
recorded (flagging it is the anomaly detector's job, not the history's).

Per-sensor row windows (previous reading, rolling mean) go through
``operators.sequences`` so that one sensor holding a large share of all
readings is spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.timeparts import seconds_between, utc_date, utc_hour
from tallyframe.operators.ranking import prefix_max_before
from tallyframe.operators.sequences import (
    CONTEXT,
    block_window,
    row_frame_blocks,
    with_ordinal,
)
from tallyframe.sources.tables import read_table

SENTINEL = -999.0


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts)."""
    return readings.dropDuplicates(["sensor_id", "ts"])


def counted(value: Column) -> Column:
    """True when a reading's value counts: not null and not NaN."""
    return value.isNotNull() & ~F.isnan(value)


def counted_value(value: Column) -> Column:
    return F.when(counted(value), value)


def sensor_hourly_history(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: number of counted values and their min, max and mean."""
    value = counted_value(F.col("value"))
    return distinct_readings(readings).groupBy(
        "sensor_id", utc_hour("ts").alias("window_start")
    ).agg(
        F.count(value).alias("readings"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("avg_value"),
    )


def sensor_latest_reading(readings: DataFrame) -> DataFrame:
    """The counted reading with the greatest ts of every sensor, with value and unit."""
    valid = readings.where(counted(F.col("value")))
    latest = valid.groupBy("sensor_id").agg(F.max(F.struct("ts", "value", "unit")).alias("r"))
    return latest.select("sensor_id", "r.ts", "r.value", "r.unit")


def sensor_reading_gaps(readings: DataFrame, max_gap_minutes: float = 30.0) -> DataFrame:
    """Consecutive readings of a sensor more than ``max_gap_minutes`` apart (all readings count)."""
    ordered = with_ordinal(distinct_readings(readings).select("sensor_id", "ts"), ["sensor_id"], ["ts"])
    blocks = row_frame_blocks(ordered, lookback=1)
    previous = F.lag("ts").over(block_window(["sensor_id"]))
    paired = blocks.select("sensor_id", "ts", CONTEXT, previous.alias("gap_start")).where(~F.col(CONTEXT))
    gaps = paired.select(
        "sensor_id",
        "gap_start",
        F.col("ts").alias("gap_end"),
        seconds_between(F.col("ts"), F.col("gap_start")).alias("gap_seconds"),
    )
    return gaps.where(F.col("gap_seconds") > max_gap_minutes * 60.0)


def sensor_rolling_average(readings: DataFrame, rows: int = 12) -> DataFrame:
    """Each counted reading with the mean of it and up to ``rows - 1`` preceding counted readings."""
    valid = distinct_readings(readings).where(counted(F.col("value"))).select("sensor_id", "ts", "value")
    ordered = with_ordinal(valid, ["sensor_id"], ["ts"])
    blocks = row_frame_blocks(ordered, lookback=rows - 1)
    frame = block_window(["sensor_id"]).rowsBetween(-(rows - 1), 0)
    return (
        blocks.select("sensor_id", "ts", "value", CONTEXT, F.avg("value").over(frame).alias("rolling_avg"))
        .where(~F.col(CONTEXT))
        .drop(CONTEXT)
    )


def approx_sensor_daily_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily median and 95th percentile of each sensor's counted values (rank error ≤ n/accuracy)."""
    value = counted_value(F.col("value"))
    daily = distinct_readings(readings).where(counted(F.col("value"))).groupBy(
        "sensor_id", utc_date("ts").alias("day")
    ).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [0.5, 0.95], accuracy).alias("q"),
    )
    return daily.select("sensor_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def sensor_delivery_delay(readings: DataFrame, allowance_seconds: float = 600.0) -> DataFrame:
    """Per sensor and day: readings, the largest delivery delay and how many exceed the allowance."""
    delay = seconds_between(F.col("arrived_at"), F.col("ts"))
    return distinct_readings(readings).groupBy("sensor_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(delay > allowance_seconds).alias("late_readings"),
    )


def sensor_late_readings(readings: DataFrame, allowance_minutes: float = 10.0) -> DataFrame:
    """Readings more than the allowance behind the newest reading that arrived before them.

    These are the readings a live hourly rollup with that allowance may drop.
    The newest earlier reading is a global running maximum of ``ts`` in arrival
    order (``prefix_max_before``), taken per distinct arrival time so readings
    arriving together do not see each other.
    """
    distinct = distinct_readings(readings)
    arrivals = distinct.groupBy("arrived_at").agg(F.max("ts").alias("_newest_here"))
    before = prefix_max_before(arrivals, [F.asc("arrived_at")], "_newest_here", "newest_before")
    joined = distinct.join(before.select("arrived_at", "newest_before"), "arrived_at")
    lateness = seconds_between(F.col("newest_before"), F.col("ts"))
    return joined.where(lateness > allowance_minutes * 60.0).select(
        "sensor_id",
        "ts",
        "value",
        "arrived_at",
        "newest_before",
        lateness.alias("lateness_seconds"),
        utc_hour("ts").alias("window_start"),
    )


# -------------------------------------------------------------- job wrappers


def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "sensor_readings")


def sensor_hourly_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_hourly_history(_readings(spark, tables_dir))


def sensor_latest_reading_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_latest_reading(_readings(spark, tables_dir))


def sensor_reading_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_reading_gaps(_readings(spark, tables_dir))


def sensor_rolling_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_rolling_average(_readings(spark, tables_dir))


def approx_sensor_daily_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_sensor_daily_quantiles(_readings(spark, tables_dir))


def sensor_delivery_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_delivery_delay(_readings(spark, tables_dir))


def sensor_late_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_late_readings(_readings(spark, tables_dir))
