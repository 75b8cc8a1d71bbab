"""Sensor anomaly detection against each sensor's learned normal range.

Per sensor, the normal level and spread are learned robustly from its counted
values other than the -999.0 sentinel: the median and the median absolute
deviation (scaled by 1.4826 to estimate a standard deviation), both from
mergeable quantile summaries. Each counted reading is then flagged as

* ``sentinel`` — the value is the -999.0 "no reading" marker;
* ``spike`` — the value is more than ``spike_sigmas`` robust deviations from
  the sensor's median;
* ``drift`` — the mean of this and the previous eleven non-sentinel readings is
  more than ``drift_sigmas`` robust deviations away, i.e. a sustained shift
  rather than a single outlier.

Only flagged readings are returned, the first matching label winning.
Per-sensor rolling means use the block-split row windows of
``operators.sequences``, so a very busy sensor does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.sequences import CONTEXT, block_window, row_frame_blocks, with_ordinal
from tallyframe.plans.sensors.readings import SENTINEL, counted, distinct_readings
from tallyframe.sources.tables import read_table

ROBUST_SCALE = 1.4826


def sensor_baselines(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and robust standard deviation of each sensor's normal values."""
    normal = readings.where(counted(F.col("value")) & (F.col("value") != SENTINEL))
    medians = normal.groupBy("sensor_id").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    deviations = normal.join(medians, "sensor_id").groupBy("sensor_id").agg(
        F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, accuracy).alias("mad")
    )
    return medians.join(deviations, "sensor_id").select(
        "sensor_id", "median", (F.col("mad") * ROBUST_SCALE).alias("sigma")
    )


def sensor_anomalies(
    readings: DataFrame, spike_sigmas: float = 6.0, drift_sigmas: float = 3.0, window: int = 12
) -> DataFrame:
    """Flagged readings: ``sensor_id, ts, value, anomaly, score`` (score in robust deviations)."""
    valid = distinct_readings(readings).where(counted(F.col("value"))).select("sensor_id", "ts", "value")
    baselines = sensor_baselines(valid)
    normal = valid.where(F.col("value") != SENTINEL)
    ordered = with_ordinal(normal, ["sensor_id"], ["ts"])
    blocks = row_frame_blocks(ordered, lookback=window - 1)
    frame = block_window(["sensor_id"]).rowsBetween(-(window - 1), 0)
    rolling = blocks.select(
        "sensor_id", "ts", CONTEXT, F.avg("value").over(frame).alias("rolling_mean")
    ).where(~F.col(CONTEXT)).drop(CONTEXT)
    scored = (
        valid.join(rolling, ["sensor_id", "ts"], "left")
        .join(baselines, "sensor_id", "left")
        .withColumn("sigma_safe", F.when(F.col("sigma") > 0, F.col("sigma")))
        .withColumn("z", (F.col("value") - F.col("median")) / F.col("sigma_safe"))
        .withColumn("drift_z", (F.col("rolling_mean") - F.col("median")) / F.col("sigma_safe"))
    )
    label = (
        F.when(F.col("value") == SENTINEL, F.lit("sentinel"))
        .when(F.abs(F.col("z")) > spike_sigmas, F.lit("spike"))
        .when(F.abs(F.col("drift_z")) > drift_sigmas, F.lit("drift"))
    )
    score = (
        F.when(F.col("value") == SENTINEL, F.lit(None).cast("double"))
        .when(F.abs(F.col("z")) > spike_sigmas, F.col("z"))
        .otherwise(F.col("drift_z"))
    )
    return scored.select(
        "sensor_id", "ts", "value", label.alias("anomaly"), score.alias("score")
    ).where(F.col("anomaly").isNotNull())


def sensor_anomaly_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_anomalies(read_table(spark, tables_dir, "sensor_readings"))
