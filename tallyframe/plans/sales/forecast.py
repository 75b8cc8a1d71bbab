"""Daily revenue forecast: a linear trend times a day-of-week pattern.

The model is fitted on the daily revenue series (one row per dated sales day):

* trend: least-squares line of daily revenue over the day number;
* weekly pattern: for each weekday, the mean ratio of actual revenue to the
  trend on that weekday (1.0 for a weekday with no history);
* spread: the standard deviation of the residuals, giving a rough 95% band.

All fitting is a handful of aggregates over the daily series (at most one row
per calendar day, whatever the size of the sales table); the future dates are
generated from the fitted scalars and joined to the seven weekday factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.sales.reports import daily_revenue, read_sales


def _day_number(date_col: str):
    return F.unix_date(F.col(date_col)).cast("double")


def forecast_daily_revenue(daily: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` days after the last dated sales day.

    The fitted model is a few scalars (slope, intercept, last date, spread), read
    back from one-row aggregates; the weekday factors stay a seven-row frame.
    """
    history = daily.where(F.col("order_date").isNotNull() & F.col("daily_revenue").isNotNull()).select(
        "order_date", _day_number("order_date").alias("t"), F.col("daily_revenue").cast("double").alias("y")
    )
    fit = history.agg(
        F.covar_pop("t", "y").alias("cov"),
        F.var_pop("t").alias("var"),
        F.avg("t").alias("t_mean"),
        F.avg("y").alias("y_mean"),
        F.max("order_date").alias("last_date"),
    ).first()
    spark = daily.sparkSession
    schema = "forecast_date date, weekday int, forecast_revenue double, low double, high double"
    if fit["last_date"] is None:
        return spark.createDataFrame([], schema)
    slope = fit["cov"] / fit["var"] if fit["var"] else 0.0
    intercept = fit["y_mean"] - slope * fit["t_mean"]
    trend = F.lit(intercept) + F.lit(slope) * F.col("t")
    scored = history.select(F.dayofweek("order_date").alias("weekday"), "y", trend.alias("trend"))
    weekly = scored.where(F.col("trend") != 0).groupBy("weekday").agg(
        F.avg(F.col("y") / F.col("trend")).alias("factor")
    )
    residual = scored.join(weekly, "weekday", "left").select(
        (F.col("y") - F.col("trend") * F.coalesce("factor", F.lit(1.0))).alias("r")
    )
    spread = residual.agg(F.stddev_pop("r")).first()[0] or 0.0
    last = fit["last_date"]
    future = spark.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date")
    )
    future = future.withColumn("weekday", F.dayofweek("forecast_date")).withColumn(
        "t", _day_number("forecast_date")
    )
    point = (F.lit(intercept) + F.lit(slope) * F.col("t")) * F.coalesce("factor", F.lit(1.0))
    return future.join(weekly, "weekday", "left").select(
        "forecast_date",
        "weekday",
        point.alias("forecast_revenue"),
        (point - F.lit(1.96 * spread)).alias("low"),
        (point + F.lit(1.96 * spread)).alias("high"),
    ).orderBy("forecast_date")


def revenue_forecast(sales: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily revenue forecast for the coming ``horizon_days`` days from the sales lines."""
    return forecast_daily_revenue(daily_revenue(sales), horizon_days)


def revenue_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_forecast(read_sales(spark, tables_dir))
