"""Customer retention: who comes back after the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.money import line_revenue
from tallyframe.sources.tables import read_table


def customer_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers buying again, their share and their revenue.

    Lines are first added up by customer and month; what follows only sees that
    aggregate, in which a customer has one row a month.
    """
    known = sales.where("customer_id is not null and order_date is not null")
    monthly = known.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum(line_revenue()).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast("int")
    active = monthly.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    # Everyone buys in the month that gives them their cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    sized = active.withColumn("cohort_size", size)
    return sized.select(
        "cohort", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue"
    )


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, tables_dir, "order_lines"))
