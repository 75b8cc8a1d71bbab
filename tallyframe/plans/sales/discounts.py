"""Revenue by product category, and discounts against the list prices of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.money import line_revenue
from tallyframe.plans.catalog.validity import valid_at, validity_periods
from tallyframe.sources.tables import read_table


def category_discounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and month: lines, revenue, revenue at list prices and the discount in percent.

    Lines find their catalog version by product name, as of the start of their day
    in UTC. They are added up by product and date before that lookup, so a popular
    product is one row a day there.
    """
    both = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    daily = sales.groupBy("product", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum(F.when(both, F.col("quantity").cast("bigint"))).alias("units"),
    )
    listed = products.where(~F.col("deleted")).select("product_name", "updated_at", "product_id", "category", "list_price")
    periods = validity_periods(listed, "product_name", "product_id")
    midnight = F.timestamp_micros(F.unix_date("order_date").cast("bigint") * 86_400_000_000)
    found = daily.join(periods, (F.col("product") == F.col("product_name")) & valid_at(midnight), "left")
    priced = F.col("list_price").isNotNull()
    totals = found.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum(F.col("units") * F.col("list_price")), F.lit(0)).alias("list_revenue"),
        F.sum(F.when(priced, F.col("revenue"))).alias("sold"),
    )
    off = F.try_divide((F.col("list_revenue") - F.col("sold")).cast("double"), F.col("list_revenue").cast("double")) * 100
    return totals.select("category", "month", "lines", "revenue", "list_revenue", off.alias("discount_percent"))


def category_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_discounts(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "products"))
