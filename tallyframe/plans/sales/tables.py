"""Writing sales tables: the typed sales table and the combined analytics report.

``load_sales_table`` declares the sales table with its column sizes and loads
the lines that fit; lines whose text is too long are set aside with the column
that failed instead of aborting the load.

``analytics_report`` computes the four final reports from one pass over the
sales lines: a single ``GROUPING SETS`` aggregate yields per-product,
per-(customer, region) and per-day totals together, is written once, and every
report is derived from that written table — so all four see the same snapshot
and the large input is scanned and shuffled only once.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.money import line_revenue
from tallyframe.plans.sales import reports as R
from tallyframe.session import fresh_folder

SALES_COLUMNS = ("order_id", "order_date", "customer_id", "region", "product", "quantity", "price")
SALES_DDL = (
    "order_id BIGINT, order_date DATE, customer_id VARCHAR(10), region VARCHAR(20), "
    "product VARCHAR(50), quantity INT, price INT"
)
# Declared text sizes of the sales table, in characters.
TEXT_LIMITS = (("customer_id", 10), ("region", 20), ("product", 50))


@dataclass
class SalesLoad:
    """Outcome of a load: the table name, its rows, and the loaded and rejected counts."""

    table: str
    rows: DataFrame
    loaded: int
    rejected: int


def create_sales_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the typed sales table (Parquet at ``location``)."""
    spark.sql(f"CREATE TABLE {name} ({SALES_DDL}) USING parquet LOCATION '{location}'")


def _failed_column():
    expr = None
    for column, limit in TEXT_LIMITS:
        too_long = F.char_length(F.col(column)) > limit
        expr = F.when(too_long, F.lit(column)) if expr is None else expr.when(too_long, F.lit(column))
    return expr


def load_sales_table(spark: SparkSession, lines: DataFrame, folder: str) -> SalesLoad:
    """Create the sales table under ``folder`` and load every line that fits its column sizes.

    Values are stored unchanged (no trimming, case change or de-duplication).
    Rejected lines go to ``folder/rejected`` with the first column that did not fit.
    """
    name = f"sales_{uuid.uuid4().hex[:12]}"
    create_sales_table(spark, name, os.path.join(folder, "table"))
    checked = lines.select(*SALES_COLUMNS).withColumn("failed_column", _failed_column())
    checked.where(F.col("failed_column").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(folder, "rejected")
    )
    observation = Observation("sales_load")
    fits = checked.where(F.col("failed_column").isNull()).drop("failed_column")
    fits.observe(observation, F.count(F.lit(1)).alias("loaded")).write.insertInto(name)
    loaded = int(observation.get["loaded"])
    rejected = spark.read.parquet(os.path.join(folder, "rejected")).count()
    return SalesLoad(name, spark.table(name), loaded, rejected)


# ------------------------------------------------------------ analytics report

REPORT_NAMES = ("top_products", "top_customer_per_region", "rolling_revenue", "revenue_trend")


def shared_aggregates(sales: DataFrame) -> DataFrame:
    """Per-product, per-(customer, region) and per-day totals from one grouping-sets pass."""
    cols = ["product", "customer_id", "region", "order_date"]
    return sales.groupingSets(
        [["product"], ["customer_id", "region"], ["order_date"]], *cols
    ).agg(
        F.sum(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("grouping"),
    )


# grouping_id() values of the three grouping sets above, columns in the order
# product, customer_id, region, order_date (a set bit marks an absent column).
BY_PRODUCT, BY_CUSTOMER_REGION, BY_DAY = 0b0111, 0b1001, 0b1110


def reports_from_aggregates(aggregates: DataFrame) -> dict[str, DataFrame]:
    """The four final reports, each derived from the shared aggregate table."""
    grouping = F.col("grouping")
    products = aggregates.where(grouping == BY_PRODUCT).select(
        "product", F.col("revenue").alias("total_revenue")
    )
    customers = aggregates.where(grouping == BY_CUSTOMER_REGION).select(
        "customer_id", "region", F.col("revenue").alias("total_revenue"), F.col("lines").alias("order_count")
    )
    daily = aggregates.where(grouping == BY_DAY).select(
        "order_date", F.col("revenue").alias("daily_revenue")
    )
    return {
        "top_products": R.rank_top_products(products),
        "top_customer_per_region": R.pick_top_customers(customers),
        "rolling_revenue": R.rolling_from_daily(daily),
        "revenue_trend": R.trend_from_daily(daily),
    }


def write_analytics_report(spark: SparkSession, sales: DataFrame, folder: str) -> dict[str, str]:
    """Write the shared aggregates and the four reports as tables under ``folder``."""
    aggregates_path = os.path.join(folder, "aggregates")
    shared_aggregates(sales).write.mode("overwrite").parquet(aggregates_path)
    aggregates = spark.read.parquet(aggregates_path)
    paths = {}
    for name, report in reports_from_aggregates(aggregates).items():
        paths[name] = os.path.join(folder, name)
        report.write.mode("overwrite").parquet(paths[name])
    return paths


def analytics_report(spark: SparkSession, sales: DataFrame, folder: str) -> DataFrame:
    """Write the four reports and return ``report, rows``: how many rows each holds."""
    paths = write_analytics_report(spark, sales, folder)
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        for name in REPORT_NAMES
    ]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


# -------------------------------------------------------------- job wrappers


def load_sales_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = load_sales_table(spark, R.read_sales(spark, tables_dir), fresh_folder(spark, "sales_table"))
    print(f"sales table {load.table}: {load.loaded} lines loaded, {load.rejected} rejected")
    return load.rows


def analytics_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics_report(spark, R.read_sales(spark, tables_dir), fresh_folder(spark, "analytics_report"))
