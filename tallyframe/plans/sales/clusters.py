"""Customer value clusters learned from revenue, line count and recency.

Each customer (``customer_id``, null being one customer) is described by
``log(1 + total revenue)``, ``log(1 + lines)`` and the days since its last
dated sale (relative to the newest sale date). The features are standardised
and grouped with Spark ML's distributed k-means; clusters are then numbered by
value — ``value_rank`` 1 is the cluster with the highest mean revenue — so the
result reads like the fixed segments it replaces.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.money import line_revenue
from tallyframe.plans.sales.reports import read_sales


def customer_features(sales: DataFrame) -> DataFrame:
    """``customer_id, total_revenue, lines, recency_days`` per customer."""
    newest = sales.agg(F.max("order_date")).first()[0]
    per_customer = sales.groupBy("customer_id").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("order_date").alias("last_date"),
    )
    recency = F.datediff(F.lit(newest), F.col("last_date")) if newest else F.lit(None)
    return per_customer.select(
        "customer_id",
        "total_revenue",
        "lines",
        F.coalesce(recency, F.lit(0)).cast("int").alias("recency_days"),
    )


def customer_value_clusters(sales: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers into ``k`` value groups; ``value_rank`` 1 is the most valuable."""
    features = customer_features(sales).withColumn(
        "f_revenue", F.log1p(F.greatest(F.col("total_revenue").cast("double"), F.lit(0.0)))
    ).withColumn("f_lines", F.log1p(F.col("lines").cast("double"))).withColumn(
        "f_recency", F.col("recency_days").cast("double")
    )
    assembled = VectorAssembler(
        inputCols=["f_revenue", "f_lines", "f_recency"], outputCol="raw"
    ).transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        assembled
    ).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select(
        "customer_id", "total_revenue", "lines", "recency_days", "cluster"
    )
    value = clustered.groupBy("cluster").agg(F.avg("total_revenue").alias("mean_revenue"))
    ranked = value.select(
        "cluster",
        F.row_number().over(Window.orderBy(F.desc("mean_revenue"), "cluster")).alias("value_rank"),
    )
    return clustered.join(ranked, "cluster").select(
        "customer_id",
        "total_revenue",
        "lines",
        "recency_days",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("value_rank").cast("int").alias("value_rank"),
    )


def customer_value_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_value_clusters(read_sales(spark, tables_dir))
