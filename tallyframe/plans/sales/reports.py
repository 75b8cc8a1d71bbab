"""Sales reports over order lines.

Input is the ``order_lines`` table (the sales table of the reports): one row per
sales line with ``order_id, line_no, order_date, customer_id, region, product,
quantity, price, loaded_at``. Every row counts, repeats included; grouping
values compare exactly as stored and null keys form their own group.

Each report first aggregates (a partial aggregate before the shuffle, so hot
keys such as one very large customer are combined map-side) and only then
ranks or windows the much smaller aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.exact import percent_change
from tallyframe.functions.money import line_revenue
from tallyframe.functions.rules import customer_segment, trend_label
from tallyframe.functions.sketches import approx_distinct
from tallyframe.operators.dedup import duplicate_keys_with_times
from tallyframe.operators.graph import neighbor_pairs
from tallyframe.operators.ranking import positions_within_groups, top_k
from tallyframe.operators.windows import with_moving_average, with_previous
from tallyframe.sources.tables import read_table

SALES_TABLE = "order_lines"


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES_TABLE)


def _revenue_sum(name: str = "total_revenue"):
    return F.sum(line_revenue("quantity", "price")).alias(name)


# ----------------------------------------------------------------- aggregates


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Total line revenue per product (null if all its line revenues are null)."""
    return sales.groupBy("product").agg(_revenue_sum())


def revenue_by_customer_region(sales: DataFrame) -> DataFrame:
    """Revenue and line count per (customer_id, region); a customer in two regions has two rows."""
    return sales.groupBy("customer_id", "region").agg(
        _revenue_sum(), F.count(F.lit(1)).alias("order_count")
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per order_date that has lines; dates without lines are absent."""
    return sales.groupBy("order_date").agg(_revenue_sum("daily_revenue"))


def sales_record_count(sales: DataFrame) -> DataFrame:
    """Number of records, every row counted."""
    return sales.agg(F.count(F.lit(1)).alias("total_records"))


# ------------------------------------------------------------ final reports


def top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """Products ranked by revenue (ties share a rank), ranks 1..k, sorted by rank then product."""
    return rank_top_products(revenue_by_product(sales), k)


def rank_top_products(product_revenue: DataFrame, k: int = 3) -> DataFrame:
    """:func:`top_products` from per-product totals (``product, total_revenue``)."""
    ranked = top_k(product_revenue, "total_revenue", k, name="revenue_rank")
    return ranked.select(
        "product", "total_revenue", F.col("revenue_rank").cast("bigint").alias("revenue_rank")
    ).orderBy(F.asc("revenue_rank"), F.asc_nulls_last("product"))


def _best_customer_per_region(per_customer: DataFrame) -> DataFrame:
    """One group per region: highest total (nulls last), ties to the smallest customer_id.

    A ``min`` over a struct whose fields encode that order: an ordinary
    decomposable aggregate, so a region with very many customers is reduced
    map-side instead of being sorted in one task.
    """
    key = F.struct(
        F.col("total_revenue").isNull().alias("no_total"),
        (-F.col("total_revenue")).alias("neg_total"),
        F.col("customer_id").isNull().alias("no_customer"),
        F.col("customer_id").alias("customer_id"),
        F.col("total_revenue").alias("total_revenue"),
        F.col("order_count").alias("order_count"),
    )
    return per_customer.groupBy("region").agg(F.min(key).alias("best")).select(
        "region",
        F.col("best.customer_id").alias("top_customer"),
        F.col("best.total_revenue").alias("total_revenue"),
        F.col("best.order_count").alias("order_count"),
    )


def top_customer_per_region(sales: DataFrame) -> DataFrame:
    """Exactly one top customer per region with line count and segment, sorted by region."""
    return pick_top_customers(revenue_by_customer_region(sales))


def pick_top_customers(per_customer: DataFrame) -> DataFrame:
    """:func:`top_customer_per_region` from per-(customer, region) totals and line counts."""
    best = _best_customer_per_region(per_customer)
    return best.withColumn(
        "customer_segment", customer_segment(F.col("total_revenue"))
    ).orderBy(F.asc_nulls_last("region"))


def top_customers_with_ties(sales: DataFrame) -> DataFrame:
    """Every customer tied for the highest revenue in its region, with a value segment."""
    per_customer = revenue_by_customer_region(sales).drop("order_count")
    ranked = top_k(per_customer, "total_revenue", 1, partition_by=["region"], name="revenue_rank")
    return ranked.select(
        "customer_id",
        "region",
        "total_revenue",
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        customer_segment(F.col("total_revenue")).alias("customer_segment"),
    )


def rolling_revenue(sales: DataFrame, rows: int = 7) -> DataFrame:
    """Daily revenue with the mean over this and the six preceding sales days, sorted by date.

    The window runs over one row per date, so its single partition stays small.
    """
    return rolling_from_daily(daily_revenue(sales), rows)


def rolling_from_daily(daily: DataFrame, rows: int = 7) -> DataFrame:
    """:func:`rolling_revenue` from one row per date (``order_date, daily_revenue``)."""
    return with_moving_average(
        daily, "daily_revenue", ["order_date"], rows=rows, name="rolling_7day_avg"
    ).orderBy(F.asc_nulls_last("order_date"))


def _with_change(df: DataFrame, value: str, previous: str, change: str, percent: str) -> DataFrame:
    delta = F.col(value) - F.col(previous)
    return (
        df.withColumn(change, delta)
        .withColumn(percent, percent_change(F.col(change), F.col(previous)))
        .withColumn("trend", trend_label(F.col(change)))
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Each sales day against the previous sales day: change, percent change and trend."""
    return trend_from_daily(daily_revenue(sales))


def trend_from_daily(daily: DataFrame) -> DataFrame:
    """:func:`revenue_trend` from one row per date (``order_date, daily_revenue``)."""
    daily = with_previous(daily, "daily_revenue", ["order_date"], name="previous_day_revenue")
    return _with_change(
        daily, "daily_revenue", "previous_day_revenue", "day_over_day_change", "percent_change"
    ).orderBy(F.asc_nulls_last("order_date"))


# --------------------------------------------------------- regional reports


def customer_segments(sales: DataFrame) -> DataFrame:
    """Value segment of every (customer_id, region) by total revenue."""
    per_customer = revenue_by_customer_region(sales)
    return per_customer.select(
        "customer_id",
        "region",
        "total_revenue",
        customer_segment(F.col("total_revenue")).alias("customer_segment"),
    )


def customer_region_ranking(sales: DataFrame) -> DataFrame:
    """Every customer ranked within its region: a tie-sharing rank and a unique position.

    Positions come from a distributed sort (``positions_within_groups``), so a
    region with most of the customers is numbered by many tasks; the shared
    rank is the first position of each (region, total) tie group.
    """
    per_customer = revenue_by_customer_region(sales)
    placed = positions_within_groups(
        per_customer,
        "region",
        [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_id")],
    )
    firsts = placed.groupBy(
        F.col("region").alias("_region"), F.col("total_revenue").alias("_total")
    ).agg(F.min("position").alias("revenue_rank"))
    ties = F.col("region").eqNullSafe(F.col("_region")) & F.col("total_revenue").eqNullSafe(
        F.col("_total")
    )
    return placed.join(firsts, ties).select(
        "region",
        "customer_id",
        "total_revenue",
        "order_count",
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        "position",
    )


def top_products_per_region(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each region, keeping ties."""
    per_product = sales.groupBy("region", "product").agg(_revenue_sum())
    ranked = top_k(per_product, "total_revenue", k, partition_by=["region"], name="revenue_rank")
    return ranked.select(
        "region", "product", "total_revenue", F.col("revenue_rank").cast("bigint").alias("revenue_rank")
    )


def rolling_revenue_by_region(sales: DataFrame, rows: int = 7) -> DataFrame:
    """Daily revenue per region with the mean over this and six earlier sales days of the region."""
    daily = sales.groupBy("region", "order_date").agg(_revenue_sum("daily_revenue"))
    return with_moving_average(
        daily, "daily_revenue", ["order_date"], rows=rows, partition_by=["region"], name="rolling_7day_avg"
    )


def product_daily_trend(sales: DataFrame) -> DataFrame:
    """Each product's revenue per sales day against its previous sales day."""
    daily = sales.groupBy("product", "order_date").agg(_revenue_sum("daily_revenue"))
    daily = with_previous(
        daily, "daily_revenue", ["order_date"], partition_by=["product"], name="previous_revenue"
    )
    return _with_change(daily, "daily_revenue", "previous_revenue", "change", "percent_change")


def segment_counts_by_region(sales: DataFrame) -> DataFrame:
    """Customers and revenue per (region, segment), largest segments first."""
    segments = customer_segments(sales)
    return (
        segments.groupBy("region", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("total_revenue"), F.lit(0).cast("bigint")).alias("segment_revenue"),
        )
        .orderBy(F.asc_nulls_last("region"), F.desc("customers"), F.asc("customer_segment"))
    )


def monthly_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Revenue, line count and distinct orders per region and calendar month."""
    month = F.trunc("order_date", "month").alias("month")
    return sales.groupBy("region", month).agg(
        F.sum(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )


def products_bought_together(sales: DataFrame, min_orders: int = 2, tile: int = 2000) -> DataFrame:
    """Pairs of different products found together in at least ``min_orders`` orders.

    Orders and their distinct products form an adjacency list; pairs are
    enumerated with the tiled neighbour-pair operator, so an order with a very
    large number of products is spread over several tasks.
    """
    contains = (
        sales.where(F.col("product").isNotNull())
        .select(F.col("order_id").alias("node"), F.col("product").alias("neighbor"))
        .distinct()
    )
    pairs = neighbor_pairs(contains, tile)
    return (
        pairs.groupBy(F.col("x").alias("product_a"), F.col("y").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


# ------------------------------------------------------- approximate figures


def approx_distinct_customers_by_region(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per region (exact for small counts), with the exact line count.

    Sketches merge map-side, so a region with a very large share of the lines
    costs one small sketch per task rather than a shuffle of its customer ids.
    """
    return sales.groupBy("region").agg(
        approx_distinct("customer_id").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_line_revenue_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per region.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most n / ``accuracy``.
    """
    revenue = line_revenue()
    per_region = sales.groupBy("region").agg(
        F.count(revenue).alias("n"),
        F.percentile_approx(revenue, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return per_region.select(
        "region", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ------------------------------------------------------- audits and loading


def sales_duplicate_lines(sales: DataFrame) -> DataFrame:
    """(order_id, line_no) keys held by several rows: copies, distinct versions, load times."""
    dups = duplicate_keys_with_times(sales, ["order_id", "line_no"], "loaded_at")
    return dups.select(
        "order_id",
        "line_no",
        "copies",
        "versions",
        F.col("first_t").alias("first_loaded_at"),
        F.col("last_t").alias("last_loaded_at"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, and the table's row and column counts.

    The column list comes from the schema; only the row count reads data, as a
    single global count.
    """
    fields = df.schema.fields
    columns = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(columns), "row_count", F.lit(len(fields)).alias("column_count"))


# -------------------------------------------------------------- job wrappers


def revenue_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_product(read_sales(spark, tables_dir))


def revenue_by_customer_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_customer_region(read_sales(spark, tables_dir))


def daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(read_sales(spark, tables_dir))


def sales_record_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_record_count(read_sales(spark, tables_dir))


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(read_sales(spark, tables_dir))


def top_customer_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customer_per_region(read_sales(spark, tables_dir))


def top_customers_with_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_with_ties(read_sales(spark, tables_dir))


def rolling_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_revenue(read_sales(spark, tables_dir))


def revenue_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_trend(read_sales(spark, tables_dir))


def customer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments(read_sales(spark, tables_dir))


def customer_region_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_region_ranking(read_sales(spark, tables_dir))


def top_products_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_region(read_sales(spark, tables_dir))


def rolling_revenue_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_revenue_by_region(read_sales(spark, tables_dir))


def product_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_daily_trend(read_sales(spark, tables_dir))


def segment_counts_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_counts_by_region(read_sales(spark, tables_dir))


def monthly_revenue_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_by_region(read_sales(spark, tables_dir))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(read_sales(spark, tables_dir))


def approx_distinct_customers_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_by_region(read_sales(spark, tables_dir))


def approx_line_revenue_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_line_revenue_quantiles(read_sales(spark, tables_dir))


def sales_duplicate_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_duplicate_lines(read_sales(spark, tables_dir))


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_profile(read_sales(spark, tables_dir))
