from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from compare import duckdb_for
from tallyframe.plans.sales import reports as R
from tallyframe.plans.sales import incremental as I
from tallyframe.plans.sales import tables as T

# (report name, job, ordered output)
REPORTS = [
    ("revenue_by_product", R.revenue_by_product_job, False),
    ("revenue_by_customer_region", R.revenue_by_customer_region_job, False),
    ("daily_revenue", R.daily_revenue_job, False),
    ("sales_record_count", R.sales_record_count_job, False),
    ("top_products", R.top_products_job, True),
    ("top_customer_per_region", R.top_customer_per_region_job, True),
    ("top_customers_with_ties", R.top_customers_with_ties_job, False),
    ("rolling_revenue", R.rolling_revenue_job, True),
    ("revenue_trend", R.revenue_trend_job, True),
    ("customer_segments", R.customer_segments_job, False),
    ("customer_region_ranking", R.customer_region_ranking_job, False),
    ("top_products_per_region", R.top_products_per_region_job, False),
    ("rolling_revenue_by_region", R.rolling_revenue_by_region_job, False),
    ("product_daily_trend", R.product_daily_trend_job, False),
    ("segment_counts_by_region", R.segment_counts_by_region_job, True),
    ("monthly_revenue_by_region", R.monthly_revenue_by_region_job, False),
    ("products_bought_together", R.products_bought_together_job, False),
    ("sales_duplicate_lines", R.sales_duplicate_lines_job, False),
    ("table_profile", R.table_profile_job, True),
    ("load_sales_table", T.load_sales_table_job, False),
    ("analytics_report", T.analytics_report_job, False),
    ("sales_conflicting_lines", I.conflicting_latest_lines_job, False),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_figures_within_bounds(spark, data_root, dataset):
    import math

    tables = os.path.join(data_root, dataset)
    con = duckdb_for(tables)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT region, COUNT(DISTINCT customer_id), COUNT(*) FROM order_lines GROUP BY region").fetchall()}
    got = {r[0]: (r[1], r[2]) for r in R.approx_distinct_customers_by_region_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for region, (n_distinct, lines) in exact.items():
        est, got_lines = got[region]
        assert got_lines == lines
        assert est == n_distinct if n_distinct <= 100 else abs(est - n_distinct) <= 0.05 * n_distinct
    revenues = {}
    for region, rev in con.execute(
        "SELECT region, CAST(quantity AS BIGINT) * price FROM order_lines WHERE quantity IS NOT NULL AND price IS NOT NULL"
    ).fetchall():
        revenues.setdefault(region, []).append(rev)
    quantiles = {r[0]: tuple(r[1:]) for r in R.approx_line_revenue_quantiles_job(spark, tables).collect()}
    for region, row in quantiles.items():
        vals = sorted(revenues.get(region, []))
        assert row[0] == len(vals)
        if not vals:
            assert row[1:] == (None, None, None)
            continue
        for q, answer in zip((0.5, 0.9, 0.99), row[1:]):
            ranks = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert ranks and min(abs(r - math.ceil(q * len(vals))) for r in ranks) <= 0.01 * len(vals)


SAMPLE_SALES = [
    (1001, "2024-01-01", "C001", "East", "Keyboard", 2, 1500),
    (1002, "2024-01-02", "C002", "West", "Mouse", 5, 500),
    (1003, "2024-01-03", "C001", "East", "Monitor", 1, 12000),
    (1004, "2024-01-04", "C003", "South", "Keyboard", 1, 1500),
    (1005, "2024-01-05", "C002", "West", "Monitor", 2, 12000),
    (1006, "2024-01-06", "C001", "East", "Mouse", 3, 500),
    (1007, "2024-01-07", "C004", "North", "Keyboard", 4, 1500),
    (1008, "2024-01-08", "C003", "South", "Monitor", 1, 12000),
    (1009, "2024-01-09", "C001", "East", "Keyboard", 2, 1500),
    (1010, "2024-01-10", "C002", "West", "Mouse", 1, 500),
    (1011, "2024-01-11", "C005", "East", "Monitor", 1, 12000),
    (1012, "2024-01-12", "C002", "West", "Keyboard", 3, 1500),
    (1013, "2024-01-13", "C001", "East", "Mouse", 2, 500),
    (1014, "2024-01-14", "C003", "South", "Keyboard", 1, 1500),
]


def _sample(spark):
    return spark.createDataFrame(SAMPLE_SALES, "order_id bigint, d string, customer_id string, region string, "
                                 "product string, quantity int, price int").select(
        "order_id", F.to_date("d").alias("order_date"),
        "customer_id", "region", "product", "quantity", "price")


def test_sample_reports(spark, tmp_path):
    sales = _sample(spark)
    assert [tuple(r) for r in R.top_products(sales).collect()] == [
        ("Monitor", 60000, 1), ("Keyboard", 19500, 2), ("Mouse", 5500, 3)]
    assert [tuple(r) for r in R.top_customer_per_region(sales).collect()] == [
        ("East", "C001", 20500, 5, "HIGH_VALUE"), ("North", "C004", 6000, 1, "LOW_VALUE"),
        ("South", "C003", 15000, 3, "MEDIUM_VALUE"), ("West", "C002", 31500, 4, "HIGH_VALUE")]
    trend = R.revenue_trend(sales).collect()
    assert [r["percent_change"] for r in trend[:5]] == [None, -16.67, 380.0, -87.5, 1500.0]
    assert [r["trend"] for r in trend[:3]] == ["N/A", "↓ DECLINE", "↑ GROWTH"]
    rolling = R.rolling_revenue(sales).collect()
    assert round(rolling[2]["rolling_7day_avg"], 2) == 5833.33 and round(rolling[13]["rolling_7day_avg"], 2) == 4928.57
    counts = {r[0]: r[1] for r in T.analytics_report(spark, sales, str(tmp_path / "report")).collect()}
    assert counts == {"top_products": 3, "top_customer_per_region": 4, "rolling_revenue": 14, "revenue_trend": 14}


def test_edge_fixtures(spark):
    import datetime as dt

    schema = "order_id bigint, order_date date, customer_id string, region string, product string, quantity int, price int"
    ties = spark.createDataFrame([(i, dt.date(2024, 1, 1), "C", "R", p, 1, v) for i, (p, v) in
                                  enumerate([("a", 50), ("b", 40), ("c", 30), ("d", 30), ("e", 20)])], schema)
    assert [r["revenue_rank"] for r in R.top_products(ties).collect()] == [1, 2, 3, 3]
    tied = spark.createDataFrame([(1, dt.date(2024, 1, 1), "C2", "R", "p", 1, 100),
                                  (2, dt.date(2024, 1, 1), "C1", "R", "p", 1, 100)], schema)
    assert sorted(r["customer_id"] for r in R.top_customers_with_ties(tied).collect()) == ["C1", "C2"]
    assert [r["top_customer"] for r in R.top_customer_per_region(tied).collect()] == ["C1"]
    gaps = spark.createDataFrame([(1, dt.date(2024, 1, d), "C", "R", "p", 1, v) for d, v in ((1, 10), (2, 20), (20, 60))], schema)
    assert [r["rolling_7day_avg"] for r in R.rolling_revenue(gaps).collect()] == [10.0, 15.0, 30.0]
    assert [r["previous_day_revenue"] for r in R.revenue_trend(gaps).collect()] == [None, 10, 20]
    zeros = spark.createDataFrame([(1, dt.date(2024, 1, d), "C", "R", "p", 1, v) for d, v in
                                   enumerate((300, 100, 100, 0, 50), start=1)], schema)
    got = [(r["percent_change"], r["trend"]) for r in R.revenue_trend(zeros).collect()]
    assert got == [(None, "N/A"), (-66.67, "↓ DECLINE"), (0.0, "→ STABLE"), (-100.0, "↓ DECLINE"), (None, "↑ GROWTH")]
    half = spark.createDataFrame([(1, dt.date(2024, 1, d), "C", "R", "p", 1, v) for d, v in ((1, 20000), (2, 20201))], schema)
    assert [r["percent_change"] for r in R.revenue_trend(half).collect()] == [None, 1.01]
    big = spark.createDataFrame([(1, dt.date(2024, 1, 1), "C", "R", "p", 100000, 100000),
                                 (2, None, "C", "R", "p", 1, 1)], schema)
    rows = R.daily_revenue(big).orderBy("order_date").collect()
    assert sorted((str(r[0]), r[1]) for r in rows) == [("2024-01-01", 10000000000), ("None", 1)]


def test_load_rejects_oversized_text(spark, tmp_path):
    import datetime as dt

    lines = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "C000000001", " East", "p", 1, 1),
         (2, dt.date(2024, 1, 1), "CUST-000000001", "East", "p", 1, 1),
         (3, dt.date(2024, 1, 1), None, "East", "x" * 51, 1, 1),
         (1, dt.date(2024, 1, 1), "C000000001", " East", "p", 1, 1)],
        "order_id bigint, order_date date, customer_id string, region string, product string, quantity int, price int")
    load = T.load_sales_table(spark, lines, str(tmp_path / "sales"))
    assert (load.loaded, load.rejected) == (2, 2)
    assert sorted(r["region"] for r in load.rows.collect()) == [" East", " East"]
    reasons = sorted(r["failed_column"] for r in spark.read.parquet(str(tmp_path / "sales" / "rejected")).collect())
    assert reasons == ["customer_id", "product"]


def test_positions_split_a_hot_region(spark):
    # One region holds almost every customer; numbering it over 7 range
    # partitions must match a plain window, ties and nulls included.
    from pyspark.sql import Window

    from tallyframe.operators.ranking import positions_within_groups

    rows = [("hot", f"C{i:04d}", (i * 37) % 50 if i % 11 else None) for i in range(600)]
    rows += [("cold", "C1", 5), (None, "C2", 7), (None, None, 7)]
    df = spark.createDataFrame(rows, "region string, customer_id string, total bigint")
    order = [F.desc_nulls_last("total"), F.asc_nulls_last("customer_id")]
    got = {(r[0], r[1]): r[3] for r in positions_within_groups(df, "region", order, partitions=7).collect()}
    want = {(r[0], r[1]): r[3] for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("region").orderBy(*order))).collect()}
    assert got == want


def test_bought_together_tiles_a_huge_order(spark):
    import datetime as dt

    # Made-up orders: one order with 80 products, two smaller ones overlapping it.
    rows = [(1, i, dt.date(2024, 1, 1), "C", "R", f"P{i:03d}", 1, 1) for i in range(80)]
    rows += [(2, i, dt.date(2024, 1, 2), "C", "R", f"P{i:03d}", 1, 1) for i in range(0, 80, 3)]
    rows += [(3, 1, dt.date(2024, 1, 2), "C", "R", None, 1, 1), (3, 2, dt.date(2024, 1, 2), "C", "R", "P001", 1, 1),
             (3, 3, dt.date(2024, 1, 2), "C", "R", "P004", 1, 1), (3, 4, dt.date(2024, 1, 2), "C", "R", "P004", 1, 1)]
    sales = spark.createDataFrame(rows, "order_id bigint, line_no int, order_date date, customer_id string, "
                                        "region string, product string, quantity int, price int")
    tiled = sorted(tuple(r) for r in R.products_bought_together(sales, tile=7).collect())
    plain = sorted(tuple(r) for r in R.products_bought_together(sales, tile=100_000).collect())
    assert tiled == plain
    assert ("P001", "P004", 2) in plain and len(plain) == 27 * 26 // 2 + 1
