from __future__ import annotations

import datetime as dt
import os

from tallyframe.plans.sales.clusters import customer_value_clusters, customer_value_clusters_job
from tallyframe.plans.sales.forecast import forecast_daily_revenue, revenue_forecast_job
from tallyframe.plans.sensors.anomalies import sensor_anomalies, sensor_anomaly_detection_job

WEEKLY = [0.8, 1.0, 1.1, 1.2, 1.1, 1.0, 0.8]


def test_forecast_recovers_trend_and_weekly_pattern(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(140):
        day = start + dt.timedelta(days=i)
        rows.append((day, int((10000 + 20 * i) * WEEKLY[day.weekday()])))
    daily = spark.createDataFrame(rows + [(None, 5)], "order_date date, daily_revenue bigint")
    got = forecast_daily_revenue(daily, horizon_days=28).collect()
    assert [r["forecast_date"] for r in got] == [start + dt.timedelta(days=140 + i) for i in range(28)]
    for r in got:
        i = (r["forecast_date"] - start).days
        truth = (10000 + 20 * i) * WEEKLY[r["forecast_date"].weekday()]
        assert abs(r["forecast_revenue"] - truth) <= 0.03 * truth
        assert r["low"] <= r["forecast_revenue"] <= r["high"]


def test_clusters_separate_value_groups(spark):
    # Made-up customers in three clearly separated groups: big recent buyers,
    # medium buyers, and small buyers who stopped a year ago.
    rows = []
    groups = {"big": (50, 2000, 0), "mid": (10, 300, 30), "small": (2, 20, 360)}
    for name, (lines, price, age) in groups.items():
        for c in range(15):
            for n in range(lines):
                rows.append((c * 1000 + n, dt.date(2024, 12, 31) - dt.timedelta(days=age + n % 3),
                             f"{name}{c}", "East", "p", 1, price + c))
    sales = spark.createDataFrame(rows, "order_id bigint, order_date date, customer_id string, region string, "
                                        "product string, quantity int, price int")
    got = {r["customer_id"]: (r["cluster"], r["value_rank"]) for r in customer_value_clusters(sales, k=3).collect()}
    assert len(got) == 45
    for name, rank in (("big", 1), ("mid", 2), ("small", 3)):
        members = {got[f"{name}{c}"] for c in range(15)}
        assert len(members) == 1 and next(iter(members))[1] == rank


def test_anomalies_find_sentinel_spike_and_drift(spark):
    noise = [-1.0, 0.0, 1.0, 0.5, -0.5]
    t0 = dt.datetime(2024, 5, 1)
    rows = [("TMP-0000001", t0 + dt.timedelta(minutes=5 * i), 20.0 + noise[i % 5], "C", t0) for i in range(300)]
    rows[50] = (rows[50][0], rows[50][1], -999.0, "C", t0)
    rows[100] = (rows[100][0], rows[100][1], 45.0, "C", t0)
    for i in range(200, 230):
        rows[i] = (rows[i][0], rows[i][1], 23.5 + noise[i % 5] * 0.1, "C", t0)
    readings = spark.createDataFrame(rows + rows[:3], "sensor_id string, ts timestamp, value double, unit string, arrived_at timestamp")
    flags = {r["ts"]: r["anomaly"] for r in sensor_anomalies(readings).collect()}
    assert flags[rows[50][1]] == "sentinel"
    assert flags[rows[100][1]] == "spike"
    drifted = [rows[i][1] for i in range(215, 230)]
    assert all(flags.get(ts) == "drift" for ts in drifted)
    normal = [rows[i][1] for i in range(0, 45)]
    assert not any(ts in flags for ts in normal)


def test_model_jobs_run_on_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert revenue_forecast_job(spark, tables).count() == 28
    clusters = customer_value_clusters_job(spark, tables)
    assert clusters.select("customer_id").distinct().count() == clusters.count()
    assert sensor_anomaly_detection_job(spark, tables).where("anomaly = 'sentinel'").count() > 0
