from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from compare import assert_same_rows, duckdb_for, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from tallyframe.operators.sequences import block_window, row_frame_blocks, with_ordinal
from tallyframe.plans.oracle import load_sql
from tallyframe.plans.sensors import readings as S
from tallyframe.plans.telecom import calls as T

JOBS = [
    ("tallyframe.plans.telecom", "subscriber_usage_in_range", T.subscriber_usage_in_range_job),
    ("tallyframe.plans.telecom", "hourly_call_volume_by_cell", T.hourly_call_volume_by_cell_job),
    ("tallyframe.plans.telecom", "top_callees_per_subscriber", T.top_callees_per_subscriber_job),
    ("tallyframe.plans.sensors", "sensor_hourly_history", S.sensor_hourly_history_job),
    ("tallyframe.plans.sensors", "sensor_latest_reading", S.sensor_latest_reading_job),
    ("tallyframe.plans.sensors", "sensor_reading_gaps", S.sensor_reading_gaps_job),
    ("tallyframe.plans.sensors", "sensor_rolling_average", S.sensor_rolling_average_job),
    ("tallyframe.plans.sensors", "sensor_delivery_delay", S.sensor_delivery_delay_job),
    ("tallyframe.plans.sensors", "sensor_late_readings", S.sensor_late_readings_job),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("pkg,name,job", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, data_root, dataset, pkg, name, job):
    tables = os.path.join(data_root, dataset)
    got_cols, got = spark_rows(job(spark, tables))
    want_cols, want = duckdb_rows(duckdb_for(tables), load_sql(pkg, name))
    assert got_cols == want_cols
    assert_same_rows(got, want, label=f"{name}@{dataset}")


def test_small_distinct_counts_are_exact(spark):
    # 20,000 callers with 100 callees each, one of them the empty string, and a null that does not count.
    n = F.col("id") % 101
    callee = F.when(n == 0, F.lit("")).when(n < 100, F.concat_ws("-", (F.col("id") / 101).cast("int"), n))
    calls = spark.range(20_000 * 101).select((F.col("id") / 101).cast("int").cast("string").alias("caller"), callee.alias("callee"))
    found = T.approx_distinct_callees(calls).groupBy("approx_callees", "records").count().collect()
    assert [tuple(r) for r in found] == [(100, 101, 20_000)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_distinct_callees_within_bounds(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    got = {r[0]: (r[1], r[2]) for r in T.approx_distinct_callees_job(spark, tables).collect()}
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in duckdb_for(tables).execute(
            "SELECT caller, COUNT(DISTINCT callee), COUNT(*) FROM call_records GROUP BY caller"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for caller, (n_distinct, rows) in exact.items():
        est, records = got[caller]
        assert records == rows
        if n_distinct <= 100:
            assert est == n_distinct, caller
        else:
            assert abs(est - n_distinct) <= 0.05 * n_distinct, caller


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_sensor_quantile_ranks(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in S.approx_sensor_daily_quantiles_job(spark, tables).collect()}
    values = {}
    rows = duckdb_for(tables).execute(
        "SELECT DISTINCT sensor_id, ts, value FROM sensor_readings WHERE value IS NOT NULL AND NOT isnan(value)"
    ).fetchall()
    for sensor, ts, value in rows:
        day = ts.astimezone(dt.timezone.utc).date()
        values.setdefault((sensor, day), []).append(value)
    assert got.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n, p50, p95 = got[key]
        assert n == len(vals)
        for q, answer in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (key, q)


def test_row_frame_blocks_match_plain_window(spark):
    # A single hot key spread over several small blocks must give the same
    # rolling means as one plain window over the whole key.
    rows = [("hot", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=7 * i), float(i % 13))
            for i in range(500)]
    rows += [("cold", dt.datetime(2024, 1, 1), 5.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    numbered = with_ordinal(df, ["k"], ["ts"])
    blocks = row_frame_blocks(numbered, lookback=11, block_size=37)
    avg = F.avg("v").over(block_window(["k"]).rowsBetween(-11, 0))
    got = {(r[0], r[1]): r[2] for r in blocks.select("k", "ts", avg.alias("a"), "_context").where("NOT _context").collect()}
    assert len(got) == len(rows)
    for k in ("hot", "cold"):
        series = sorted((ts, v) for kk, ts, v in rows if kk == k)
        for i, (ts, _) in enumerate(series):
            window = [v for _, v in series[max(0, i - 11): i + 1]]
            assert math.isclose(got[(k, ts)], sum(window) / len(window))


def test_prefix_max_matches_brute_force(spark):
    from tallyframe.operators.ranking import prefix_max_before

    values = [((i * 7919) % 1000) if i % 13 else None for i in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "t bigint, v bigint").repartition(5)
    got = {r[0]: r[2] for r in prefix_max_before(df, [F.asc("t")], "v", "best").collect()}
    running = None
    for t, v in enumerate(values):
        assert got[t] == running, t
        if v is not None:
            running = v if running is None else max(running, v)
