from __future__ import annotations

import datetime as dt
import os

from tallyframe.streaming import pipelines as P

SCHEMA = "sensor_id string, ts timestamp, value double, unit string, arrived_at timestamp"


def _at(h, m=0):
    return dt.datetime(2024, 6, 1, h, m)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_and_rollup_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    runs = [
        [("S", _at(10), 1.0, "C", _at(10, 1)), ("S", _at(10, 59), 3.0, "C", _at(11)),
         ("S", _at(11), 9.0, "C", _at(11, 1)), ("S", _at(11), 9.0, "C", _at(11, 1))],
        [("S", _at(12), 4.0, "C", _at(12, 1))],
        [("S", _at(10, 30), 100.0, "C", _at(12, 5))],
    ]
    table, windows = str(tmp_path / "table"), str(tmp_path / "windows")
    for i, rows in enumerate(runs):
        _land(spark, landing, f"run{i}", rows)
        stream = P.file_stream(spark, landing, SCHEMA)
        P.run_until_caught_up(P.ingest_sensor_readings(stream, table, str(tmp_path / "ck-ingest")))
        stream = P.file_stream(spark, landing, SCHEMA)
        P.run_until_caught_up(P.stream_sensor_rollup(stream, windows, str(tmp_path / "ck-rollup")))
    stored = sorted((r["ts"], r["value"]) for r in spark.read.parquet(table).collect())
    assert [v for _, v in stored] == [1.0, 100.0, 3.0, 9.0, 4.0]
    assert {str(r["reading_date"]) for r in spark.read.parquet(table).collect()} == {"2024-06-01"}
    emitted = [(r["window_start"], r["readings"], r["min_value"], r["max_value"], r["avg_value"])
               for r in spark.read.parquet(windows).collect()]
    assert emitted == [(_at(10), 2, 1.0, 3.0, 2.0)]


def test_ingest_keeps_files_hours_out_of_order_and_drops_repeats(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    first = ("S", _at(12), 1.0, "C", _at(12, 1))
    late = ("S", _at(8), 2.0, "C", _at(9))
    for i, rows in enumerate([[first], [late, late, first], [late]]):
        _land(spark, landing, f"run{i}", rows)
        stream = P.file_stream(spark, landing, SCHEMA)
        P.run_until_caught_up(P.ingest_sensor_readings(stream, table, str(tmp_path / "checkpoint")))
    P.append_new_keys(spark.read.parquet(table), ["sensor_id", "ts"], "reading_date", table)  # a replayed batch
    assert sorted(r["value"] for r in spark.read.parquet(table).collect()) == [1.0, 2.0]


LINES = "order_id bigint, line_no int, order_date date, customer_id string, region string, product string, quantity int, price int, loaded_at timestamp"


def test_daily_revenue_stream_counts_late_lines_once(spark, tmp_path):
    landing = str(tmp_path / "lines")
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    runs = [
        [(1, 1, d1, "C", "E", "p", 2, 10, _at(1)), (1, 1, d1, "C", "E", "p", 2, 10, _at(1))],
        [(2, 1, d2, "C", "E", "p", 1, 5, _at(2)), (3, 1, None, None, None, None, None, None, _at(2))],
        [(4, 1, d1, "C", "E", "p", 3, 10, _at(9))],
    ]
    log, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(os.path.join(landing, f"run{i}"))
        stream = P.file_stream(spark, landing, LINES)
        P.run_until_caught_up(P.stream_daily_revenue(stream, log, ck))
    got = {str(r[0]): (r[1], r[2]) for r in P.latest_aggregates(spark, log, P.DAILY_REVENUE_KEY, P.DAILY_REVENUE_VALUES).collect()}
    assert got == {"2024-06-01": (70, 3), "2024-06-02": (5, 1), "None": (None, 1)}


def test_merge_stream_keeps_current_lines(spark, tmp_path):
    from tallyframe.plans.sales import incremental as inc

    landing = str(tmp_path / "arrivals")
    d1 = dt.date(2024, 6, 1)
    runs = [
        [(1, 1, d1, "C", "E", "p", 2, 10, _at(1)), (1, 2, d1, "C", "E", "q", 1, 10, _at(1))],
        [(1, 2, d1, "C", "E", "q", 5, 10, _at(3)), (2, 1, d1, "C", "E", "p", 1, 1, _at(3)),
         (2, 1, d1, "C", "E", "p", 7, 1, _at(3))],
    ]
    log, ck = str(tmp_path / "versions"), str(tmp_path / "ck")
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(os.path.join(landing, f"run{i}"))
        stream = P.file_stream(spark, landing, LINES, files_per_batch=1)
        P.run_until_caught_up(P.merge_each_batch(stream, inc.merge_sales_batch, log, ck))
    current = sorted((r["order_id"], r["line_no"], r["quantity"]) for r in inc.current_sales_lines(spark, log).collect())
    assert current == [(1, 1, 2), (1, 2, 5)]


def test_newest_logged_rows_are_hashed_and_keep_null_keys_and_values(spark, tmp_path):
    log, schema = str(tmp_path / "changes"), "caller string, day date, records bigint, voice_seconds bigint, data_kb bigint"
    day = dt.date(2024, 6, 1)
    batches = {
        2: [("A", day, 3, 10, 0), (None, day, 1, 0, 5)],
        10: [("A", day, 4, None, 0), ("B", None, 1, 7, 0)],  # the newest by number, not by text
    }
    for batch, rows in batches.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(log, f"batch={batch}"))
    newest = P.latest_aggregates(spark, log, P.USAGE_KEY, P.USAGE_VALUES)
    assert {tuple(r) for r in newest.collect()} == {("A", day, 4, None, 0), (None, day, 1, 0, 5), ("B", None, 1, 7, 0)}
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
