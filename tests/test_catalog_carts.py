"""Checkout, catalog exchange and abandoned carts. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from compare import assert_same_rows, duckdb_for, duckdb_rows, spark_rows

from tallyframe.plans.catalog import checkout, exchange
from tallyframe.plans.oracle import load_sql
from tallyframe.sources.csv_files import csv_reader, write_csv
from tallyframe.streaming import pipelines as P

CART = "cart_id bigint, customer_id string, product_id bigint, quantity int, added_at timestamp"
PRODUCT = "product_id bigint, product_name string, category string, list_price bigint, attrs string, updated_at timestamp, deleted boolean"


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, day, hour, minute, second)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job", [("cart_checkout", checkout.cart_checkout_job), ("catalog_csv_export", exchange.catalog_csv_export_job)])
def test_job_matches_sql(spark, data_root, dataset, name, job):
    tables = os.path.join(data_root, dataset)
    columns, rows = spark_rows(job(spark, tables))
    want_columns, want = duckdb_rows(duckdb_for(tables), load_sql("tallyframe.plans.catalog", name))
    assert columns == want_columns
    assert_same_rows(rows, want, label=name)


def products(spark):
    rows = [
        (1, "pen", "desk", 10, None, at(1), False), (1, "pen", "desk", 12, None, at(5), False), (1, "pen", "desk", 12, None, at(5), False),
        (2, "cup", "home", 7, None, at(1), False), (2, "cup", "home", 7, None, at(4), True),
        (3, "mat", "home", None, None, at(1), False),
    ]
    return spark.createDataFrame(rows, PRODUCT)


def test_carts_are_ordered_whole_at_the_prices_of_their_time(spark, tmp_path):
    lines = [
        (1, None, 1, 2, at(4)), (1, "C1", 2, 1, at(3)), (1, "C1", 1, 1, at(4, 23)),  # the cup is gone since day 4
        (2, "C2", 1, 2, at(4)), (2, None, 1, 3, at(5)),  # the new price holds from the very moment
        (3, "C3", 2, 1, at(2)), (3, "C3", 1, 1, at(2)),
        (4, "C4", 1, 1, at(2)), (4, "C5", 1, 1, at(2)),
        (5, "C6", 1, 1, at(2)), (5, "C6", 2, 0, at(2)),
        (6, "C7", 3, 1, at(2)), (7, "C7", 9, 1, at(2)),
    ]
    carts, store = spark.createDataFrame(lines, CART), str(tmp_path / "orders")
    assert checkout.checkout(spark, carts, products(spark), store) == checkout.CheckoutRun(2, 5)
    ordered = sorted(tuple(r) for r in checkout.ordered_lines(spark, store).collect())
    assert ordered == [(2, 1, "C2", at(5), 5, 12, 60), (3, 1, "C3", at(2), 1, 10, 10), (3, 2, "C3", at(2), 1, 7, 7)]
    rejected = {r.cart_id: r.reasons for r in checkout.rejected_carts(spark, store).collect()}
    assert rejected == {1: ["not_in_catalog"], 4: ["several_customers"], 5: ["no_quantity"], 6: ["no_list_price"], 7: ["not_in_catalog"]}

    # The same carts again, with a new one.
    more = carts.union(spark.createDataFrame([(8, "C8", 1, 1, at(6))], CART))
    assert checkout.checkout(spark, more, products(spark), store) == checkout.CheckoutRun(1, 0)
    # A run that failed before it was entered leaves orders that nobody sees.
    spark.createDataFrame([(9, 1, "C9", at(6), 1, 12, 12)], checkout.ordered_lines(spark, store).schema).write.parquet(f"{store}/orders/run=broken")
    assert sorted(r.cart_id for r in checkout.ordered_lines(spark, store).collect()) == [2, 3, 3, 8]


TEXTS = [None, "", " ", " a\t", "a,b", 'say "hi"', '"', '""', "two\nlines", "two\r\nlines", "old\rmac", "\\", 'a\\"b', "é漢🙂", "null", "NA", "#", '{"a": "b,', "\n"]


def test_csv_keeps_every_text(spark, tmp_path):
    table = spark.createDataFrame([(i, t, t) for i, t in enumerate(TEXTS)], "n int, first string, last string")
    write_csv(table, str(tmp_path / "csv"))
    back = csv_reader(spark).csv(str(tmp_path / "csv")).collect()
    assert {int(r.n): (r.first, r.last) for r in back} == {i: (t, t) for i, t in enumerate(TEXTS)}


def test_catalog_comes_back_from_files_with_other_column_orders(spark, tmp_path):
    time = dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(i, "n", "c", i or None, t, time, i % 2 == 0) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, PRODUCT)
    exchange.export_catalog(table, str(tmp_path / "a"))
    write_csv(table.select(*reversed(table.columns)), str(tmp_path / "b"))
    files = glob.glob(str(tmp_path / "[ab]" / "*.csv"))
    back = exchange.import_catalog(spark, files)
    assert back.dtypes == table.dtypes
    assert sorted(map(str, back.collect())) == sorted([str(r) for r in table.collect()] * 2)


def test_each_idle_visit_is_reported_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "visits")
    runs = [
        [(1, None, 1, 1, at(1, 10)), (1, "C2", 1, 2, at(1, 10, 29, 59)), (1, "C1", 1, 2, at(1, 10, 29, 59)), (2, None, 5, 1, at(1, 10, 20))],
        [(2, None, 5, 1, at(1, 10, 50)), (1, "C1", 7, 1, at(1, 10, 59, 58))],  # 30 minutes: another visit; less: the same
        [(3, None, 5, 1, at(1, 11, 29, 58))],
    ]
    seen = []
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, CART).coalesce(1).write.parquet(f"{landing}/{i}")
        P.run_until_caught_up(P.stream_idle_carts(P.file_stream(spark, landing, CART), out, str(tmp_path / "checkpoint")))
        seen.append(sorted(tuple(r) for r in spark.read.schema("cart_id bigint, first_added_at timestamp, last_added_at timestamp, customer_id string, lines bigint, units bigint").parquet(out).collect()))
    second = (2, at(1, 10, 20), at(1, 10, 20), None, 1, 1)
    assert seen[0] == []
    assert seen[1] == [second]
    assert seen[2] == [(1, at(1, 10), at(1, 10, 59, 58), "C1", 4, 6), second, (2, at(1, 10, 50), at(1, 10, 50), None, 1, 1)]
