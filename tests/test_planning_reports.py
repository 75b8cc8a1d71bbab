"""Capacity, aligned sensors, recommendations, retention, discounts, cleaning and circles of friends.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import pytest

from tallyframe.operators import communities
from tallyframe.plans.sales import cleaning, discounts, retention
from tallyframe.plans.sensors import alignment
from tallyframe.plans.social import circles
from tallyframe.plans.telecom import capacity
LINE = "order_id bigint, line_no int, order_date date, customer_id string, region string, product string, quantity int, price int, loaded_at timestamp"
CALL = "record_id bigint, cell_id string, record_type string, started_at timestamp, duration_s int"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, day, hour, minute)


def line(order, product="pen", customer="C1", day=dt.date(2024, 6, 1), quantity=1, price=1, number=1, region="East", loaded=1):
    return (order, number, day, customer, region, product, quantity, price, at(loaded))


def test_peak_over_midnight_and_back_to_back(spark):
    calls = [
        (1, "A", "voice", at(1, 23), 7200), (1, "A", "voice", at(1, 23), 7200), (2, "A", "data", at(1, 23, 30), 3600),
        (3, "A", "voice", at(2, 0, 30), 60), (4, "A", "sms", at(1, 23, 40), None), (5, "A", "voice", at(1, 23, 40), -5),
        (6, "B", "voice", at(1, 10), 600), (7, "B", "voice", at(1, 10, 10), 600), (8, "B", "voice", at(1), 86_400),
    ]
    found = sorted(tuple(r) for r in capacity.peak_cell_load(spark.createDataFrame(calls, CALL)).collect())
    first, second = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    # Two sessions are carried into the second day; another starts as one of them ends.
    assert found == [("A", first, 2, at(1, 23, 30)), ("A", second, 2, at(2)), ("B", first, 2, at(1, 10))]


def test_values_between_readings(spark):
    readings = [
        ("S", at(1, 23, 50), 10.0), ("S", at(2, 0, 10), 30.0), ("S", at(2, 0, 10), 30.0), ("S", at(2, 0, 12), -999.0),
        ("S", at(2, 0, 40), 0.0), ("S", at(2, 1, 15), 5.0), ("S", at(2, 1, 20), float("nan")), ("T", at(2, 0, 5), 1.0),
    ]
    table = spark.createDataFrame(readings, "sensor_id string, ts timestamp, value double")
    found = sorted(tuple(r) for r in alignment.sensor_aligned_series(table).collect())
    assert found == [("S", at(2), 20.0), ("S", at(2, 0, 15), 25.0), ("S", at(2, 0, 30), 10.0), ("S", at(2, 1, 15), 5.0)]
    # Steps of 50 minutes start again at midnight.
    long = alignment.sensor_aligned_series(table.where("sensor_id = 'S'"), 50, 60)
    assert sorted(r.grid_time for r in long.collect()) == [at(2), at(2, 0, 50)]


def test_share_of_customers_who_come_back(spark):
    january, march = dt.date(2023, 12, 31), dt.date(2024, 2, 1)
    lines = [
        line(1, customer="A", day=january, price=5), line(2, customer="B", day=january, price=None), line(3, customer="A", day=march, price=7),
        line(3, customer="A", day=march, price=7), line(4, customer="C", day=march), line(5, customer=None), line(6, day=None),
    ]
    found = sorted(tuple(r) for r in retention.customer_retention(spark.createDataFrame(lines, LINE)).collect())
    assert found == [(dt.date(2023, 12, 1), 0, 2, 2, 1.0, 5), (dt.date(2023, 12, 1), 2, 1, 2, 0.5, 14), (march, 0, 1, 1, 1.0, 1)]


def test_discount_from_the_list_price_of_the_day(spark):
    versions = [
        (2, "pen", "desk", 10, at(1), False), (1, "pen", "tools", 20, at(1), False), (2, "pen", "desk", 50, dt.datetime(2024, 6, 3, 0, 0, 1), False),
        (1, "pen", "gone", 1, at(2), True), (3, "cup", "home", None, at(1), False),
    ]
    products = spark.createDataFrame(versions, "product_id bigint, product_name string, category string, list_price bigint, updated_at timestamp, deleted boolean")
    lines = [
        line(1, day=dt.date(2024, 6, 1), quantity=2, price=15), line(2, day=dt.date(2024, 6, 3), price=10), line(3, day=dt.date(2024, 6, 4), price=40),
        line(4, day=dt.date(2024, 5, 31), price=3), line(5, "cup", price=4), line(6, price=None),
    ]
    found = {(r.category, r.month.month): tuple(r)[2:] for r in discounts.category_discounts(spark.createDataFrame(lines, LINE), products).collect()}
    assert found == {
        ("tools", 6): (3, 40, 60, pytest.approx(100 / 3)), ("desk", 6): (1, 40, 50, pytest.approx(20)),
        (None, 5): (1, 3, 0, None), ("home", 6): (1, 4, 0, None),
    }


def test_clean_lines_and_those_set_aside(spark, tmp_path):
    lines = [
        line(1, region=" east"), line(1, region="East ", loaded=2), line(1, region="East ", loaded=2), line(2, region="EAST\t"), line(3, region="East"),
        line(4, price=1), line(4, price=2), line(5, product=None), line(6, region="west"), line(7, region="West"),
    ]
    run = cleaning.write_clean_sales(spark, spark.createDataFrame(lines, LINE), str(tmp_path / "sales"))
    assert (run.clean, run.set_aside) == (5, 2)
    assert {r.order_id: r.region for r in run.table.collect()} == {1: "East", 2: "East", 3: "East", 6: "West", 7: "West"}
    aside = {r.order_id: r.reason for r in spark.read.parquet(str(tmp_path / "sales" / "set_aside")).collect()}
    assert aside == {4: "conflicting", 5: "missing product"}
    again = cleaning.write_clean_sales(spark, run.table, str(tmp_path / "again"))
    assert sorted(again.table.collect()) == sorted(run.table.collect())


def test_circles_are_split_where_few_links_lead_across(spark):
    links = [pair for start in (0, 10, 20) for pair in combinations(range(start, start + 6), 2)] + [(0, 10), (20, 10), (10, 0), (99, 99)]
    found = circles.friend_groups(spark, spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    assert {r.user_id: r.group_id for r in found} == {u: u - u % 10 for u in [*range(6), *range(10, 16), *range(20, 26)]} | {99: 99}
    assert {r.user_id: (r.members, r.friends, r.friends_in_group) for r in found if r.user_id in (10, 99)} == {10: (6, 7, 5), 99: (1, 0, 0)}


def test_circles_broadcast_no_table_of_users(spark, monkeypatch, capsys):
    written = communities._kept

    def shown(session, df):
        df.explain()
        return written(session, df)

    monkeypatch.setattr(communities, "_kept", shown)
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4)], "a bigint, b bigint")
    communities.dense_groups(spark, edges, 2).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
