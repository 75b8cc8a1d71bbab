from __future__ import annotations

from pathlib import Path
import datetime as dt

from tallyframe.plans.banking.booking import book_entries, booked_ledger, quarantined_entries
from tallyframe.plans.catalog.merge import catalog_from_log, merge_catalog_changes
from tallyframe.plans.sales import incremental as inc

LINES = "order_id bigint, line_no int, order_date date, customer_id string, region string, product string, quantity int, price int, loaded_at timestamp"


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def _lines(spark):
    d = dt.date(2024, 3, 1)
    rows = [
        (1, 1, d, "C1", "East", "p", 2, 10, _t(1)),
        (1, 1, d, "C1", "East", "p", 2, 10, _t(1)),  # exact repeat
        (1, 2, d, "C1", "East", "q", 1, 5, _t(1)),
        (1, 2, d, "C1", "East", "q", 3, 5, _t(4)),  # re-sent later with another quantity
        (2, 1, d, "C2", "West", "p", 1, 10, _t(2)),
        (2, 1, d, "C2", "West", "p", 9, 10, _t(2)),  # conflicting versions at the same time
        (3, 1, None, None, None, None, None, None, _t(4)),
    ]
    return spark.createDataFrame(rows, LINES)


def _counting_reads(spark, rows, schema):
    """The rows as a table, and a counter of how many of them were read from it."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), schema), read


def _current(spark, log):
    return sorted(tuple(r) for r in inc.current_sales_lines(spark, log).collect())


def test_sales_upsert_is_split_and_rerun_independent(spark, tmp_path):
    lines = _lines(spark)
    whole = str(tmp_path / "whole")
    inc.merge_sales_batch(spark, lines, whole)
    split = str(tmp_path / "split")
    for day in (1, 2, 4):
        batch = lines.where(lines.loaded_at.cast("date") == dt.date(2024, 3, day))
        inc.merge_sales_batch(spark, batch, split)
        assert inc.merge_sales_batch(spark, batch, split) == 0
    got = _current(spark, whole)
    assert got == _current(spark, split)
    assert [(r[0], r[1], r[6]) for r in got] == [(1, 1, 2), (1, 2, 3), (3, 1, None)]
    assert sorted(r[0] for r in inc.quarantined_sales_keys(spark, whole).collect()) == [2, 2]


def test_daily_revenue_batches_add_up_and_reruns_change_nothing(spark, tmp_path):
    lines, folder = _lines(spark), str(tmp_path / "sales")
    # Load date 1 arrives in two deliveries, and the last two are applied again.
    parts = {
        "1a": (lines.line_no == 1) & (lines.loaded_at == _t(1)),
        "1b": (lines.line_no == 2) & (lines.loaded_at == _t(1)),
        "2": lines.loaded_at == _t(2),
        "4": lines.loaded_at == _t(4),
    }
    for name in ("1a", "1b", "2", "4", "1b", "4"):
        inc.apply_daily_revenue_batch(spark, lines.where(parts[name]), folder, name)
    got = {str(r[0]): (r[1], r[2], r[3]) for r in inc.daily_revenue_table(spark, folder).collect()}
    assert got == {"2024-03-01": (20 + 20 + 5 + 15 + 10 + 90, 6, _t(4)), "None": (None, 1, _t(4))}


LEDGER = "entry_id bigint, account_id string, booked_at timestamp, amount bigint, channel string, memo string"


def test_ledger_booking_is_idempotent_and_quarantines_conflicts(spark, tmp_path):
    rows = [
        (1, "A", _t(1), 100, "card", None),
        (2, "A", _t(2), -30, "atm", "cash"),
        (3, "B", _t(2), 7, "online", None),
        (3, "B", _t(2), 8, "online", None),
    ]
    log = str(tmp_path / "ledger")
    first = spark.createDataFrame(rows[:3], LEDGER)
    second = spark.createDataFrame(rows[1:], LEDGER)
    assert book_entries(spark, first, log) == 3
    assert book_entries(spark, second, log) == 1
    assert book_entries(spark, second, log) == 0
    assert sorted(r[0] for r in booked_ledger(spark, log).collect()) == [1, 2]
    assert sorted(r[3] for r in quarantined_entries(spark, log).collect()) == [7, 8]


PRODUCTS = "product_id bigint, product_name string, category string, list_price bigint, attrs string, updated_at timestamp, deleted boolean"


def test_catalog_merge_handles_insert_update_delete(spark, tmp_path):
    v1 = spark.createDataFrame([(1, "Lamp", "home", 10, None, _t(1), False), (2, "Desk", "home", 50, "{}", _t(1), False)], PRODUCTS)
    v2 = spark.createDataFrame([(1, "Lamp", "home", 12, None, _t(2), False), (2, "Desk", "home", 50, "{}", _t(3), True),
                                (3, "Chair", "home", 20, None, _t(3), False)], PRODUCTS)
    log = str(tmp_path / "catalog")
    merge_catalog_changes(spark, v2, log)
    merge_catalog_changes(spark, v1, log)
    merge_catalog_changes(spark, v2, log)
    got = sorted((r[0], r[3]) for r in catalog_from_log(spark, log).collect())
    assert got == [(1, 12), (3, 20)]


def test_merged_table_matches_log_view_and_reruns(spark, tmp_path):
    lines = _lines(spark)
    folder = str(tmp_path / "merged")
    for day in (1, 2, 4, 2, 1):
        inc.merge_sales_batch_into_table(spark, lines.where(lines.loaded_at.cast("date") == dt.date(2024, 3, day)), folder)
    far = spark.createDataFrame([(250_001, 1, dt.date(2024, 3, 5), "C9", "North", "p", 4, 1, _t(5))], LINES)
    inc.merge_sales_batch_into_table(spark, far, folder)
    got = sorted(tuple(r) for r in inc.current_sales_table(spark, folder).collect())
    assert got == _current(spark, inc.sales_folders(folder)["log"])
    assert [(r[0], r[1], r[6]) for r in got] == [(1, 1, 2), (1, 2, 3), (3, 1, None), (250_001, 1, 4)]


def test_booked_table_matches_log_view(spark, tmp_path):
    from tallyframe.plans.banking.booking import book_entries_into_table, booked_ledger_table

    rows = [
        (1, "A", _t(1), 100, "card", None),
        (2, "A", _t(2), -30, "atm", "cash"),
        (3, "B", _t(2), 7, "online", None),
        (3, "B", _t(2), 8, "online", None),
        (2_500_000, "B", _t(3), 1, "card", None),
    ]
    folder = str(tmp_path / "ledger")
    for part in (rows[:2], rows[1:4], rows[4:], rows[:2]):
        book_entries_into_table(spark, spark.createDataFrame(part, LEDGER), folder)
    assert sorted(r[0] for r in booked_ledger_table(spark, folder).collect()) == [1, 2, 2_500_000]


def test_catalog_table_keeps_deletions(spark, tmp_path):
    from tallyframe.plans.catalog.merge import catalog_table, merge_catalog_changes_into_table

    newer = spark.createDataFrame([(2, "Desk", "home", 50, "{}", _t(3), True), (1, "Lamp", "home", 12, None, _t(2), False)], PRODUCTS)
    older = spark.createDataFrame([(2, "Desk", "home", 40, "{}", _t(1), False), (300_000, "Rug", "home", 9, None, _t(1), False)], PRODUCTS)
    folder = str(tmp_path / "catalog")
    for batch in (newer, older, newer):
        merge_catalog_changes_into_table(spark, batch, folder)
    assert sorted((r[0], r[3]) for r in catalog_table(spark, folder).collect()) == [(1, 12), (300_000, 9)]


def test_one_file_for_each_range_of_orders(spark, tmp_path):
    # However many tasks a batch has, they do not each write a file into every range.
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = spark.range(600).selectExpr(
            "id * 500 AS order_id", "1 AS line_no", "date'2024-05-01' AS order_date", "'C1' AS customer_id", "'North' AS region",
            "'Lamp' AS product", "1 AS quantity", "2 AS price", "timestamp'2024-05-02 00:00:00' AS loaded_at",
        )
        inc.merge_sales_batch_into_table(spark, lines, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    for folder in inc.sales_folders(str(tmp_path)).values():
        assert len(list(Path(folder).glob("*/*.parquet"))) in (0, 3)
    assert inc.current_sales_table(spark, str(tmp_path)).count() == 600


def test_sales_merge_reads_its_batch_once(spark, tmp_path):
    rows = [tuple(r) for r in _lines(spark).collect()]
    rows += [(4, None, None, "C4", None, "p", 1, 1, _t(4)), (4, None, None, "C4", None, "p", 1, 1, _t(4))]
    folder = str(tmp_path)
    inc.merge_sales_batch_into_table(spark, spark.createDataFrame(rows[:3], LINES), folder)
    batch, read = _counting_reads(spark, rows, LINES)
    assert inc.merge_sales_batch_into_table(spark, batch, folder) == 5
    assert read.value == len(rows)
    got = {(r[0], r[1], r[6]) for r in inc.current_sales_table(spark, folder).collect()}
    assert got == {(1, 1, 2), (1, 2, 3), (3, 1, None), (4, None, 1)}
    inc.merge_sales_batch_into_table(spark, batch.limit(0), folder)
    assert inc.current_sales_table(spark, folder).count() == 4


def test_merge_leaves_a_cached_batch_cached(spark, tmp_path):
    batch = _lines(spark).select(*inc.LINE_COLUMNS).cache()
    inc.merge_sales_batch_into_table(spark, batch, str(tmp_path))
    assert batch.storageLevel.useMemory
    batch.unpersist()


def test_booking_reads_its_delivery_once(spark, tmp_path):
    from tallyframe.plans.banking.booking import book_entries_into_table, booked_ledger_table

    rows = [
        (1, "A", _t(1), 100, "card", None),
        (2, "A", _t(2), None, "atm", "cash"),
        (2, "A", _t(2), None, "atm", "cash"),  # exact repeat
        (3, "B", _t(2), 7, "online", None),
        (3, "B", _t(2), 7, "online", ""),  # another version: empty text is not null
    ]
    folder = str(tmp_path)
    book_entries_into_table(spark, spark.createDataFrame(rows[:1], LEDGER), folder)
    delivery, read = _counting_reads(spark, rows, LEDGER)
    assert book_entries_into_table(spark, delivery, folder) == 3
    assert read.value == len(rows)
    assert sorted(tuple(r) for r in booked_ledger_table(spark, folder).collect()) == rows[:2]
    assert book_entries_into_table(spark, delivery.limit(0), folder) == 0
    assert booked_ledger_table(spark, folder).count() == 2
