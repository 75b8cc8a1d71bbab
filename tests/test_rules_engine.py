from __future__ import annotations

import os
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tallyframe.functions import parsing
from tallyframe.functions.parsing import parse_transactions
from tallyframe.plans.rules import engine as E
from tallyframe.sources.csv_files import read_csv_by_header, write_csv

JOBS = [
    ("classify_transactions_draft", E.classify_transactions_draft_job, False),
    ("classification_summary", E.classification_summary_job, False),
    ("category_distribution", E.category_distribution_job, True),
    ("formatted_summary", E.formatted_summary_job, False),
    ("transaction_audit_lines", E.transaction_audit_lines_job, False),
    ("transaction_latest_version", E.transaction_latest_version_job, False),
    ("batch_classification_report", E.batch_classification_report_job, False),
    ("transaction_rejections", E.transaction_rejections_job, False),
]

SAMPLE_CSV = "transaction_id,price,quantity\nT5001,1500,2\nT5002,500,10\nT5003,12000,1\nT5004,1500,5\nT5005,12000,3"


def test_sample_file_round_trip(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "transactions.csv").write_text(SAMPLE_CSV)
    run = E.classify_csv_files(spark, str(src), str(tmp_path / "out"))
    rows = sorted(tuple(r) for r in run.rows.collect())
    assert rows == [
        ("T5001", Decimal("3000.00"), "MEDIUM"),
        ("T5002", Decimal("5000.00"), "MEDIUM"),
        ("T5003", Decimal("12000.00"), "HIGH"),
        ("T5004", Decimal("7500.00"), "MEDIUM"),
        ("T5005", Decimal("36000.00"), "HIGH"),
    ]
    assert run.processed == 5 and run.rejected == 0
    assert run.total_revenue == Decimal("63500.00")
    summary = E.classification_summary(run.rows).collect()[0]
    assert summary["total_transactions"] == 5 and summary["average_revenue"] == 12700.0
    formatted = E.formatted_summary(run.rows).collect()[0]
    assert (formatted["total_revenue"], formatted["average_revenue"]) == ("63,500.00", "12,700.00")
    dist = [tuple(r) for r in E.category_distribution(run.rows).collect()]
    assert dist == [("MEDIUM", 3), ("HIGH", 2)]


def test_columns_matched_by_header_name(spark, tmp_path):
    src = tmp_path / "mixed"
    src.mkdir()
    (src / "a.csv").write_text("transaction_id,price,quantity\nA1,100,3\n")
    (src / "b.csv").write_text("quantity,extra,transaction_id,price\n4,x,B1,NA\n2,y,B2,1000\n")
    got = sorted(tuple(r) for r in E.read_transactions_csv(spark, str(src)).collect())
    assert got == [("A1", Decimal("100.00"), 3), ("B1", None, 4), ("B2", Decimal("1000.00"), 2)]


def test_rule_boundaries(spark):
    raw = spark.createDataFrame(
        [(f"T{v}", str(v), "1") for v in (1999, 2000, 2001, 10000, 10001)],
        "transaction_id string, price string, quantity string",
    )
    final = dict((r[0], r[2]) for r in E.classify_transactions(raw).collect())
    draft = dict((r[0], r[2]) for r in E.classify_transactions_draft(raw).collect())
    assert [final[f"T{v}"] for v in (1999, 2000, 2001, 10000, 10001)] == [
        "LOW", "MEDIUM", "MEDIUM", "MEDIUM", "HIGH"
    ]
    assert [draft[f"T{v}"] for v in (1999, 2000, 2001, 10000, 10001)] == [
        "Low", "Low", "Medium", "Medium", "High"
    ]


def test_parsing_of_dirty_fields(spark):
    cases = [
        ("ok", " 12.5\t", "2", None, Decimal("25.00")),
        ("na", "NA", "3", None, None),
        ("nan", "nan", " ", None, None),
        ("neg", "-5", "1", None, Decimal("-5.00")),
        ("comma", "1,500", "1", "price", None),
        ("dollar", "$300", "1", "price", None),
        ("letter", "12O0", "1", "price", None),
        ("fullwidth", "１２", "1", "price", None),
        ("three_dec", "1.234", "1", "price", None),
        ("word_qty", "10", "two", "quantity", None),
        ("pcs_qty", "10", "3 pcs", "quantity", None),
        ("null_qty", "10", None, None, None),
    ]
    raw = spark.createDataFrame(
        [(c[0], c[1], c[2]) for c in cases], "transaction_id string, price string, quantity string"
    )
    got = {r["transaction_id"]: (r["failed_column"], r["revenue"]) for r in parse_transactions(raw).collect()}
    for tid, _, _, failed, revenue in cases:
        assert got[tid] == (failed, revenue), tid
    labels = {r[0]: r[2] for r in E.classify_transactions(raw).collect()}
    assert labels["neg"] == "LOW" and labels["na"] == "LOW"


def test_audit_line_format(spark):
    raw = spark.createDataFrame(
        [("T5001", "1500", "2"), ("T9", "1234.5", "-1"), ("T0", "NA", "1")],
        "transaction_id string, price string, quantity string",
    )
    lines = {r[0]: r[1] for r in E.transaction_audit_lines(raw).collect()}
    assert lines["T5001"] == "Transaction T5001: Revenue=3,000 → Category=Medium"
    assert lines["T9"] == "Transaction T9: Revenue=-1,234.50 → Category=Low"
    assert lines["T0"] == "Transaction T0: Revenue=null → Category=Low"


def test_empty_summary(spark):
    raw = spark.createDataFrame([], "transaction_id string, price string, quantity string")
    row = E.classification_summary(E.classify_transactions(raw)).collect()[0]
    assert (row["total_transactions"], row["total_revenue"], row["average_revenue"]) == (
        0, Decimal("0.00"), None
    )


def test_rewrite_replaces_output_and_quarantines_bad_rows(spark, tmp_path):
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir()
    second.mkdir()
    (first / "a.csv").write_text("transaction_id,price,quantity\nT1,100,1\nT2,200,1\n")
    # made-up dirty rows for the test
    (second / "b.csv").write_text('transaction_id,price,quantity\nT3,"1,500",2\nT4,300,two\nT5,12.5,4\n')
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    E.classify_csv_files(spark, str(first), out)
    run = E.classify_csv_files(spark, str(second), out, quarantine_path=bad)
    assert [tuple(r) for r in run.rows.collect()] == [("T5", Decimal("50.00"), "LOW")]
    assert (run.processed, run.rejected) == (1, 2)
    rejected = sorted(tuple(r) for r in spark.read.parquet(bad).collect())
    assert rejected == [("T3", "price", "1,500", "2"), ("T4", "quantity", "300", "two")]


def test_file_without_header_is_an_error(spark, tmp_path):
    src = tmp_path / "nohead"
    src.mkdir()
    (src / "a.csv").write_text("transaction_id,price,quantity\nA1,100,3\n")
    (src / "b.csv").write_text("B1,5,5\n")
    with pytest.raises(ValueError, match="no header"):
        E.read_transactions_csv(spark, str(src))


def test_line_break_is_invalid_and_mean_is_exact(spark):
    rows = spark.createDataFrame([("12\n", "1"), ("12", "1\n"), ("12", "1")], "price string, quantity string")
    price, quantity = parsing.clean_field(F.col("price")), parsing.clean_field(F.col("quantity"))
    whole = price.rlike(parsing.PRICE_PATTERN) & quantity.rlike(parsing.QUANTITY_PATTERN)
    assert rows.where(whole).count() == 1
    revenues = spark.sql("SELECT explode(array(0.01, 0.00, 0.00)) AS r").select(F.col("r").cast("decimal(38,2)").alias("revenue"))
    assert abs(E.classification_summary(revenues).first().average_revenue - 0.01 / 3) < 1e-12
    assert E.classification_summary(revenues.limit(0)).first().average_revenue is None


def test_quoted_and_padded_values_survive_a_round_trip(spark, tmp_path):
    values = ['A "x", y', " B1 ", "plain", '"', "a,b"]
    write_csv(spark.createDataFrame([(v, "1") for v in values], "transaction_id string, price string"), str(tmp_path / "out"))
    back = read_csv_by_header(spark, str(tmp_path / "out"), ["price", "transaction_id"])
    assert sorted(r.transaction_id for r in back.collect()) == sorted(values)
