"""The transaction rules engine.

Raw transaction records (text ``price`` and ``quantity``) are parsed, their
revenue computed exactly as ``price × quantity`` and labelled by first-match
threshold rules: HIGH above 10,000, MEDIUM from 2,000 to 10,000, LOW otherwise
(the draft rule: High / Medium / Low with 2,000 itself Low). Invalid rows are
set aside with the column that failed, never silently dropped.

Everything is a narrow, row-wise projection until the summaries, which are
single decomposable aggregates; no step shuffles the rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.exact import rounded_mean_cents
from tallyframe.functions.formatting import audit_line, format_amount
from tallyframe.functions.parsing import REVENUE_TYPE, parse_transactions, rejected_rows, valid_rows
from tallyframe.functions.rules import draft_category, transaction_category
from tallyframe.operators.dedup import latest_per_key
from tallyframe.sources.csv_files import csv_reader, read_csv_by_header, write_csv
from tallyframe.sources.tables import read_table

FEED_TABLE = "txn_feed"
CSV_COLUMNS = ("transaction_id", "price", "quantity")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_TABLE)


def classify(
    parsed_valid: DataFrame,
    rule: Callable[[Column], Column] = transaction_category,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``transaction_id, revenue, category`` (plus ``keep`` columns) for valid parsed rows."""
    return parsed_valid.select(
        "transaction_id", "revenue", rule(F.col("revenue")).alias("category"), *keep
    )


def classify_transactions(raw: DataFrame, rule=transaction_category, keep=()) -> DataFrame:
    """Parse raw records and label every valid one; invalid rows are left out."""
    return classify(valid_rows(parse_transactions(raw)), rule, keep)


def classify_transactions_draft(raw: DataFrame) -> DataFrame:
    """The draft rule: High above 10,000, Medium above 2,000, otherwise Low."""
    return classify_transactions(raw, draft_category)


def summary_columns(revenue: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum(revenue), F.lit(0).cast(REVENUE_TYPE)).cast(REVENUE_TYPE).alias("total_revenue"),
        (F.sum(revenue).cast("double") / F.nullif(F.count(revenue), F.lit(0))).alias("average_revenue"),
    ]


def classification_summary(classified: DataFrame) -> DataFrame:
    """One row: how many rows, their total revenue (0 if none) and mean revenue (null if none)."""
    return classified.agg(*summary_columns(F.col("revenue")))


def category_distribution(classified: DataFrame) -> DataFrame:
    """Rows per category, most frequent first, then by category."""
    return (
        classified.groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("category"))
    )


def formatted_summary(classified: DataFrame) -> DataFrame:
    """The printed summary: count, and total and mean revenue as ``63,500.00`` text."""
    totals = classified.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast(REVENUE_TYPE)).alias("total"),
        F.count("revenue").alias("counted"),
    )
    mean = F.when(F.col("counted") > 0, rounded_mean_cents(F.col("total"), F.col("counted")))
    return totals.select(
        "total_transactions",
        format_amount(F.col("total"), 2).alias("total_revenue"),
        format_amount(mean, 2).alias("average_revenue"),
    )


def transaction_audit_lines(raw: DataFrame) -> DataFrame:
    """One readable line per valid transaction with its revenue and draft category."""
    drafted = classify_transactions_draft(raw)
    return drafted.select(
        "transaction_id",
        audit_line(F.col("transaction_id"), F.col("revenue"), F.col("category")).alias("audit_line"),
    )


def transaction_latest_version(raw: DataFrame) -> DataFrame:
    """Current label of each transaction from its most recently received row.

    When the latest row does not parse, the transaction is quarantined rather
    than falling back to an older version.
    """
    latest = latest_per_key(raw, ["transaction_id"], "received_at")
    parsed = parse_transactions(latest)
    return valid_rows(parsed).select(
        "transaction_id",
        "received_at",
        "revenue",
        transaction_category(F.col("revenue")).alias("category"),
    )


def batch_classification_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, rejected rows, rows per category and revenue."""
    parsed = parse_transactions(raw)
    valid = F.col("failed_column").isNull()
    category = transaction_category(F.col("revenue"))
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(valid & (category == "HIGH")).alias("high"),
        F.count_if(valid & (category == "MEDIUM")).alias("medium"),
        F.count_if(valid & (category == "LOW")).alias("low"),
        F.coalesce(
            F.sum(F.when(valid, F.col("revenue"))), F.lit(0).cast(REVENUE_TYPE)
        ).cast(REVENUE_TYPE).alias("total_revenue"),
    )


def transaction_rejections(raw: DataFrame) -> DataFrame:
    """Rows that did not parse, per source file, with the failing column and raw text."""
    return rejected_rows(parse_transactions(raw)).select(
        "transaction_id", "source_file", "received_at", "failed_column", "raw_price", "raw_quantity"
    )


# ------------------------------------------------------------ CSV pipeline


@dataclass
class ClassificationRun:
    """Outcome of one file-to-file run: the written rows and the reported totals."""

    rows: DataFrame
    processed: int
    total_revenue: object
    rejected: int


def read_transactions_csv(spark: SparkSession, paths, quarantine_path: str | None = None) -> DataFrame:
    """Typed ``transaction_id, price, quantity`` from CSV files, matched by header name.

    Rows that do not parse are written to ``quarantine_path`` (if given) with the
    failing column and the raw text of both fields.
    """
    raw = read_csv_by_header(spark, paths, CSV_COLUMNS)
    parsed = parse_transactions(raw)
    if quarantine_path:
        rejected_rows(parsed).select(
            "transaction_id", "failed_column", "raw_price", "raw_quantity"
        ).write.mode("overwrite").parquet(quarantine_path)
    return valid_rows(parsed).select("transaction_id", "price", "quantity")


def classify_csv_files(
    spark: SparkSession, paths, output_path: str, quarantine_path: str | None = None
) -> ClassificationRun:
    """Read transaction CSV files, label them and write ``transaction_id, revenue, category`` CSV.

    The output folder is replaced. The processed and rejected counts and the
    total revenue are gathered by an observation during the write itself, so
    the input is read once (twice when a quarantine folder is asked for).
    """
    raw = read_csv_by_header(spark, paths, CSV_COLUMNS)
    parsed = parse_transactions(raw)
    if quarantine_path:
        rejected_rows(parsed).select(
            "transaction_id", "failed_column", "raw_price", "raw_quantity"
        ).write.mode("overwrite").parquet(quarantine_path)
    valid = F.col("failed_column").isNull()
    observation = Observation("classification")
    observed = parsed.observe(
        observation,
        F.count_if(valid).alias("processed"),
        F.count_if(~valid).alias("rejected"),
        F.coalesce(F.sum(F.when(valid, F.col("revenue"))), F.lit(0).cast(REVENUE_TYPE)).alias(
            "total_revenue"
        ),
    )
    write_csv(classify(valid_rows(observed)), output_path)
    report = observation.get
    written = f"transaction_id string, revenue {REVENUE_TYPE}, category string"
    rows = csv_reader(spark).schema(written).csv(output_path)
    return ClassificationRun(
        rows, int(report["processed"]), report["total_revenue"], int(report["rejected"])
    )


# -------------------------------------------------------------- job wrappers


def classify_transactions_draft_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_transactions_draft(read_feed(spark, tables_dir))


def classification_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_summary(classify_transactions(read_feed(spark, tables_dir)))


def category_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_distribution(classify_transactions(read_feed(spark, tables_dir)))


def formatted_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return formatted_summary(classify_transactions(read_feed(spark, tables_dir)))


def transaction_audit_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_audit_lines(read_feed(spark, tables_dir))


def transaction_latest_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_latest_version(read_feed(spark, tables_dir))


def batch_classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_classification_report(read_feed(spark, tables_dir))


def transaction_rejections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_rejections(read_feed(spark, tables_dir))
