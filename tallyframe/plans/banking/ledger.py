"""Bank ledger audits, balances and statements.

The *idempotent ledger* keeps one row per ``entry_id``: exact repeats count
once, and an entry id delivered with differing contents is excluded entirely
(it is a conflict to resolve, not a row to guess at). Amounts are in cents.

Running balances come from a distributed sort with per-partition running
sums, so a single very active account is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.timeparts import utc_month
from tallyframe.operators.dedup import conflicting_keys, duplicate_keys, single_version_rows
from tallyframe.operators.ranking import running_sums_within_groups
from tallyframe.sources.tables import read_table

LEDGER_COLUMNS = ("entry_id", "account_id", "booked_at", "amount", "channel", "memo")


def idempotent_ledger(entries: DataFrame) -> DataFrame:
    """One row per entry id; conflicting entry ids are left out."""
    return single_version_rows(entries.select(*LEDGER_COLUMNS), ["entry_id"])


def ledger_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Entry ids recorded more than once, with copies, distinct versions and a conflict flag."""
    dups = duplicate_keys(entries, ["entry_id"])
    return dups.select("entry_id", "copies", "versions", (F.col("versions") > 1).alias("conflicting"))


def ledger_conflicting_versions(entries: DataFrame) -> DataFrame:
    """Every distinct version of entry ids recorded with differing contents, with its copies."""
    ledger = entries.select(*LEDGER_COLUMNS)
    versions = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return versions.join(conflicting_keys(ledger, ["entry_id"]), "entry_id").select(
        *LEDGER_COLUMNS, "copies"
    )


def ledger_orphan_entries(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows (repeats included) whose account_id is not in ``accounts``."""
    known = accounts.select("account_id")
    return entries.join(known, "account_id", "left_anti").select(*entries.columns)


def account_balances(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance, entry count and last booking of every account (accounts without entries too)."""
    per_account = idempotent_ledger(entries).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").alias("balance"),
        F.max("booked_at").alias("last_booked_at"),
    )
    joined = accounts.select("account_id", "customer_id", "status").join(
        per_account, "account_id", "left"
    )
    return joined.select(
        "account_id",
        "customer_id",
        "status",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("balance", F.lit(0)).cast("bigint").alias("balance"),
        "last_booked_at",
    )


def ledger_running_balance(entries: DataFrame) -> DataFrame:
    """Every booked entry with its account's balance just after it.

    Order within an account is ``booked_at`` then ``entry_id``. Running sums
    come from a distributed sort (``running_sums_within_groups``), so an
    account holding a large share of all entries is summed by many tasks.
    """
    ledger = idempotent_ledger(entries)
    summed = running_sums_within_groups(
        ledger, ["account_id"], [F.asc("booked_at"), F.asc("entry_id")], "amount", "running_balance"
    )
    return summed.select(
        "entry_id",
        "account_id",
        "booked_at",
        "amount",
        F.coalesce("running_balance", F.lit(0)).cast("bigint").alias("running_balance"),
    )


def monthly_account_statement(entries: DataFrame) -> DataFrame:
    """Per account and month: entries, net amount and running total across months."""
    ledger = idempotent_ledger(entries)
    monthly = ledger.groupBy("account_id", utc_month("booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount")
    )
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.withColumn("running_total", F.sum("amount").over(so_far))


def dormant_accounts(
    accounts: DataFrame, entries: DataFrame, as_of: dt.datetime | str = "2025-01-01T00:00:00Z", days: int = 90
) -> DataFrame:
    """Open accounts with no ledger activity in the ``days`` days before ``as_of``."""
    as_of_col = F.to_timestamp(F.lit(str(as_of)))
    recent = entries.where(F.col("booked_at") < as_of_col).groupBy("account_id").agg(
        F.max("booked_at").alias("last_booked_at")
    )
    cutoff = F.timestamp_micros(F.unix_micros(as_of_col) - F.lit(int(days) * 86_400_000_000))
    open_accounts = accounts.where(F.col("status") == "open").select("account_id", "customer_id", "branch")
    return (
        open_accounts.join(recent, "account_id", "left")
        .where(F.col("last_booked_at").isNull() | (F.col("last_booked_at") < cutoff))
        .select("account_id", "customer_id", "branch", "last_booked_at")
    )


def channel_monthly_flows(entries: DataFrame) -> DataFrame:
    """Money in (credits) and out (debits) per channel and month."""
    ledger = idempotent_ledger(entries)
    amount = F.col("amount")
    flows = ledger.groupBy("channel", utc_month("booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("bigint").alias("credits"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast("bigint").alias("debits"),
    )
    return flows.withColumn("net", F.col("credits") + F.col("debits"))


# -------------------------------------------------------------- job wrappers


def _entries(spark, tables_dir):
    return read_table(spark, tables_dir, "ledger_entries")


def _accounts(spark, tables_dir):
    return read_table(spark, tables_dir, "accounts")


def ledger_duplicate_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_duplicate_entries(_entries(spark, tables_dir))


def ledger_orphan_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_orphan_entries(_entries(spark, tables_dir), _accounts(spark, tables_dir))


def account_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_balances(_entries(spark, tables_dir), _accounts(spark, tables_dir))


def ledger_running_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_running_balance(_entries(spark, tables_dir))


def monthly_account_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_account_statement(_entries(spark, tables_dir))


def dormant_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dormant_accounts(_accounts(spark, tables_dir), _entries(spark, tables_dir))


def channel_monthly_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_monthly_flows(_entries(spark, tables_dir))


def ledger_conflicting_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_conflicting_versions(_entries(spark, tables_dir))
