from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyframe.plans.banking import ledger as B


LEDGER_SCHEMA = "entry_id bigint, account_id string, booked_at timestamp, amount bigint, channel string, memo string"


def _ts(day, hour=12):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_audits_on_small_ledger(spark):
    entries = spark.createDataFrame(
        [
            (1, "A", _ts(5), 100, "card", None),
            (1, "A", _ts(5), 100, "card", None),
            (2, "A", _ts(6), -30, "atm", "x"),
            (3, "Z", _ts(7), 5, "online", None),
            (3, "Z", _ts(7), 6, "online", None),
            (4, "A", _ts(6), None, "branch", None),
        ],
        LEDGER_SCHEMA,
    )
    accounts = spark.createDataFrame(
        [("A", "C000000001", dt.date(2020, 1, 1), "open", "b1")],
        "account_id string, customer_id string, opened_on date, status string, branch string",
    )
    dups = {r[0]: tuple(r[1:]) for r in B.ledger_duplicate_entries(entries).collect()}
    assert dups == {1: (2, 1, False), 3: (2, 2, True)}
    orphans = B.ledger_orphan_entries(entries, accounts).collect()
    assert sorted(r["amount"] for r in orphans) == [5, 6]
    balances = B.account_balances(entries, accounts).collect()
    assert [(r["account_id"], r["entries"], r["balance"]) for r in balances] == [("A", 3, 70)]
    running = {r["entry_id"]: r["running_balance"] for r in B.ledger_running_balance(entries).collect()}
    assert running == {1: 100, 2: 70, 4: 70}
