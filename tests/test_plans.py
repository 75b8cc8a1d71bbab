from __future__ import annotations

import contextlib
import io
import os

import pytest

from tallyframe.plans.rules import engine as E
from tallyframe.plans.sales import reports as R
from tallyframe.plans.sales import tables as ST
from tallyframe.plans.telecom import calls as T


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_rankings_limit_before_the_shuffle(spark, tables):
    for job in (R.top_products_job, R.top_customers_with_ties_job, R.top_products_per_region_job):
        text = plan_text(job(spark, tables))
        assert text.count("WindowGroupLimit") >= 2, job.__name__


def test_classification_is_one_narrow_stage(spark, tables):
    text = plan_text(E.classify_transactions_draft_job(spark, tables))
    assert "Exchange" not in text
    assert "ReadSchema: struct<transaction_id:string,price:string,quantity:string>" in text


def test_no_python_in_plans(spark, tables):
    jobs = [R.top_products_job, R.revenue_trend_job, E.batch_classification_report_job,
            T.hourly_call_volume_by_cell_job, R.products_bought_together_job]
    for job in jobs:
        text = plan_text(job(spark, tables))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_time_range_filter_reaches_the_scan(spark, tables):
    text = plan_text(T.subscriber_usage_in_range_job(spark, tables))
    assert "PushedFilters: [IsNotNull(started_at), GreaterThanOrEqual(started_at" in text


def test_analytics_report_scans_sales_once(spark, tables):
    text = plan_text(ST.shared_aggregates(R.read_sales(spark, tables)))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1 and "Expand" in text
