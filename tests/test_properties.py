from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.exact import percent_change
from tallyframe.plans.sales import reports as R

SALES = "order_id bigint, order_date date, customer_id string, region string, product string, quantity int, price int"


def _half_away(value: Fraction) -> Fraction:
    scaled = value * 100
    whole = scaled.numerator // scaled.denominator if scaled >= 0 else -((-scaled.numerator) // scaled.denominator)
    rest = abs(scaled - whole)
    if rest >= Fraction(1, 2):
        whole += 1 if scaled >= 0 else -1
    return Fraction(whole, 100)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=1, max_size=60))
def test_percent_change_rounds_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "change bigint, previous bigint")
    got = [r[0] for r in df.select(percent_change(F.col("change"), F.col("previous"))).collect()]
    for (change, previous), value in zip(pairs, got):
        if previous == 0:
            assert value is None
        else:
            assert value == float(_half_away(Fraction(change * 100, previous)))


rows = st.lists(
    st.tuples(
        st.integers(1, 30),
        st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 20))),
        st.one_of(st.none(), st.sampled_from(["C1", "C2", "C3", "c1 "])),
        st.one_of(st.none(), st.sampled_from(["East", "West", " east"])),
        st.one_of(st.none(), st.sampled_from(["Mouse", "Desk", "Lamp", "Pen"])),
        st.one_of(st.none(), st.integers(-3, 50)),
        st.one_of(st.none(), st.integers(0, 2_000_000_000)),
    ),
    min_size=0,
    max_size=40,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_totals_agree_and_survive_repartitioning(spark, data):
    sales = spark.createDataFrame(data, SALES)
    expected = sum(q * p for _, _, _, _, _, q, p in data if q is not None and p is not None)
    for frame, column in ((R.revenue_by_product(sales), "total_revenue"),
                          (R.revenue_by_customer_region(sales), "total_revenue"),
                          (R.daily_revenue(sales), "daily_revenue")):
        assert (frame.agg(F.sum(column)).first()[0] or 0) == expected
    assert (R.revenue_by_customer_region(sales).agg(F.sum("order_count")).first()[0] or 0) == len(data)
    shuffled = sales.repartition(3)
    assert R.top_products(sales).collect() == R.top_products(shuffled).collect()
    assert R.top_customer_per_region(sales).collect() == R.top_customer_per_region(shuffled).collect()
    assert R.revenue_trend(sales).collect() == R.revenue_trend(shuffled).collect()
