"""Parsing raw transaction CSV fields into typed values.

A field is trimmed of spaces and tabs. Null, empty text and the usual missing
markers (NA, N/A, NaN, null in any case) mean "missing". Otherwise a price must
be an optional minus, ASCII digits and at most two decimals, and a quantity an
optional minus and ASCII digits; anything else makes the row invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for a missing value, compared after lower-casing.
MISSING_TOKENS = ("", "na", "n/a", "nan", "null")
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
QUANTITY_PATTERN = r"^-?[0-9]+\z"
PRICE_TYPE = "decimal(20,2)"
REVENUE_TYPE = "decimal(38,2)"


def clean_field(raw: Column) -> Column:
    """The field with surrounding spaces and tabs removed."""
    return F.btrim(raw, F.lit(" \t"))


def is_missing(cleaned: Column) -> Column:
    return cleaned.isNull() | F.lower(cleaned).isin(*MISSING_TOKENS)


def parse_transactions(df: DataFrame, price: str = "price", quantity: str = "quantity") -> DataFrame:
    """Add typed ``price``, ``quantity``, ``revenue`` and the ``failed_column``.

    The raw text stays in ``raw_price`` and ``raw_quantity``. ``failed_column`` is
    null for a valid row, else the first column that did not parse. A value that
    matches the pattern but does not fit its type also fails.
    """
    raw_p, raw_q = F.col(price).cast("string"), F.col(quantity).cast("string")
    p, q = clean_field(raw_p), clean_field(raw_q)
    p_missing, q_missing = is_missing(p), is_missing(q)
    p_value = F.when(~p_missing & p.rlike(PRICE_PATTERN), p.try_cast(PRICE_TYPE))
    q_value = F.when(~q_missing & q.rlike(QUANTITY_PATTERN), q.try_cast("bigint"))
    revenue = F.try_multiply(p_value, q_value.cast("decimal(19,0)")).cast(REVENUE_TYPE)
    failed = (
        F.when(~p_missing & p_value.isNull(), F.lit("price"))
        .when(~q_missing & q_value.isNull(), F.lit("quantity"))
        .when(p_value.isNotNull() & q_value.isNotNull() & revenue.isNull(), F.lit("revenue"))
    )
    others = [F.col(c) for c in df.columns if c not in (price, quantity)]
    return df.select(
        *others,
        raw_p.alias("raw_price"),
        raw_q.alias("raw_quantity"),
        p_value.alias("price"),
        q_value.alias("quantity"),
        revenue.alias("revenue"),
        failed.alias("failed_column"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("failed_column").isNull())


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined rows: the failing column and the raw text of both fields."""
    return parsed.where(F.col("failed_column").isNotNull())
