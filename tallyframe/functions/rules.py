"""First-match-wins threshold rules, the core of the classification engine.

A rule is ``(comparison, threshold, label)``. Rules are tried in order and the
first one that holds gives the label; a null value matches no rule and takes the
default label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, object, str]

_COMPARISONS = {
    ">": lambda v, t: v > t,
    ">=": lambda v, t: v >= t,
    "<": lambda v, t: v < t,
    "<=": lambda v, t: v <= t,
    "=": lambda v, t: v == t,
    "==": lambda v, t: v == t,
}

# Final transaction rule: above 10,000 is HIGH, 2,000 to 10,000 inclusive is
# MEDIUM, everything else (including null and negative revenue) is LOW.
TRANSACTION_RULES: tuple[Rule, ...] = ((">", 10000, "HIGH"), (">=", 2000, "MEDIUM"))
TRANSACTION_DEFAULT = "LOW"

# Draft transaction rule: above 10,000 High, above 2,000 Medium, otherwise Low.
DRAFT_RULES: tuple[Rule, ...] = ((">", 10000, "High"), (">", 2000, "Medium"))
DRAFT_DEFAULT = "Low"

# Customer value segments by total revenue, both thresholds inclusive.
SEGMENT_RULES: tuple[Rule, ...] = ((">=", 20000, "HIGH_VALUE"), (">=", 10000, "MEDIUM_VALUE"))
SEGMENT_DEFAULT = "LOW_VALUE"

# Trend labels of a change: arrows U+2191, U+2193 and U+2192, each followed by a space.
TREND_RULES: tuple[Rule, ...] = ((">", 0, "↑ GROWTH"), ("<", 0, "↓ DECLINE"), ("=", 0, "→ STABLE"))
TREND_DEFAULT = "N/A"


def apply_rules(value: Column, rules: Sequence[Rule], default: str) -> Column:
    """Label ``value`` by the first matching rule, else ``default``."""
    if not rules:
        return F.lit(default)
    expr = None
    for comparison, threshold, label in rules:
        try:
            test = _COMPARISONS[comparison](value, F.lit(threshold))
        except KeyError:
            raise ValueError(f"unknown comparison {comparison!r}") from None
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(default))


def transaction_category(revenue: Column, high=10000, medium=2000) -> Column:
    """HIGH above ``high``; MEDIUM from ``medium`` to ``high`` inclusive; else LOW."""
    return apply_rules(revenue, ((">", high, "HIGH"), (">=", medium, "MEDIUM")), TRANSACTION_DEFAULT)


def draft_category(revenue: Column, high=10000, medium=2000) -> Column:
    """High above ``high``; Medium above ``medium``; else Low (2,000 exactly is Low)."""
    return apply_rules(revenue, ((">", high, "High"), (">", medium, "Medium")), DRAFT_DEFAULT)


def customer_segment(total: Column, high=20000, medium=10000) -> Column:
    """HIGH_VALUE at or above ``high``, MEDIUM_VALUE at or above ``medium``, else LOW_VALUE."""
    return apply_rules(
        total, ((">=", high, "HIGH_VALUE"), (">=", medium, "MEDIUM_VALUE")), SEGMENT_DEFAULT
    )


def trend_label(change: Column) -> Column:
    """GROWTH, DECLINE or STABLE by the sign of ``change``; N/A when it is null."""
    return apply_rules(change, TREND_RULES, TREND_DEFAULT)
