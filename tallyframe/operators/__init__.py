"""Reusable DataFrame operators: ranking and top-k, row windows, duplicate audits,
latest-version selection, hot-key-safe numbering and graph algorithms."""
