"""Preparation of language-model training data: filters, deduplication, scoring and tokenisation."""
