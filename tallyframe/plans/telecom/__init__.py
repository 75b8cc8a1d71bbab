"""Telecom call detail records: usage in time ranges, cell traffic and top contacts."""
