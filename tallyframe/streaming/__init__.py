"""Structured Streaming pipelines: ingestion, continuous aggregates, hourly rollups
and continuous classification, all restartable from their checkpoints."""
