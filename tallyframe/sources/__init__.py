"""Reading and writing data: Parquet tables, CSV files matched by header, and
append-only change logs for idempotent incremental loads."""
