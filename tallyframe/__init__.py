"""tallyframe: sales analytics, transaction rules and operational reports on Spark.

Every report is a plain DataFrame transformation (``DataFrame -> DataFrame``)
plus a small job function ``(spark, tables_dir) -> DataFrame`` that reads the
Parquet tables it needs from ``tables_dir`` and applies it.
"""

__version__ = "0.1.0"
