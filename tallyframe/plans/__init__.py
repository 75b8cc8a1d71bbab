"""Reports by business area, each a DataFrame transformation plus a job function
``(spark, tables_dir)`` that reads the tables it needs."""
