"""Ready-made jobs.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<folder>/<table>.parquet``, and returns a DataFrame.  Where a job's result
can be stated in SQL, the module carries that statement as a constant named
for what it computes; it is written for DuckDB over views named after the
tables and serves as an independent check.
"""
