"""Named jobs.  Each takes a SparkSession and the folder holding the landed
tables (``<root>/<table>.parquet``) and returns a DataFrame; the ones whose
purpose is to produce a table also write it and return the written version.

Where a job's result can be stated in plain SQL, the module defines that SQL
as a constant next to the job (DuckDB dialect, over the landed tables
registered as views under their own names); the test suite runs both and
compares.
"""
