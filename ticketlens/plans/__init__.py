"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per table
(``tickets.parquet``, ``ticket_feed.parquet``, ``engineers.parquet``, ...).
Jobs that write a table put it in a new folder under the session's
``spark.checkpoint.dir`` and return the table read back.

Modules also hold reference SQL for DuckDB over the same tables, as
top-level constants named ``<JOB>_SQL``; the tests compare each job with it.
"""
