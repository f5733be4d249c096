"""Runnable queries and jobs.

Every query is a function of ``(spark, tables_dir)``: it reads the named
tables from ``tables_dir`` (``<tables_dir>/<name>.parquet``), pins the session
to UTC and returns a lazy DataFrame. Jobs that write (ingest, processing,
stores) take their input and output locations as arguments.
"""
