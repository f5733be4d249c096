"""cartwheel: e-commerce clickstream analytics on Apache Spark.

The package validates and normalizes raw shop events, publishes them to a
message log, decodes and cleans the log, archives cleaned events by run date,
builds one behavioural profile and segment per customer, keeps the profiles
in a keyed store and reports on data quality, revenue and service health.
Every step is a DataFrame transformation built from Spark's own Column
expressions, so the same code runs in batch and in Structured Streaming.

Layout:

* ``functions``  - Column-level building blocks (time and number grammars,
  JSON message encoding).
* ``operators``  - DataFrame -> DataFrame steps (validation, normalization,
  cleaning, profiles, reports, health, approximate and learned analytics).
* ``sources`` / ``sinks`` - I/O at the edges: CSV files, the file-backed
  message log, the date-partitioned archive and the keyed profile store.
* ``plans``      - the runnable queries and jobs: functions of
  ``(spark, tables_dir)`` that read the named tables and return a DataFrame.
* ``streaming``  - Structured Streaming forms of the ingest, archive,
  profile, report and health jobs.
"""

__version__ = "0.1.0"
