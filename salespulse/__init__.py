"""Sales-performance analytics on Spark.

The package turns a warehouse fact of billed quantities and a few dimension tables into a daily
sales-performance report, and runs the data housekeeping around it (row-level scoping, region
resolution, roster import and sync, sign-in and activity log rules) as plain DataFrame jobs.

Sub-packages:

* ``sources``   – explicit schemas and readers for every input table, the warehouse extract.
* ``functions`` – column expressions: calendar periods, text cleaning, time parsing.
* ``operators`` – DataFrame -> DataFrame building blocks (report metrics, scoping, log rules, rosters).
* ``plans``     – jobs of the form ``job(spark, tables_dir, **params)`` that read the tables, run the
  operators and, where the job is a refresh, write its result.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
