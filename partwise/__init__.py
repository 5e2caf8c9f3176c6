"""partwise: date-partitioned table loads, readiness gates and run history on Spark.

The package is organised by what each part does:

* ``functions``  Column expressions for partition keys and calendar dates.
* ``sources``    Declared schemas and readers for the input and control tables.
* ``plans``      Load windows and the job dependency graph, as DataFrames.
* ``operators``  Table loads (first load, overwrite, backfill ...), the shipped
                 relational workloads, readiness checks and run-history analytics.
* ``streaming``  Structured Streaming variants of the ingest and monitoring jobs.
* ``jobs``       Ready-made jobs over a folder of input tables, one function each.
"""

__version__ = "0.1.0"
