"""Marketplace jobs, with one package per layer or subject area.

In each package, `queries` contains the entry points, which take a Spark session and a data
directory, and `sql` contains the equivalent DuckDB queries that the tests use as a reference. The
other modules implement the logic on DataFrames and paths supplied by the caller.

Entry points that write tables also take a `root` directory, so a later call can resume from the
state of an earlier one. If it is omitted, a new directory is used under `spark.checkpoint.dir`.
"""
