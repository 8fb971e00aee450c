"""Predefined queries, each taking a Spark session and a data directory.

The data directory contains the tables defined in ``sources.tables``. Queries that write output use
a new directory under ``spark.checkpoint.dir``; call the jobs and operators directly to choose the
paths. Each ``*_sql`` module defines equivalent DuckDB SQL, and the tests compare the results.
"""
