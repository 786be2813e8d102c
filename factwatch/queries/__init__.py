"""Predefined queries over a directory of advertising tables, each taking `(spark, data_dir)`.

Each query runs one job or check with fixed dates and names and returns the result. Jobs that write
tables get a new directory under `spark.checkpoint.dir`. Queries that can be expressed in SQL are
paired with a reference DuckDB statement, and the tests compare the two results.
"""
