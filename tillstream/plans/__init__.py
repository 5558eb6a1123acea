"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and read their result
back from it. The ``sql`` directory holds DuckDB reference implementations of the exact queries.
"""
