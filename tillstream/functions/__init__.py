"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one for use in ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``. The expressions use only built-in functions, and their
results are independent of the session time zone and ANSI mode.
"""
