"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables or models use a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
