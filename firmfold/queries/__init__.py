"""Predefined jobs and reports over a directory of company tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data accept a directory
as a third argument, defaulting to a new one under ``spark.checkpoint.dir``. Each topic's ``*_sql``
module provides equivalent DuckDB SQL, used as the reference in tests.
"""
