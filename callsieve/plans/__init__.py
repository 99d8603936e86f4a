"""Batch jobs. Each takes ``(spark, data_dir, workspace=None)`` and returns its result.

Each ``x_sql`` module holds the DuckDB reference queries used to test the jobs in ``x``.
"""
