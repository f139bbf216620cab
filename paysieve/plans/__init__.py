"""Batch jobs.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. A job that publishes
files also takes ``output_dir``; without one it writes to a new folder in the shared workspace.

Each ``*_sql`` module reimplements the jobs of the matching module in plain DuckDB SQL. The jobs
never run that SQL: it is an independent reference implementation used by the tests.
"""
