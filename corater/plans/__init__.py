"""Batch jobs.

Functions that take `(spark, data_dir)` run a job on the service's tables in that directory, write any output
to scratch space and return the result. Functions that take paths do the same work on caller-supplied inputs
and outputs. Each `*_sql` module expresses the results of its sibling module in plain SQL for DuckDB.
"""
