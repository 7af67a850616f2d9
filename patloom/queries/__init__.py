"""Ready-to-run queries over a directory of raw Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it in a scratch directory
and return its output; call the job directly to choose the output location.

Each module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL. These share no logic
with the Spark code, and the tests compare the results of the two.
"""
