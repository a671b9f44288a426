"""Predefined queries over a directory of input tables. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write output use `store_dir` if given, or a new directory under `spark.checkpoint.dir` otherwise.
Most have an independent reference implementation in DuckDB SQL, in `sql/<name>.sql`.
"""
