"""Predefined queries. Each takes a SparkSession and `sf_dir`, the directory of a forum's tables.

Queries write to a new scratch directory under `spark.checkpoint.dir`, so calls are isolated from
each other. To persist results across runs, call the jobs in `plans` and `streaming` with an output
directory.

Each module has a matching `*_sql` module with independent DuckDB SQL reference implementations of
the queries that can be expressed in SQL. The tests compare the two.
"""
