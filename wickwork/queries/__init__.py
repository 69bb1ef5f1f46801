"""Predefined queries over a data directory.

Every query takes a SparkSession and the directory containing the tables, and returns one DataFrame. The
directory is never modified: queries that run a job write to a new path under ``spark.checkpoint.dir``.

Each query module has a ``*_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
