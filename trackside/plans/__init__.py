"""Predefined queries over a directory of input tables. Each is a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent
DuckDB SQL, which the tests use as a reference.
"""
