"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write files use a new directory under ``spark.checkpoint.dir``; to choose the output
directory, call the job in :mod:`firmrisk.jobs` or :mod:`firmrisk.streaming` directly. The ``*_sql``
modules contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
