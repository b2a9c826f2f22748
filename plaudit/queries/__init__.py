"""Predefined analytical queries over a data directory.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. The directory holds the
Parquet tables described in :mod:`plaudit.sources.tables`. A query that writes files puts them in a
new directory under ``spark.checkpoint.dir``; call the job in :mod:`plaudit.plans` or
:mod:`plaudit.streaming` to choose the output path.

The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
