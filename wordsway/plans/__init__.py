"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables described in :mod:`wordsway.sources.tables`. Jobs that write data
use a new directory under ``spark.checkpoint.dir``. Batch jobs also accept an ``output`` directory,
where they overwrite only their own reports and tables. If a job can be expressed in SQL, its
DuckDB reference query is in the matching ``_sql`` module, and the tests compare the two results.
"""
