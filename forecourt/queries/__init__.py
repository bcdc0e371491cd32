"""Entry points for every job and report. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables of :mod:`forecourt.sources.tables` and is never modified.
Queries write any output to a new workspace under ``spark.checkpoint.dir``.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries for the tests.
"""
