"""Predefined jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory of archive tables; see :mod:`clicksieve.sources.tables`. Each module
has a matching ``*_sql`` module with the DuckDB reference queries used by the tests.
"""
