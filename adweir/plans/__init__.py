"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write use their own scratch store and never modify the dataset. The ``*_sql``
modules define equivalent DuckDB queries, and the tests compare the results.
"""
