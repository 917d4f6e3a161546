"""Predefined reports over a data folder. Each is a function ``(spark, folder) -> DataFrame``.

A report selects its input table and parameters and delegates to the operators. The ``*_sql`` modules provide
equivalent DuckDB queries, where SQL can express them, as reference implementations for the tests.
"""
