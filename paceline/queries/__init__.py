"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Each module has a matching
``*_sql`` module with DuckDB reference queries; the tests check that their results match.
"""
