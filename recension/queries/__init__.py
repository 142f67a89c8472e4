"""Predefined queries that run every job and report against a directory of Parquet tables.

Each query takes `(spark, data_dir)`, returns a DataFrame and does not modify the directory. Each module has a
companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
