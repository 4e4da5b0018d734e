"""Predefined jobs that run on a directory of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take an
``output_dir``, which defaults to a new scratch directory. Each job module has a companion ``_sql``
module with equivalent DuckDB queries, used as the reference implementation in tests.
"""
