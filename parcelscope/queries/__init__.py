"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse or a directory of raw Parquet tables. Given a warehouse, a query reads
the stored fact table; given raw tables, it derives only the fact columns it needs. The ``sql``
directory contains equivalent queries in plain SQL.
"""
