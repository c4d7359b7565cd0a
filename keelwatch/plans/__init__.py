"""Predefined queries: functions of ``(spark, data_dir)`` that read the input tables and return a DataFrame.

Queries that write output also take an ``output_dir``, which defaults to a new directory under the
cluster's shared directory. Where a query can be expressed in SQL, an adjacent constant holds a DuckDB
reference query, written for readability rather than scale, and the tests compare the two results.
"""
