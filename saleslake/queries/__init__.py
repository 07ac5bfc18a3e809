"""Predefined queries that run the jobs and reports on a directory of Parquet tables.

Each function takes `(spark, data_dir)` and returns a DataFrame with monetary values as doubles.
Jobs that write use a scratch directory and return their output as read back. Queries expressible
in SQL have a DuckDB equivalent in a constant next to the function, and the tests compare the two.
"""
