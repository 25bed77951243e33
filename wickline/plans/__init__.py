"""Predefined queries: each takes a SparkSession and a directory of tables and returns a DataFrame.

Each `*_sql` module holds the DuckDB reference queries for its sibling module, which the tests compare against.
"""
