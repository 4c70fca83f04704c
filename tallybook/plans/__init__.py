"""Business analyses, organized as one package per domain.

In each package, the analyses are functions that take DataFrames and return a DataFrame. ``queries``
runs them on a directory of source tables, and ``sql`` holds the reference DuckDB queries that the
tests compare them against.
"""
