"""Generic DataFrame operators, parameterized by column name.

All operators assume that keys may be heavily skewed. Key, grouping and ordering columns are passed
as lists, even for a single column. Temporary columns are prefixed with an underscore, so input
column names should not start with one.
"""
