"""Predicates for filtering rows."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this allows Parquet predicate pushdown."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])
