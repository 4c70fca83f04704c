"""Write validated rows to separate accepted and quarantine partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.sources.files import join_path
from tallybook.sources.writers import publish

# The ``status`` of a row that passed validation.
ACCEPTED = "accepted"

_AREA_COLUMN = "area"
_QUARANTINE = "quarantine"


def publish_with_quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Write rows to :func:`accepted_path` or :func:`quarantine_path` according to ``status``.

    Both partitions are written in a single pass and published atomically, so each row lands in
    exactly one. Empty partitions are not created. Returns all rows, read back from storage.
    """
    partition_expr = F.when(F.col("status") == ACCEPTED, ACCEPTED).otherwise(
        _QUARANTINE
    )
    return publish(
        validated_df.withColumn(_AREA_COLUMN, partition_expr),
        path,
        partition_by=[_AREA_COLUMN],
    ).drop(_AREA_COLUMN)


def accepted_path(path: str) -> str:
    """Return the Parquet path for accepted rows."""
    return join_path(path, f"{_AREA_COLUMN}={ACCEPTED}")


def quarantine_path(path: str) -> str:
    """Return the Parquet path for quarantined rows, whose ``status`` is the rejection reason."""
    return join_path(path, f"{_AREA_COLUMN}={_QUARANTINE}")
