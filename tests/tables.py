"""Helpers for building small test tables."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallybook.sources import schemas
from tallybook.sources.schemas import SourceTable

SOURCE_TABLES = (
    schemas.PLANS,
    schemas.SUBSCRIPTIONS,
    schemas.REGIONS,
    schemas.CUSTOMER_NODES,
    schemas.TRANSACTIONS,
    schemas.WEEKLY_SALES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

day = date.fromisoformat


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``, allowing ISO date strings and omitted trailing nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_source(
    source_dir: Path, table: SourceTable, rows: Sequence[tuple], part: str = "all"
) -> None:
    """Write ``rows`` as a Parquet part file of a source table in ``source_dir``."""
    table_dir = source_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), table_dir / f"{part}.parquet")


def _to_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    columns = {}
    for position, field in enumerate(schema.split(", ")):
        name, data_type = field.split()
        values = [row[position] if position < len(row) else None for row in rows]
        if data_type == "date":
            values = [
                day(value) if isinstance(value, str) else value for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)
