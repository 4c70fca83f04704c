"""Read source tables with their declared schemas.

A source directory holds ``<table>.parquet`` for each table, as a single file or a directory.
"""

from collections.abc import Hashable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StructType

from tallybook.sources.files import FileSystem, join_path
from tallybook.sources.schemas import SourceTable


class SourceError(Exception):
    """Raised when a source table is missing or does not match its declared schema."""


def table_path(source_dir: str, table: SourceTable) -> str:
    """Return the path of ``table`` under ``source_dir``."""
    return join_path(source_dir, f"{table.name}.parquet")


def read_table(spark: SparkSession, source_dir: str, table: SourceTable) -> DataFrame:
    """Read a source table, or raise :class:`SourceError` if it does not match its schema."""
    return read_tables(spark, source_dir, table)[0]


def read_tables(
    spark: SparkSession, source_dir: str, *tables: SourceTable
) -> list[DataFrame]:
    """Read source tables, validating them first because Spark reads a missing column as null."""
    require_tables(spark, source_dir, *tables)
    return [
        spark.read.schema(t.schema).parquet(table_path(source_dir, t)) for t in tables
    ]


def read_stream(
    spark: SparkSession, source_dir: str, table: SourceTable, max_batch_bytes: int
) -> DataFrame:
    """Read a source table as a file stream, with at least one file per micro-batch."""
    require_tables(spark, source_dir, table, need_files=False)
    path = table_path(source_dir, table)
    if FileSystem(spark, path).is_file(path):
        # The file stream source accepts a directory or glob pattern, but not a single file path.
        path = join_path(source_dir, f"{{{table.name}}}.parquet")
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def require_tables(
    spark: SparkSession, source_dir: str, *tables: SourceTable, need_files: bool = True
) -> None:
    """Validate tables, raising one :class:`SourceError` for all missing tables and schema errors.

    Set ``need_files=False`` to allow empty table directories, such as when a stream first starts.
    """
    fs, errors = FileSystem(spark, source_dir), []
    for table in tables:
        path = table_path(source_dir, table)
        if fs.exists(path):
            errors += _validate_table(spark, path, fs.version(path), table, need_files)
        else:
            errors.append(f"table {table.name} is missing")
    if errors:
        raise SourceError(f"Unusable sources in {source_dir}: {'; '.join(errors)}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_columns).filter(F.lit(False))


@lru_cache(maxsize=256)
def _validate_table(
    spark: SparkSession,
    path: str,
    version: Hashable,
    table: SourceTable,
    need_files: bool,
) -> list[str]:
    """Return schema errors, cached per ``version`` as reading a Parquet footer runs a Spark job."""
    try:
        actual_types = {
            field.name: field.dataType for field in spark.read.parquet(path).schema
        }
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return [f"table {table.name} has no Parquet files"] if need_files else []
    errors = []
    for field in StructType.fromDDL(table.schema):
        column_label = f"column {table.name}.{field.name}"
        if field.name not in actual_types:
            errors.append(f"{column_label} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{column_label} is {actual}, not {expected}")
    return errors


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (
        isinstance(actual, IntegralType) and expected == LongType()
    )
