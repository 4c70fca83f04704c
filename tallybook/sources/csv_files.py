"""CSV reader and writer that round-trip values losslessly.

The dialect is RFC 4180 with a header: quotes are escaped by doubling, backslashes are literal,
whitespace is preserved and quoted values may span lines. An empty field is null and ``""`` is an
empty string.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Corrupt record column: the raw text of a record that does not match the schema, otherwise null.
MALFORMED_RECORD = "malformed_record"

# Multiline CSV files are not splittable, so cap the number of rows a single task has to read.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files into the columns of ``schema`` plus :data:`MALFORMED_RECORD`.

    The query fails if a file's header does not match the schema's column names and order.
    """
    return spark.read.csv(
        path,
        schema=f"{schema}, {MALFORMED_RECORD} string",
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        columnNameOfCorruptRecord=MALFORMED_RECORD,
        # Spark reads any value equal to nullValue as null, and the default is the empty string.
        # A random sentinel ensures that only unquoted empty fields become null.
        nullValue=uuid.uuid4().hex,
    )
