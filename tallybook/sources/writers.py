"""Publish results atomically so that readers never see a partially written table."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.files import FileSystem, join_path


def publish(
    df: DataFrame,
    path: str,
    *,
    replace: bool = False,
    partition_by: Sequence[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return a DataFrame that reads from it.

    The write is atomic; see :func:`publishing`. A table already published under the same
    ``run_id`` is returned unchanged, which lets a restarted job skip completed work.
    """
    spark = df.sparkSession
    if not is_published(spark, path, run_id):
        with publishing(spark, path, replace=replace) as staging_dir:
            df.write.partitionBy(*partition_by).parquet(staging_dir)
            if run_id:
                FileSystem(spark, path).touch(_run_marker_path(staging_dir, run_id))
    return _read_back(df, path)


@contextmanager
def publishing(
    spark: SparkSession, path: str, *, replace: bool = False
) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and rename it to ``path`` on success.

    A failed job therefore leaves no partial table. An existing table is an error unless
    ``replace`` is set, in which case it is kept as a backup named ``_<name>.replaced-*``.
    """
    path = path.rstrip("/")
    fs = FileSystem(spark, path)
    if fs.exists(path) and not replace:
        raise FileExistsError(
            f"Table {path} exists; ask to replace it or choose another place"
        )
    parent_dir, name = posixpath.split(path)
    attempt_id = uuid.uuid4().hex
    staging_dir = join_path(parent_dir, f"_{name}.pending-{attempt_id}")
    yield staging_dir
    if replace and fs.exists(path):
        fs.rename(path, join_path(parent_dir, f"_{name}.replaced-{attempt_id}"))
    fs.rename(staging_dir, path)


def is_published(spark: SparkSession, path: str, run_id: str | None) -> bool:
    """Return whether ``path`` was published under ``run_id``. Always False without a run ID."""
    return bool(run_id) and FileSystem(spark, path).exists(
        _run_marker_path(path, run_id)
    )


def create_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save ``df`` as the new catalog table ``name`` or ``database.name``, and return it."""
    df.write.partitionBy(*partition_by).saveAsTable(
        name, format="parquet", mode="errorifexists"
    )
    return df.sparkSession.table(name).select(*df.columns)


def _run_marker_path(table_path: str, run_id: str) -> str:
    return join_path(table_path, f"_run-{quote(run_id, safe='')}")


def _read_back(df: DataFrame, path: str) -> DataFrame:
    # Spark puts partition columns last on read, so restore the original column order.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
