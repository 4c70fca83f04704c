"""Stage intermediate tables in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.files import FileSystem, join_path

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = join_path(_get_checkpoint_dir(spark), f"tallybook-{uuid.uuid4().hex}")
    FileSystem(spark, scratch_dir).make_temporary(scratch_dir)
    return scratch_dir


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage and giving Spark size stats."""
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    df.write.parquet(join_path(scratch_dir, "rows"))
    staged_df = spark.read.schema(df.schema).parquet(join_path(scratch_dir, "rows"))
    _staged_folders[staged_df] = scratch_dir
    return staged_df


def release_staged_table(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame from :func:`stage`. It must not be read afterwards.

    No-op for any other DataFrame, including one derived from a staged DataFrame.
    """
    if scratch_dir := _staged_folders.pop(staged_df, None):
        FileSystem(staged_df.sparkSession, scratch_dir).remove_temporary(scratch_dir)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but clean up on block exit so long-running jobs do not leak storage."""
    staged_df = stage(df)
    try:
        yield staged_df
    finally:
        release_staged_table(staged_df)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
    )
