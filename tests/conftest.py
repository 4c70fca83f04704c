"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallybook.operators.lookups import BROADCAST_BYTES_SETTING
from tallybook.operators.skew import BLOCK_ROWS_SETTING
from tallybook.session import build_session
from tests.tables import SOURCE_TABLES, write_source
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset and daylight saving time expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force large-table code paths on small data: split skewed keys and disable broadcast joins."""
    configure(BLOCK_ROWS_SETTING, 20)
    configure(BROADCAST_BYTES_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("untidy")
    for table, rows in generate_dirty_tables().items():
        write_source(source_dir, table, rows[::2], "part-0")
        write_source(source_dir, table, rows[1::2], "part-1")
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for table in SOURCE_TABLES:
        write_source(source_dir, table, [])
    return str(source_dir)
