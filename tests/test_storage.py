"""Tests for source readers, table publishing, CSV I/O and scratch storage."""

import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tallybook.sources import schemas
from tallybook.sources.csv_files import MALFORMED_RECORD, read_csv, write_csv
from tallybook.sources.files import FileSystem
from tallybook.sources.readers import SourceError, read_table, require_tables
from tallybook.sources.schemas import SourceTable
from tallybook.sources.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    create_scratch_folder,
    stage,
    staged,
)
from tallybook.sources.writers import create_table, publish
from tests.comparison import assert_rows_equal
from tests.tables import create_dataframe, write_source
from tests.untidy import EDGE_CASE_STRINGS


class TestSources:
    def test_reports_all_validation_errors_together(self, spark, tmp_path):
        invalid_table = SourceTable(
            "subscription_plans", "plan_id string, plan_name string"
        )
        write_source(tmp_path, invalid_table, [])
        (tmp_path / "regions.parquet").mkdir()
        with pytest.raises(SourceError) as exc_info:
            require_tables(
                spark,
                str(tmp_path),
                schemas.PLANS,
                schemas.REGIONS,
                schemas.SUBSCRIPTIONS,
            )
        assert str(exc_info.value).split(": ")[1].split("; ") == [
            "column subscription_plans.plan_id is string, not bigint",
            "column subscription_plans.price is missing",
            "table regions has no Parquet files",
            "table subscriptions is missing",
        ]

    def test_narrower_integers_and_extra_columns_are_accepted(self, spark, tmp_path):
        compatible_table = SourceTable(
            "regions", "note string, region_name string, region_id int"
        )
        write_source(tmp_path, compatible_table, [("", "North", 1)])
        require_tables(spark, str(tmp_path), schemas.REGIONS)
        assert_rows_equal(
            read_table(spark, str(tmp_path), schemas.REGIONS), [(1, "North")]
        )


class TestPublish:
    def test_raises_if_table_exists(self, spark, tmp_path):
        path = str(tmp_path / "numbers")
        publish(spark.range(2), path)
        with pytest.raises(FileExistsError):
            publish(spark.range(9), path)
        assert spark.read.parquet(path).count() == 2

    def test_replace_backs_up_existing_table(self, spark, tmp_path):
        path = str(tmp_path / "numbers")
        publish(spark.range(2), path)
        assert publish(spark.range(9), path, replace=True).count() == 9
        backup_files = [
            str(file) for file in tmp_path.glob("_numbers.replaced-*/*.parquet")
        ]
        assert spark.read.parquet(*backup_files).count() == 2

    def test_failed_write_preserves_existing_table(self, spark, tmp_path):
        path = str(tmp_path / "numbers")
        publish(spark.range(2), path)
        failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        with pytest.raises(SparkRuntimeException):
            publish(failing_df, path, replace=True)
        assert spark.read.parquet(path).count() == 2

    def test_publish_is_idempotent_per_run_id(self, spark, tmp_path):
        path = str(tmp_path / "numbers")
        publish(spark.range(2), path, run_id="2021-07-01T02:00/a")
        assert (
            publish(
                spark.range(5), path, replace=True, run_id="2021-07-01T02:00/a"
            ).count()
            == 2
        )
        assert (
            publish(spark.range(9), path, replace=True, run_id="another").count() == 9
        )

    def test_partitioning_preserves_column_order_and_nulls(self, spark, tmp_path):
        rows = [(2020, "a"), (None, "b")]
        df = create_dataframe(spark, "year int, name string", rows)
        assert_rows_equal(publish(df, str(tmp_path / "t"), partition_by=["year"]), rows)

    def test_creates_catalog_table_and_raises_if_it_exists(self, spark):
        spark.sql("CREATE DATABASE IF NOT EXISTS marts")
        df = create_dataframe(spark, "year int, name string", [(2020, "a")])
        assert_rows_equal(
            create_table(df, "marts.names", partition_by=["year"]), [(2020, "a")]
        )
        assert_rows_equal(
            spark.sql("SELECT name FROM marts.names WHERE year = 2020"), [("a",)]
        )
        with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
            create_table(df, "marts.names")


class TestCsv:
    SCHEMA = "first string, number bigint, last string"

    def test_round_trip_preserves_values(self, spark, tmp_path):
        char_combinations = [
            "".join(chars) for chars in itertools.product('a ,"\\\r\n', repeat=3)
        ]
        texts = [
            None,
            *EDGE_CASE_STRINGS,
            *char_combinations,
            'long, "text"\n' * 20_000,
        ]
        rows = [(text, number, text) for text in texts for number in (None, -(2**63))]
        write_csv(create_dataframe(spark, self.SCHEMA, rows), str(tmp_path / "files"))
        actual_df = read_csv(spark, str(tmp_path / "files"), self.SCHEMA)
        assert_rows_equal(actual_df, [(*row, None) for row in rows])

    def test_reads_crlf_line_endings(self, spark, tmp_path):
        (tmp_path / "a.csv").write_bytes(b"first,number,last\r\na,1,b\r\n")
        actual_df = read_csv(spark, str(tmp_path), self.SCHEMA)
        assert_rows_equal(actual_df.drop(MALFORMED_RECORD), [("a", 1, "b")])

    def test_raises_on_header_order_mismatch(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("last,number,first\nb,1,a\n")
        with pytest.raises(Py4JJavaError, match="header does not conform"):
            read_csv(spark, str(tmp_path), self.SCHEMA).collect()


class TestScratch:
    def test_stage_writes_to_checkpoint_dir(self, spark):
        checkpoint_dir = spark.conf.get(
            CHECKPOINT_DIR_CONFIG_KEY, spark.sparkContext.getCheckpointDir()
        )
        files = stage(spark.range(3)).inputFiles()
        assert all(
            urlparse(file).path.startswith(urlparse(checkpoint_dir).path)
            for file in files
        )

    def test_staged_context_cleans_up_on_exit(self, spark):
        with staged(spark.range(3)) as staged_df:
            file = Path(urlparse(staged_df.inputFiles()[0]).path)
            assert file.exists()
        assert not file.parents[1].exists()

    def test_cleanup_preserves_preexisting_directory(self, spark, tmp_path):
        fs = FileSystem(spark, str(tmp_path))
        with pytest.raises(FileExistsError):
            fs.make_temporary(str(tmp_path))
        fs.remove_temporary(str(tmp_path))
        assert tmp_path.exists()

    def test_cluster_requires_checkpoint_dir(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
            create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
