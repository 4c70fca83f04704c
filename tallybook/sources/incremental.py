"""Partitioned Parquet tables with exactly-once batch writes.

A table has one ``batch-<number>`` directory per batch, containing one ``part=<number>`` directory
per affected partition. Batch IDs are sequential from 0, like streaming micro-batch IDs. Each batch
is committed atomically, so a job can be retried or restarted at any point. A table has a single
writer, which assigns the batch IDs.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import to_wide_decimal
from tallybook.sources.files import FileSystem, join_path
from tallybook.sources.readers import empty_table
from tallybook.sources.scratch import staged
from tallybook.sources.writers import publishing

# Column holding the ID of the batch that last wrote a row.
BATCH_ID_COLUMN = "batch_id"

# Column holding a row's partition value at write time.
PARTITION_COLUMN = "part"

# Spark config key for a keyed table's partition count, which is fixed when the table is created.
BUCKETS_CONFIG_KEY = "spark.tallybook.stateBuckets"
DEFAULT_BUCKETS = 16

_FOLDER_NAME_PATTERN = re.compile(r"(batch|snapshot)-(\d+)")
_MANIFEST = "_manifest.json"


class BatchError(ValueError):
    """Raised when a batch is out of order, or would be lost or double-counted."""


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.path = path
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._schema = f"{columns}, {BATCH_ID_COLUMN} bigint"

    def _write_parts(self, partitioned_df: DataFrame, output_dir: str) -> list[str]:
        """Write one directory per :data:`PARTITION_COLUMN` value and return their names."""
        partitioned_df.write.parquet(output_dir, partitionBy=PARTITION_COLUMN)
        return [
            name
            for name in self._files.names(output_dir)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [
            join_path(self.path, relative_path) for relative_path in relative_paths
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _history(self) -> list[tuple[int, str]]:
        """Return the batch ID and kind of each committed directory, in commit order."""
        matches = map(_FOLDER_NAME_PATTERN.fullmatch, self._files.names(self.path))
        return sorted((int(match[2]), match[1]) for match in matches if match)


class AppendTable(_BatchFolders):
    """An append-only table partitioned by ``partition_expr``, which must never evaluate to null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_expr: Column | None = None,
    ):
        super().__init__(spark, path, columns)
        self._partition = F.lit(0) if partition_expr is None else partition_expr

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._files.exists(join_path(self.path, _format_folder_name(batch_id)))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, skipping it if it has already been committed."""
        if not self.has(batch_id):
            with publishing(
                self._spark, join_path(self.path, _format_folder_name(batch_id))
            ) as staging_dir:
                self._write_parts(
                    _repartition_for_write(
                        _with_batch_id(df, batch_id), self._partition
                    ),
                    staging_dir,
                )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        batch_ids = (
            [committed_id for committed_id, _ in self._history()]
            if batch_id is None
            else [batch_id]
        )
        return self._scan(map(_format_folder_name, batch_ids))

    def read_pieces(self, batch_partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the given ``(batch_id, partition)`` pairs."""
        return self._scan(
            join_path(_format_folder_name(batch_id), f"{PARTITION_COLUMN}={partition}")
            for batch_id, partition in batch_partitions
        )


@dataclass
class _Manifest:
    """Metadata for a keyed table as of one commit.

    ``live`` maps each partition to the directories that hold its current rows, oldest first.
    ``deliveries`` maps each merged batch ID to the checksum of its source rows.
    """

    buckets: int
    live: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, str] = field(default_factory=dict)


class KeyedTable(_BatchFolders, ABC):
    """An upsert table in which each batch replaces all rows for the keys that it writes.

    Subclasses define ``columns``, ``keys`` and the merge logic. Key comparison is null-safe. A
    merge reads only the affected partitions and writes only the changed keys. Once a partition
    spans more than ``compact_after`` directories, its current rows are compacted into a
    ``snapshot-<number>`` directory, which becomes the base for later reads.
    """

    columns: str
    keys: Sequence[str]

    # True if the merge is not idempotent, so repeated source rows would be double-counted.
    counts_repeats = False

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16):
        super().__init__(spark, path, self.columns)
        self.compact_after = compact_after

    @property
    def scope(self) -> Sequence[str]:
        """The key columns that identify the group of rows a change can affect."""
        return self.keys

    def partition(self, num_buckets: int) -> Column:
        """Return an integer partition expression that depends only on the :attr:`scope` columns."""
        return F.pmod(F.xxhash64(*self.scope), F.lit(num_buckets))

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch of source rows to its changes, with a bounded number of rows per key."""

    @abstractmethod
    def combine(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the new rows for changed keys, given the existing rows in the affected scopes."""

    def build(self, batch_df: DataFrame, partition_expr: Column) -> DataFrame:
        """Build the initial load, partitioned by ``partition_expr`` as :data:`PARTITION_COLUMN`."""
        return _repartition_for_write(
            self.combine(
                self._scan([]).drop(BATCH_ID_COLUMN), self.summarise(batch_df)
            ),
            partition_expr,
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return max((batch_id for batch_id, _ in self._history()), default=-1)

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``within`` on :attr:`scope`."""
        manifest = self._manifest()
        if within is None:
            return self._current(manifest.live)
        affected_partitions = (
            within.select(self.partition(manifest.buckets)).distinct().collect()
        )
        partition_names = {
            f"{PARTITION_COLUMN}={partition}" for (partition,) in affected_partitions
        }
        live_dirs = {
            name: dirs
            for name, dirs in manifest.live.items()
            if name in partition_names
        }
        return self._current(
            live_dirs, lambda df: _null_safe_join(df, within, self.scope, "left_semi")
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Merge a batch of source rows. Return False if it was already applied under this ID.

        Raises :class:`BatchError` if the batch ID was used for different rows, or if the same rows
        were merged under another ID and would be double-counted.
        """
        checksum = _compute_checksum(batch_df)
        batch_checksums = self._manifest().deliveries
        if batch_checksums.get(str(batch_id), checksum) != checksum:
            raise BatchError(
                f"{self.path} already has a batch {batch_id}, with other rows"
            )
        for merged_id, merged_checksum in batch_checksums.items():
            if (
                self.counts_repeats
                and checksum
                and checksum == merged_checksum
                and int(merged_id) != batch_id
            ):
                raise BatchError(
                    f"{self.path} already has these rows, as batch {merged_id}"
                )
        return self.apply(batch_id, batch_df, checksum)

    def apply(
        self, batch_id: int, batch_df: DataFrame, checksum: str | None = None
    ) -> bool:
        """Like :meth:`merge` without checksum validation, for trusted batch IDs as in a stream."""
        next_batch_id = self.last_batch() + 1
        if not 0 <= batch_id <= next_batch_id:
            raise BatchError(
                f"{self.path} expects batch {next_batch_id} next, not {batch_id}"
            )
        if batch_id < next_batch_id:
            return False
        manifest = self._manifest()
        if checksum is not None:
            manifest.deliveries[str(batch_id)] = checksum

        def commit_batch(partitioned_df: DataFrame) -> None:
            self._commit(
                _format_folder_name(batch_id),
                _with_batch_id(partitioned_df, batch_id),
                manifest,
            )

        partition_expr = self.partition(manifest.buckets)
        if manifest.live:
            # Staging gives Spark size statistics for the changes. When they are small, it
            # broadcasts their keys and filters the existing rows without a shuffle.
            with staged(self.summarise(batch_df)) as changes_df:
                existing_df = self.read(within=changes_df).drop(BATCH_ID_COLUMN)
                commit_batch(
                    _repartition_for_write(
                        self.combine(existing_df, changes_df), partition_expr
                    )
                )
        else:
            commit_batch(self.build(batch_df, partition_expr))

        partitions_to_compact = [
            name
            for name, dirs in manifest.live.items()
            if len(dirs) > self.compact_after
        ]
        if partitions_to_compact:
            compacted_df = self._current(
                {name: manifest.live.pop(name) for name in partitions_to_compact}
            )
            self._commit(
                _format_folder_name(batch_id, "snapshot"),
                _repartition_for_write(compacted_df, partition_expr),
                manifest,
            )
        return True

    def superseded_folders(self) -> list[str]:
        """List the partition directories superseded by snapshots, for use by a retention job."""
        live_dirs = self._manifest().live
        return [
            join_path(self.path, commit_dir, name)
            for commit_dir in (_format_folder_name(*entry) for entry in self._history())
            for name in self._files.names(join_path(self.path, commit_dir))
            if name in live_dirs and commit_dir not in live_dirs[name]
        ]

    def _current(
        self,
        live_dirs: dict[str, list[str]],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        base_df = self._scan(
            join_path(dirs[0], name) for name, dirs in live_dirs.items()
        )
        updates_df = self._scan(
            join_path(commit_dir, name)
            for name in live_dirs
            for commit_dir in live_dirs[name][1:]
        )
        latest_df = filter_rows(updates_df)
        if any(len(dirs) > 2 for dirs in live_dirs.values()):
            recency_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_ID_COLUMN))
            )
            latest_df = (
                latest_df.withColumn("_age", recency_rank)
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
        # A partition's base directory holds most of its rows, so anti-join it rather than rank it.
        return _null_safe_join(
            filter_rows(base_df), updates_df, self.keys, "left_anti"
        ).unionByName(latest_df)

    def _manifest(self) -> _Manifest:
        history = self._history()
        if not history:
            return _Manifest(
                int(self._spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))
            )
        manifest_path = join_path(
            self.path, _format_folder_name(*history[-1]), _MANIFEST
        )
        return _Manifest(**json.loads(self._files.read_bytes(manifest_path)))

    def _commit(
        self, commit_dir: str, partitioned_df: DataFrame, manifest: _Manifest
    ) -> None:
        with publishing(self._spark, join_path(self.path, commit_dir)) as staging_dir:
            for name in self._write_parts(partitioned_df, staging_dir):
                manifest.live.setdefault(name, []).append(commit_dir)
            manifest_bytes = json.dumps(asdict(manifest)).encode()
            self._files.write_bytes(join_path(staging_dir, _MANIFEST), manifest_bytes)


def _format_folder_name(number: int, kind: str = "batch") -> str:
    return f"{kind}-{number:08d}"


def _repartition_for_write(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Add the partition column and rebalance on it to produce fewer, evenly sized files."""
    return df.withColumn(PARTITION_COLUMN, partition_expr).hint(
        "rebalance", PARTITION_COLUMN
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))


def _compute_checksum(df: DataFrame) -> str:
    """Return a checksum independent of row order and file layout, or ``""`` for empty input."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(to_wide_decimal(F.xxhash64(*sorted(df.columns))))
    ).first()
    return f"{row_count}:{hash_sum}" if row_count else ""


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(
        [F.col(key).alias(f"_other_{key}") for key in join_keys]
    )
    return left_df.join(
        right_keys_df,
        [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in join_keys],
        how,
    )
