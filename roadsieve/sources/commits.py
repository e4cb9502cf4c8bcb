"""Single-writer Parquet tables for incremental jobs that may be interrupted at any point."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadsieve.functions.quoting import identifier, literal
from roadsieve.operators.grouping import latest_per_key
from roadsieve.operators.skew import estimated_bytes
from roadsieve.session import shuffle_partitions
from roadsieve.sources import filesystem, parquet

_BUCKET_BYTES = 16 * 1024**2


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered Parquet directories, each visible only once its marker exists in ``_committed``.

    Commits are idempotent: repeating a completed commit is a no-op, and a partial write is overwritten. A step
    retried after an interruption therefore takes effect exactly once.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def numbers(self) -> list[int]:
        """Return the ids of completed commits in ascending order."""
        markers = filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/_committed/[0-9]*"
        )
        return sorted(int(marker.rpartition("/")[2]) for marker in markers)

    def has(self, commit_id: int) -> bool:
        """Return whether a commit has completed."""
        return filesystem.exists(self.spark, f"{self.path}/_committed/{commit_id}")

    def folder(self, commit_id: int) -> str:
        """Return a commit's data directory."""
        return f"{self.path}/commit={commit_id}"

    def commit(self, commit_id: int, df: DataFrame) -> None:
        """Commit ``df`` under the given id. If that commit has already completed, ``df`` is not evaluated."""
        if not self.has(commit_id):
            self._write(df, self.folder(commit_id))
            filesystem.touch(self.spark, f"{self.path}/_committed/{commit_id}")

    def append(self, df: DataFrame) -> None:
        """Commit ``df`` under the next commit id."""
        self.commit(max(self.numbers(), default=-1) + 1, df)

    def read(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, defaulting to all completed commits."""
        return self.read_numbered(
            self.numbers() if commit_ids is None else commit_ids
        ).drop("commit")

    def read_latest(self) -> DataFrame:
        """Read the latest commit, for tables where each commit is a full snapshot."""
        return self.read(self.numbers()[-1:])

    def read_numbered(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, with each row's commit id in the ``commit`` column."""
        paths = [
            filesystem.escape_glob(self.folder(commit_id)) for commit_id in commit_ids
        ]
        reader = self.spark.read.schema(f"{self.schema}, commit bigint")
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def _write(self, df: DataFrame, commit_dir: str) -> None:
        parquet.overwrite_table(df, commit_dir, self.partition_by)


@dataclass(frozen=True, kw_only=True)
class _BucketedLog(CommitLog):
    table: "KeyedTable"

    def _write(self, df: DataFrame, commit_dir: str) -> None:
        key = self.table.key
        writer = (
            self.table.aligned(df).write.bucketBy(self.table.buckets(), key).sortBy(key)
        )
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=commit_dir,
                __globPaths__="false",
            )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"roadsieve_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts and deletes write only the changed rows.

    It consists of a snapshot plus the changes committed since, under consecutive versions. All are bucketed by the
    key, so reads and merges need no shuffle.

    Pending commits are compacted into one when there are ``max_pending`` of them. The snapshot is rewritten only once
    the changes reach ``fold_share`` of its size. Superseded directories are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        max_pending: int = 16,
        fold_share: float = 0.25,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.max_pending = max_pending
        self.fold_share = fold_share
        self._schema = f"{schema}, version bigint, removed boolean"

    def buckets(self) -> int | None:
        """Return the bucket count, or ``None`` if ``aligned`` has not set it yet."""
        return next(
            (
                int(entry.name)
                for entry in filesystem.list_entries(
                    self.spark, f"{self.path}/_buckets"
                )
            ),
            None,
        )

    @property
    def snapshots(self) -> CommitLog:
        """Commit log of full table snapshots, written at some versions only."""
        return self._log("snapshots")

    @property
    def changes(self) -> CommitLog:
        """Commit log of each version's changes. Deletes are stored as tombstones with ``removed`` set."""
        return self._log("changes")

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none. Uses exponential search instead of listing."""
        latest, step = self._folded(), 1
        while step:
            latest, step = (
                (latest + step, 2 * step)
                if self.changes.has(latest + step)
                else (latest, step // 2)
            )
        return latest

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it already exists."""
        self.snapshots.commit(
            0, df.withColumns({"version": lit(0).cast("long"), "removed": lit(False)})
        )

    def upsert(self, version: int, df: DataFrame, removed: bool = False) -> None:
        """Upsert rows as the next version, or delete them if ``removed`` is set.

        ``df`` must have at most one row per key. Replaying a committed version leaves the data unchanged.
        """
        if version > self.version() + 1:
            raise ValueError(
                f"version {version} does not follow version {self.version()}"
            )
        changes_df = df.withColumns(
            {"version": lit(version).cast("long"), "removed": lit(removed)}
        )
        self.changes.commit(version, changes_df)
        snapshot, pending = self._live_folders()
        if len(pending) >= self.max_pending:
            base_size, delta_size = (
                sum(filesystem.size(self.spark, path) for path in paths)
                for paths in (snapshot, pending)
            )
            if delta_size >= self.fold_share * base_size:
                self.snapshots.commit(
                    self.version(),
                    self._latest([*snapshot, *pending]).filter("NOT removed"),
                )
            else:
                self._log("combined").commit(self.version(), self._latest(pending))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys in ``keys``."""
        snapshot, pending = self._live_folders()
        return (
            self._latest([*snapshot, *pending], keys)
            .filter("NOT removed")
            .drop("version", "removed")
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition rows with distinct keys to match the table's buckets, so a join shuffles only ``df``.

        The first call fixes the bucket count: the shuffle partition count of its session, or fewer for small inputs.
        """
        if not self.buckets():
            num_buckets = max(
                estimated_bytes(df) // _BUCKET_BYTES,
                self.spark.sparkContext.defaultParallelism,
            )
            filesystem.touch(
                self.spark,
                f"{self.path}/_buckets/{min(num_buckets, shuffle_partitions(df.sparkSession))}",
            )
        return df.repartition(self.buckets(), self.key)

    def _log(self, name: str) -> CommitLog:
        return _BucketedLog(self.spark, f"{self.path}/{name}", self._schema, table=self)

    def _folded(self) -> int:
        return max(self.snapshots.numbers(), default=-1)

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot's directory, if any, and the directories of all changes committed since."""
        snapshot_version = self._folded()
        compacted_log = self._log("combined")
        pending = []
        for version in range(self.version(), snapshot_version, -1):
            is_compacted = compacted_log.has(version)
            pending.append(
                (compacted_log if is_compacted else self.changes).folder(version)
            )
            if is_compacted:
                break
        return (
            [self.snapshots.folder(snapshot_version)] if snapshot_version >= 0 else []
        ), pending

    def _latest(
        self, commit_dirs: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        if not commit_dirs:
            return self.changes.read([])
        subdirs = ",".join(
            commit_dir.removeprefix(f"{self.path}/") for commit_dir in commit_dirs
        )
        location = literal(
            f"{filesystem.escape_glob(filesystem.qualify_path(self.spark, self.path))}/{{{subdirs}}}"
        )
        bucket_spec = (
            f"CLUSTERED BY ({identifier(self.key)}) INTO {self.buckets()} BUCKETS"
        )
        with _temporary_catalog_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet {bucket_spec} LOCATION {location}"
            )
            df = self.spark.table(table_name)
        if keys is not None:
            df = df.join(
                self.aligned(keys.select(self.key).distinct()), self.key, "left_semi"
            )
        return (
            latest_per_key(df, [self.key], order="version")
            if len(commit_dirs) > 1
            else df
        )
