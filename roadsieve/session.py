"""SparkSession helpers and fault-tolerant materialization of intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadsieve.sources import filesystem, parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BATCH_ROWS_SETTINGS = (
    "spark.sql.parquet.columnarReaderBatchSize",
    "spark.sql.execution.arrow.maxRecordsPerBatch",
)

# Materializes an intermediate DataFrame and returns a DataFrame backed by the stored data.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to ``spark-submit``; the jobs run on any session."""
    builder = SparkSession.builder.appName("roadsieve").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_batch_rows(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Temporarily cap the Parquet reader and Arrow batch sizes at ``rows``."""
    # A batch size of zero or less means unlimited.
    keys_over_limit = [
        key for key in _BATCH_ROWS_SETTINGS if not 0 < int(spark.conf.get(key)) <= rows
    ]
    return overridden(spark, dict.fromkeys(keys_over_limit, str(rows)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is also used to split skewed groups."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    The setting is optional only in local mode, where it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    checkpoint_dir = Path(
        tempfile.gettempdir(), f"roadsieve-{uuid.uuid4().hex}"
    ).as_uri()
    filesystem.make_temporary_folder(spark, checkpoint_dir)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{shared_folder(spark)}/roadsieve-{purpose}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates lineage like ``checkpoint()``, but allows column pruning and gives the planner accurate size stats.
    """
    return _materialize_to_parquet(scratch_folder(rows.sparkSession, "step"), rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted on exit. Results used afterwards must not depend on them."""
    scratch_dir = scratch_folder(spark, "steps")
    try:
        yield lambda rows: _materialize_to_parquet(scratch_dir, rows)
    finally:
        filesystem.remove_temporary_folder(spark, scratch_dir)


def _materialize_to_parquet(base_dir: str, rows: DataFrame) -> DataFrame:
    # Upstream shuffle files are no longer needed once the result is written.
    with overridden(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return parquet.store(rows, f"{base_dir}/{uuid.uuid4().hex}")


def materialize_locally(rows: DataFrame) -> DataFrame:
    """Eagerly collect a DataFrame to the driver as a local relation. Use only for results of bounded size.

    The result has a single partition, so aggregating or sorting it needs no shuffle.
    """
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema).coalesce(1)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows. Unlike ``createDataFrame`` on a list, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def ship_with_tasks(module_name: str) -> None:
    """Register a module or package to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Cached blocks are recomputed if an executor is lost."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
