"""Shared file source and base classes for streaming jobs with exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadsieve.datasets import vehicle_rules
from roadsieve.session import overridden
from roadsieve.sources.archive import SCHEMAS
from roadsieve.sources.commits import CommitLog
from roadsieve.sources.filesystem import escape_glob

# State never expires, so use RocksDB to keep it on disk rather than on the heap. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the declared schema of an archive table."""
    # By default Spark silently ignores files that are more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(folder))


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``, which must be accessible to all executors.

    Writes are idempotent: every table commits a micro-batch under its batch ID. On restart Spark replays the unfinished
    batch with the same ID and records, so existing commits are skipped and no data is lost or duplicated.

    ``current_year`` defaults to the calendar year when the job is created, and stays fixed while it runs.
    """

    # Archive tables that define the input stream schemas, in the order of the arguments to ``plan``.
    inputs: tuple[str, ...] = ("bronze_vehicles",)

    def __init__(self, spark: SparkSession, path: str, current_year: int | None = None):
        self.spark = spark
        self.path = path
        self.rules = vehicle_rules(current_year)

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query. Aggregations emit only the groups updated by each micro-batch."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the query's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with the trigger interval ``every``, or with ``availableNow`` if it is omitted.

        ``partitions`` overrides the session's shuffle partitions. The state partition count is fixed on first start.
        """
        writer = (
            self.plan(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # A query copies the session's settings when it starts.
        with overridden(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _commit_log(self, name: str, schema: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/{name}", schema)


class AggregatingJob(StreamJob):
    """A stateful streaming job that commits each micro-batch to ``output``."""

    output: CommitLog

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output.has(batch_id):
            # The batch is already committed, but it must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)

    @abstractmethod
    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the updated groups of a micro-batch that has not been committed yet."""
