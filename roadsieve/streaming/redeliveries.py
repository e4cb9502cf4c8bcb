"""Deduplicate streams whose records can be redelivered, unchanged or updated, in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, current_timestamp, expr

from roadsieve.datasets import VEHICLES
from roadsieve.operators.grouping import latest_per_key
from roadsieve.operators.quality import has_route
from roadsieve.operators.rules import CLEAN
from roadsieve.sources.archive import evaluate_vehicle_records
from roadsieve.sources.commits import KeyedTable
from roadsieve.streaming.job import AggregatingJob


class FirstDeliveries(AggregatingJob):
    """Emit each distinct clean record once, in the first batch that contains it.

    Uses an aggregation rather than ``dropDuplicates``, which would shuffle all duplicates of a record to one task. The
    state tracks each record's earliest and latest batch timestamps; the record is new if they are equal.
    """

    def __init__(self, spark: SparkSession, path: str, current_year: int | None = None):
        super().__init__(spark, path, current_year)
        self.output = self._commit_log("records", VEHICLES.schema)

    def plan(self, vehicles: DataFrame) -> DataFrame:
        return (
            evaluate_vehicle_records(vehicles, self.rules)
            .filter(has_route(CLEAN))
            # In a stream this is the batch timestamp, which is checkpointed and therefore stable on replay.
            .withColumn("batch_time", current_timestamp())
            .groupBy(*VEHICLES.columns)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.output.commit(batch_id, updates_df.filter("is_new").drop("is_new"))

    def read(self) -> DataFrame:
        return self.output.read()


class LatestRecords(AggregatingJob):
    """Upsert the record with the highest ``row_id`` per key, regardless of route, and count deliveries per key."""

    def __init__(self, spark: SparkSession, path: str, current_year: int | None = None):
        super().__init__(spark, path, current_year)
        schema = f"{VEHICLES.schema}, row_id bigint, route string, deliveries bigint, failed_deliveries bigint"
        self.table = KeyedTable(spark, f"{path}/records", schema, "unique_id")
        self.output = self.table.changes

    def plan(self, vehicles: DataFrame) -> DataFrame:
        evaluated_df = evaluate_vehicle_records(vehicles, self.rules).filter(
            "unique_id IS NOT NULL"
        )
        return latest_per_key(
            evaluated_df.select(*VEHICLES.columns, "row_id", "route"),
            ["unique_id"],
            count("*").alias("deliveries"),
            count_if(~has_route(CLEAN)).alias("failed_deliveries"),
        )

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, updates_df)

    def read(self) -> DataFrame:
        return self.table.read()
