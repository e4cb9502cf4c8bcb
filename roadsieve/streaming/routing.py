"""Cast, validate and route incoming records, and track their data quality metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from roadsieve.datasets import VEHICLES
from roadsieve.operators.conform import conform
from roadsieve.operators.metrics import OUTCOME_SCHEMA, RunMetrics
from roadsieve.operators.quality import Evaluation, annotate, evaluate, route_counts
from roadsieve.operators.rules import ROUTES
from roadsieve.session import cached
from roadsieve.sources.commits import KeyedTable
from roadsieve.sources.lake import union_layers
from roadsieve.streaming.job import AggregatingJob, StreamJob


class SilverStream(StreamJob):
    """Append incoming raw vehicle records to the Silver or quarantine table. Discarded records are only counted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        current_year: int | None = None,
        run_date: str | None = None,
    ):
        super().__init__(spark, path, current_year)
        record_schema = f"row_id bigint, file_id bigint, {VEHICLES.schema}"
        self.run_date = run_date or date.today().isoformat()
        self.silver = self._commit_log("silver", f"{record_schema}, run_date string")
        self.quarantine = self._commit_log(
            "quarantine", f"{record_schema}, dq_reasons string, run_date string"
        )
        self.outcomes = self._commit_log("outcomes", OUTCOME_SCHEMA)

    def plan(self, vehicles: DataFrame) -> DataFrame:
        typed_df = conform(vehicles, VEHICLES.fields, keep=["row_id", "file_id"])
        return evaluate(typed_df, self.rules, self.run_date).judged

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            evaluation = Evaluation(batch_df, self.run_date)
            self.silver.commit(batch_id, evaluation.clean)
            self.quarantine.commit(batch_id, evaluation.quarantine)
            self.outcomes.commit(batch_id, evaluation.metrics.outcomes)

    def read(self) -> DataFrame:
        """Return the union of the Silver and quarantine tables, with ``layer`` identifying the source."""
        combined_df = union_layers(self.silver.read(), self.quarantine.read())
        return combined_df.select(
            "row_id", "file_id", "layer", *VEHICLES.columns, "dq_reasons", "run_date"
        )

    def metrics(self) -> RunMetrics:
        """Return route totals and reason counts across all committed batches."""
        return RunMetrics(self.outcomes.read(), self.run_date)


class DailyQuality(AggregatingJob):
    """Aggregate route totals per report day for the typed feed. Late rows always update their day's totals."""

    inputs = ("typed_vehicles",)

    def __init__(self, spark: SparkSession, path: str, current_year: int | None = None):
        super().__init__(spark, path, current_year)
        schema = "report_day date, rows_read bigint, " + ", ".join(
            f"{route}_rows bigint" for route in ROUTES
        )
        self.totals = KeyedTable(spark, f"{path}/totals", schema, "report_day")
        self.output = self.totals.changes

    def plan(self, vehicles: DataFrame) -> DataFrame:
        by_day = annotate(vehicles, self.rules).groupBy(
            col("reported_at").cast("date").alias("report_day")
        )
        return by_day.agg(count("*").alias("rows_read"), *route_counts(*ROUTES))

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_id, updates_df)

    def read(self) -> DataFrame:
        return self.totals.read()
