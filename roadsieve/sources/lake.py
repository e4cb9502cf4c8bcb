"""Paths, readers and writers for a dataset's data lake layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadsieve.datasets import VEHICLES, Dataset
from roadsieve.operators.metrics import RunMetrics
from roadsieve.session import scratch_folder
from roadsieve.sources import metrics_csv, parquet


@dataclass(frozen=True)
class Lake:
    """Data lake storage for one dataset, with this directory layout::

    bronze/DATASET/VARIANT/*.csv
    silver/DATASET/VERSION/run_date=DATE/
    silver_quarantine/DATASET/VERSION/run_date=DATE/
    metrics/silver/DATASET/VERSION/run_date=DATE/
    """

    spark: SparkSession
    root: str
    dataset: Dataset = VEHICLES

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, dataset: Dataset = VEHICLES
    ) -> "Lake":
        """Return the lake at ``root``, defaulting to an empty temporary lake that is deleted on application exit."""
        return cls(spark, root or scratch_folder(spark, "lake"), dataset)

    def landing_folder(self, variant: str) -> str:
        return f"{self.root}/bronze/{self.dataset.name}/{variant}"

    def table(self, layer: str, name: str | None = None) -> str:
        """Return the path of the dataset's table in a layer, or of the derived table ``name``."""
        return f"{self.root}/{layer}/{name or self.dataset.name}/{self.dataset.version}"

    def write_silver(self, clean_df: DataFrame) -> None:
        """Overwrite the entire Silver table, including earlier dates, since a snapshot supersedes all previous ones."""
        parquet.overwrite_table(clean_df, self.table("silver"), ["run_date"])

    def write_quarantine(self, df: DataFrame, run_date: str) -> None:
        """Overwrite the quarantine partition for ``run_date``, even if ``df`` is empty. Other partitions are kept."""
        # Quarantined records are sparse, so rebalance to avoid writing one small file per input partition.
        parquet.overwrite_partition(
            df.hint("rebalance"), self.table("silver_quarantine"), "run_date", run_date
        )

    def write_metrics(self, metrics: RunMetrics) -> None:
        """Overwrite the metrics report for this run date. Other partitions are kept."""
        metrics_csv.write_reports(
            self.table("metrics/silver"), metrics.summary, metrics.by_reason
        )

    def read_silver(self) -> DataFrame:
        return parquet.read_table(
            self.spark, self.table("silver"), f"{self.dataset.schema}, run_date string"
        )

    def read_quarantine(self) -> DataFrame:
        schema = f"{self.dataset.schema}, dq_reasons string, run_date string"
        return parquet.read_table(self.spark, self.table("silver_quarantine"), schema)

    def read_metrics(self) -> DataFrame:
        return metrics_csv.read_reports(self.spark, self.table("metrics/silver"))

    def read_layers(self) -> DataFrame:
        """Read all Silver and quarantine records into one DataFrame."""
        return union_layers(self.read_silver(), self.read_quarantine())


def union_layers(silver_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Union both tables, adding a ``layer`` column to identify the source. Silver rows have null ``dq_reasons``."""
    return quarantine_df.selectExpr("'quarantine' AS layer", "*").unionByName(
        silver_df.selectExpr("'silver' AS layer", "*"), allowMissingColumns=True
    )
