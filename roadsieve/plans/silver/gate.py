"""Quality gate that audits deliveries and blocks those with too many invalid records from being published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from roadsieve.operators.quality import route_counts
from roadsieve.operators.rules import CLEAN
from roadsieve.sources import parquet
from roadsieve.sources.archive import INCREMENTAL, Archive
from roadsieve.sources.lake import Lake


def audit_deliveries(archive: Archive, min_clean_percent: int) -> DataFrame:
    """Return row counts and a ``published`` pass/fail flag per incremental snapshot. Empty snapshots fail."""
    deliveries = archive.snapshots(INCREMENTAL).select("file_id", "file_name")
    records = archive.records(rows=archive.rows_of(deliveries))
    counts = records.groupBy("file_id").agg(
        count("*").alias("rows_read"), *route_counts(CLEAN)
    )
    meets_threshold = expr(
        f"rows_read > 0 AND clean_rows * 100 >= rows_read * {min_clean_percent:d}"
    )
    return (
        deliveries.join(counts, "file_id", "left")
        .fillna(0)
        .withColumn("published", meets_threshold)
    )


def publish_gate(
    spark: SparkSession,
    archive_path: str,
    root: str | None = None,
    min_clean_percent: int = 80,
) -> DataFrame:
    """Publish the clean records of every delivery that passes the audit.

    Returns the audit with ``stored_rows``, counted from the published table after the write. The table is partitioned
    by delivery, so the job is idempotent. A delivery that no longer passes is removed.
    """
    archive = Archive(spark, archive_path)
    lake = Lake.at(spark, root)
    audit = parquet.store(
        audit_deliveries(archive, min_clean_percent),
        lake.table("metrics/silver", "delivery_audit"),
    )

    path = lake.table("silver", "vehicles_published")
    approved_df = archive.clean_records(rows=archive.rows_of(audit.filter("published")))

    def join_stored_counts() -> DataFrame:
        counts = (
            parquet.read_table(spark, path, approved_df.schema)
            .groupBy("file_id")
            .count()
        )
        return audit.join(
            counts.withColumnRenamed("count", "stored_rows"), "file_id", "left"
        ).fillna(0)

    if (
        parquet.is_written(spark, path)
        and join_stored_counts().filter("NOT published AND stored_rows > 0").isEmpty()
    ):
        parquet.overwrite_dynamic_partitions(approved_df, path, "file_id")
    else:
        parquet.overwrite_table(approved_df, path, ["file_id"])
    return join_stored_counts()
