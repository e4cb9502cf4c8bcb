"""Track record changes across deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, when

from roadsieve.datasets import CRASHES, VEHICLE_ATTRIBUTES
from roadsieve.functions.quoting import is_in_integers
from roadsieve.operators.conform import conform
from roadsieve.operators.quality import has_route
from roadsieve.operators.rules import DISCARD
from roadsieve.operators.skew import skew_join
from roadsieve.operators.versions import version_history
from roadsieve.sources import parquet
from roadsieve.sources.archive import FULL, INCREMENTAL, Archive
from roadsieve.sources.lake import Lake


def _changed_fields_sql(field_names: Sequence[str]) -> str:
    """Build null-safe SQL listing the fields that differ between structs ``old`` and ``new``, semicolon-separated."""
    diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in field_names
    )
    return f"concat_ws(';', {diff_sql})"


def snapshot_diff(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the keys added, removed or changed between the two latest full snapshots, regardless of route.

    Compares each key's latest record in each snapshot. One aggregation finds both, so there is a single shuffle.
    """
    archive = Archive(spark, archive_path)
    file_ids = archive.newest_full_ids(2)
    records = archive.records(
        rows=archive.table("bronze_vehicles").filter(
            is_in_integers("file_id", file_ids)
        )
    )
    is_new = is_in_integers("file_id", file_ids[:1])
    record = struct("row_id", *VEHICLE_ATTRIBUTES)
    record_pairs = (
        records.filter("unique_id IS NOT NULL")
        .groupBy("unique_id")
        .agg(
            F.max(when(~is_new, record)).alias("old"),
            F.max(when(is_new, record)).alias("new"),
        )
    )
    return record_pairs.selectExpr(
        "unique_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"if(old IS NULL OR new IS NULL, NULL, {_changed_fields_sql(VEHICLE_ATTRIBUTES)}) AS changed_fields",
        "old.row_id AS old_row_id",
        "new.row_id AS new_row_id",
    ).filter("changed_fields IS DISTINCT FROM ''")


def vehicle_versions(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each vehicle record, with validity ranges based on delivery dates.

    Uses both full and incremental snapshots and excludes discarded records. A key's absence from a snapshot does not
    close its current version.
    """
    archive = Archive(spark, archive_path)
    files = archive.snapshots(FULL, INCREMENTAL).selectExpr(
        "file_id", "date(modified_at) AS delivered_on"
    )
    raw_df = archive.table("bronze_vehicles")
    records = skew_join(
        archive.records(rows=raw_df).filter(~has_route(DISCARD)), files, ["file_id"]
    )
    versions = version_history(
        records,
        "unique_id",
        VEHICLE_ATTRIBUTES,
        "row_id",
        "delivered_on",
        source=raw_df,
    )
    return parquet.store(
        versions, Lake.at(spark, root).table("silver", "vehicle_versions")
    )


def crash_revisions(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return collisions whose latest record differs from their first, with the change in casualty counts.

    Previously published figures for these collisions are stale.
    """
    attributes = [name for name in CRASHES.columns if name != "collision_id"]
    record = struct("row_id", *attributes)
    return (
        conform(
            Archive(spark, archive_path).table("bronze_crashes"),
            CRASHES.fields,
            keep=["row_id"],
        )
        .filter("collision_id != ''")
        .groupBy("collision_id")
        .agg(
            count("*").alias("deliveries"),
            F.min(record).alias("old"),
            F.max(record).alias("new"),
        )
        .selectExpr(
            "collision_id",
            "deliveries",
            f"{_changed_fields_sql(attributes)} AS changed_fields",
            "try_subtract(new.persons_injured, old.persons_injured) AS injured_change",
            "try_subtract(new.persons_killed, old.persons_killed) AS killed_change",
        )
        .filter("changed_fields != ''")
    )
