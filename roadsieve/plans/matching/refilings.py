"""Detect duplicate collision reports filed under different IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadsieve.datasets import CRASH_DAY, UNLINKED_COLLISION_IDS
from roadsieve.operators.components import connected_components, link_by_shared_key
from roadsieve.operators.conform import Field
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive

# Shorter vehicle IDs are sequence numbers within a report, or invalid values.
_MIN_VEHICLE_ID_LENGTH = 8


def refiled_collisions(spark: SparkSession, archive_path: str) -> DataFrame:
    """Group Silver collision IDs into connected components, linking those that share a vehicle on the same day.

    Each group is identified by its smallest ID. A collision filed only once forms its own group.
    """
    silver = Archive(spark, archive_path).silver(Field("vehicle_id"), CRASH_DAY)
    linked_vehicles = silver.filter(~col("collision_id").isin(*UNLINKED_COLLISION_IDS))
    reports = materialize(
        linked_vehicles.select("collision_id", "vehicle_id", "crash_day")
    )
    matchable_reports = reports.filter(
        f"crash_day IS NOT NULL AND length(vehicle_id) >= {_MIN_VEHICLE_ID_LENGTH}"
    )
    components = connected_components(
        link_by_shared_key(
            matchable_reports, "collision_id", ["vehicle_id", "crash_day"]
        )
    )
    return (
        reports.selectExpr("collision_id AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr(
            "node AS collision_id",
            "coalesce(component, node) AS group_id",
            "coalesce(component_size, 1) AS group_size",
        )
    )
