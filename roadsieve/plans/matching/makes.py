"""Map misspelled and truncated vehicle makes to their canonical spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, length, struct

from roadsieve.functions.text import UNKNOWN
from roadsieve.operators.components import (
    find_component_leaders,
    link_by_shared_key,
    aggregate_by_component,
)
from roadsieve.operators.conform import conform, labels
from roadsieve.operators.grouping import most_frequent
from roadsieve.operators.skew import materialize_for_size_estimate
from roadsieve.operators.spelling import one_edit_keys, stand_in
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive


def make_spelling_clusters(
    spark: SparkSession, archive_path: str, min_length: int = 4
) -> DataFrame:
    """Map each make label to the most frequent label in its cluster.

    Labels of at least ``min_length`` characters are linked if their edit distance is one, and each connected
    component forms a cluster. Shorter labels are not linked because they produce too many false matches.
    """
    makes = materialize(
        conform(
            Archive(spark, archive_path).table("bronze_vehicles"),
            labels("vehicle_make"),
        )
        .filter(col("vehicle_make") != UNKNOWN)
        .groupBy("vehicle_make")
        .agg(count("*").alias("row_count"))
        # Nodes sort by descending frequency, so each canonical spelling becomes the hub node for its misspellings.
        .withColumn(
            "node",
            struct(
                expr("-row_count AS rarity"), stand_in("vehicle_make").alias("name")
            ),
        )
    )
    match_keys = materialize(
        one_edit_keys(
            makes.filter(length("vehicle_make") >= min_length), "vehicle_make", "node"
        )
    )
    leaders = find_component_leaders(
        link_by_shared_key(match_keys, "node", ["position", "rest"])
    )
    members = materialize_for_size_estimate(
        makes.join(leaders, "node", "left").withColumn(
            "leader", coalesce("leader", "node")
        )
    )
    return aggregate_by_component(
        members.drop("node"),
        most_frequent("vehicle_make", "row_count").alias("canonical_make"),
        count("*").alias("cluster_labels"),
    )
