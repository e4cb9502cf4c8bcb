"""Detect collision hotspots as connected components of dense cells in a latitude/longitude grid."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit

from roadsieve.datasets import CASUALTIES, UNLINKED_COLLISION_IDS
from roadsieve.functions.numbers import parse_thousandths
from roadsieve.functions.text import UNKNOWN
from roadsieve.operators.components import connected_components
from roadsieve.operators.conform import INTEGER, Field, labels, with_computed_columns
from roadsieve.operators.grouping import most_frequent
from roadsieve.operators.skew import skew_join
from roadsieve.session import temporary_tables
from roadsieve.sources import parquet
from roadsieve.sources.archive import Archive
from roadsieve.sources.lake import Lake

log = logging.getLogger(__name__)

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to find every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def crash_hotspots(
    spark: SparkSession, archive_path: str, root: str | None = None, times_mean: int = 2
) -> DataFrame:
    """Write one row per hotspot, keyed by its minimum cell, with its casualty totals and most frequent street.

    Cells are 0.001 degrees wide. A cell is dense if its collision count exceeds ``times_mean`` times the mean over
    non-empty cells. Adjacent dense cells, including diagonal neighbours, form a hotspot. The number of collisions
    without valid coordinates is logged.
    """
    fields = (
        Field("latitude"),
        Field("longitude"),
        *labels("street_name"),
        *(Field(name, INTEGER) for name in CASUALTIES),
    )
    collisions = Archive(spark, archive_path).crashes(*fields)
    collisions = collisions.filter(~col("collision_id").isin(*UNLINKED_COLLISION_IDS))
    sum_exprs = [
        F.sum(greatest(name, lit(0))).alias(name)
        for name in ("collisions", *CASUALTIES)
    ]
    with temporary_tables(spark) as store_temp:
        street_totals = store_temp(
            with_computed_columns(
                collisions,
                {
                    "lat": parse_thousandths("latitude"),
                    "lon": parse_thousandths("longitude"),
                },
            )
            .withColumns({"node": _grid_cell(), "collisions": lit(1)})
            .groupBy("node", "street_name")
            .agg(*sum_exprs)
        )
        cell_totals = store_temp(street_totals.groupBy("node").agg(*sum_exprs))
        cell_count, located_count, unlocated_count = cell_totals.selectExpr(
            "count(node)",
            "zeroifnull(sum(nvl2(node, collisions, 0)))",
            "zeroifnull(sum(nvl2(node, 0, collisions)))",
        ).first()
        log.info("%d collisions have no usable position", unlocated_count)

        dense_cells = store_temp(
            cell_totals.filter(
                f"node IS NOT NULL AND collisions > {times_mean * located_count // max(cell_count, 1)}"
            )
        )
        hotspot_cells = store_temp(
            dense_cells.join(
                connected_components(_adjacent_cell_edges(dense_cells)), "node", "left"
            )
            .withColumn("hotspot", coalesce("component", "node"))
            .drop("component", "component_size")
        )
        top_streets = (
            skew_join(
                street_totals.filter(col("street_name") != UNKNOWN),
                hotspot_cells.select("node", "hotspot"),
                ["node"],
            )
            .groupBy("hotspot", "street_name")
            .agg(F.sum("collisions").alias("collisions"))
            .groupBy("hotspot")
            .agg(most_frequent("street_name", "collisions").alias("top_street"))
        )
        hotspot_totals = hotspot_cells.groupBy("hotspot").agg(
            count("*").alias("cells"), *sum_exprs
        )
        hotspots = hotspot_totals.join(top_streets, "hotspot", "left")
        path = Lake.at(spark, root).table("gold", "crash_hotspots")
        return parquet.store(hotspots.select("hotspot.*", *hotspots.columns[1:]), path)


def _grid_cell() -> Column:
    """Return the grid cell, or null for out-of-range coordinates and for (0, 0), the unknown-location placeholder."""
    is_in_range = "lat.floor >= -90000 AND lat.ceiling <= 90000 AND lon.floor >= -180000 AND lon.ceiling <= 180000"
    is_known = (
        "lat.floor != 0 OR lat.ceiling != 0 OR lon.floor != 0 OR lon.ceiling != 0"
    )
    return expr(
        f"if({is_in_range} AND ({is_known}), struct(lat.floor AS cell_lat, lon.floor AS cell_lon), NULL)"
    )


def _adjacent_cell_edges(cells: DataFrame) -> DataFrame:
    neighbours_sql = ", ".join(
        f"struct(node.cell_lat + {lat_offset} AS cell_lat, node.cell_lon + {lon_offset} AS cell_lon)"
        for lat_offset, lon_offset in _FORWARD_NEIGHBOUR_OFFSETS
    )
    candidate_edges = cells.selectExpr(
        "node", f"explode(array({neighbours_sql})) AS neighbour"
    )
    return candidate_edges.join(cells.selectExpr("node AS neighbour"), "neighbour")
