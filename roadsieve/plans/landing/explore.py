"""Exploratory queries on a raw snapshot."""

from pyspark.sql import DataFrame

from roadsieve.operators.conform import select_renamed
from roadsieve.sources.csv_text import read_csv_text
from roadsieve.sources.lake import Lake
from roadsieve.sources.snapshots import newest_snapshot


def distinct_values(lake: Lake, column: str, variant: str = "full") -> DataFrame:
    """Return the distinct raw values of a column in the latest snapshot. Null markers are read as null."""
    snapshot = newest_snapshot(lake.spark, lake.landing_folder(variant))
    return select_renamed(
        read_csv_text(lake.spark, snapshot.path), {column: column.lower()}
    ).distinct()
