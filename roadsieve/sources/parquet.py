"""Read Parquet tables and overwrite them in full, by single partition, or by dynamic partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsieve.sources.filesystem import escape_glob, list_entries


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all partitions of a table, with the columns in the order of ``schema``.

    The explicit schema prevents ``run_date`` partition values from being inferred as dates, and allows empty
    tables to be read.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(escape_glob(path)).to(schema.toNullable())


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether the table has any committed file or partition."""
    return bool(list_entries(spark, path))


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite everything at ``path``, including other partitions and unrelated files."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )


def overwrite_partition(
    rows: DataFrame, path: str, column: str, value: str | int
) -> None:
    """Overwrite a single partition, even if ``rows`` is empty, leaving other partitions unchanged."""
    overwrite_table(rows.drop(column), f"{path}/{column}={value}")


def overwrite_dynamic_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite the partitions present in ``rows``; none is replaced until all are written."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", column
    )


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    overwrite_table(rows, path, partition_by)
    return read_table(rows.sparkSession, path, rows.schema)
