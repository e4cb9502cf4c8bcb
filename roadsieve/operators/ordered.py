"""Running aggregates over sequences that are too large for one task.

A sequence is range-partitioned into consecutive slices. Each slice is scanned independently, and a table with one
row per slice propagates the aggregate across slice boundaries.
"""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag

from roadsieve.session import shuffle_partitions

SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 100


def with_range_slices(
    df: DataFrame, column: str, balance: DataFrame | None = None
) -> DataFrame:
    """Add ``SLICE_COLUMN``, which buckets rows into evenly sized, ascending ranges of the numeric ``column``.

    The boundaries are quantiles, taken from ``balance`` if given, so they adapt to sparse and clustered values.
    They are computed eagerly, so a retried task assigns its rows to the same slices.
    """
    values_df = (df if balance is None else balance).select(column)
    num_slices = 4 * shuffle_partitions(df.sparkSession)
    # One task merges all quantile summaries, so they are built from a sample of bounded size.
    sample_df = values_df.sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / max(values_df.count(), 1)), seed=0
    )
    bounds = sample_df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    ) or [0.0]
    return Bucketizer(
        splits=[-inf, *sorted(set(bounds)), inf],
        inputCol=column,
        outputCol=SLICE_COLUMN,
    ).transform(df)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    *,
    keys: Sequence[str] = (),
    aggregate: Callable[[Column], Column] = F.max,
    combine: Callable[[Column, Column], Column] = greatest,
    include_current: bool = True,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value`` per key; by default the running maximum.

    ``df`` is read twice and must have a ``SLICE_COLUMN`` that is non-decreasing in ``order``. ``aggregate`` must
    accept its own partial results as input, and ``combine`` merges two partial results.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    prefix_df = (
        df.groupBy(*slice_keys)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate(col("_carried")).over(slice_window))
        .withColumn("_carried", lag("_carried").over(slice_window))
    )
    frame_end = Window.currentRow if include_current else -1
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local_agg = col(output_col)
    prefix_agg = col("_carried")
    return (
        df.withColumn(output_col, aggregate(value).over(running_window))
        .join(prefix_df, slice_keys)
        .withColumn(
            output_col, coalesce(combine(prefix_agg, local_agg), local_agg, prefix_agg)
        )
        .drop("_carried")
    )
