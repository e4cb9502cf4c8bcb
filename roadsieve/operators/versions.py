"""Collapse each key's sequence of records into versions (a type 2 slowly changing dimension)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from roadsieve.operators.ordered import SLICE_COLUMN, with_range_slices
from roadsieve.operators.skew import find_hot_keys
from roadsieve.session import materialize


def version_history(
    df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    order: str,
    date_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return one row per run of consecutive records with the same ``tracked_cols``, using null-safe equality.

    ``order`` must be numeric and unique within a key, and ``key`` and ``date_col`` must be non-null. The result has
    the key, the tracked columns, ``version_no``, ``valid_from`` (``date_col`` of the version's first record),
    ``valid_to`` (the next version's ``valid_from``) and ``deliveries`` (the version's record count).

    Hot keys are range-partitioned on ``order`` into slices, which are collapsed independently and then merged. Slice
    boundaries come from ``source`` if given: a table that has all the ``order`` values and is cheaper to read.
    """
    states_df = df.select(
        key,
        order,
        struct(*tracked_cols).alias("state"),
        col(date_col).alias("valid_from"),
    )
    if hot_keys := find_hot_keys(states_df, [key]):
        sliced_df = with_range_slices(states_df, order, balance=source)
        runs_df = materialize(
            _collapse_into_versions(
                sliced_df.withColumn(
                    SLICE_COLUMN, when(hot_keys.test, col(SLICE_COLUMN))
                ),
                [key, SLICE_COLUMN],
                order,
            )
        )
        is_unsliced = col(SLICE_COLUMN).isNull()
        versions_df = runs_df.filter(is_unsliced).unionByName(
            _merge_runs_across_slices(runs_df.filter(~is_unsliced), key)
        )
    else:
        versions_df = _collapse_into_versions(states_df, [key], order)
    return versions_df.select(
        key, "state.*", "version_no", "valid_from", "valid_to", "deliveries"
    )


def _collapse_into_versions(
    df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Collapse each group's consecutive equal states into versions. Both windows share one shuffle and one sort."""
    window = Window.partitionBy(*keys).orderBy(order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = df.withColumns(
        {
            "_starts": ~col("state").eqNullSafe(lag("state").over(window)),
            "_position": row_number().over(window),
            "_end": count("*").over(full_window) + 1,
        }
    ).filter("_starts")
    return changes_df.select(
        *keys,
        "state",
        row_number().over(window).alias("version_no"),
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        (coalesce(lead("_position").over(window), "_end") - col("_position")).alias(
            "deliveries"
        ),
    )


def _merge_runs_across_slices(runs_df: DataFrame, key: str) -> DataFrame:
    """Merge runs that span a slice boundary, and renumber each key's versions across its slices."""
    is_last_run = col("valid_to").isNull()
    return (
        runs_df.join(_compute_slice_boundaries(runs_df, key), [key, SLICE_COLUMN])
        .filter(~(col("continues") & (col("version_no") == 1)))
        .withColumns(
            {
                "version_no": (col("version_no") + col("offset")).cast("int"),
                "valid_to": coalesce("valid_to", "next_start"),
                "deliveries": col("deliveries")
                + when(is_last_run, col("overhang")).otherwise(0),
            }
        )
        .select(*runs_df.columns)
    )


def _compute_slice_boundaries(runs_df: DataFrame, key: str) -> DataFrame:
    """Compute the metadata needed to merge each slice with the other slices of its key.

    ``continues``: whether its first run continues the previous slice's last run. ``offset``: the amount to add to
    its version numbers. ``overhang``: the number of records in later slices that belong to its last run.
    ``next_start``: the ``valid_from`` of the version after that run.
    """
    window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues = col("continues")
    first_change_date = when(continues, col("head.valid_to")).otherwise(
        col("head.valid_from")
    )
    continued_count = F.sum(when(continues, col("head.deliveries"))).over(
        Window.partitionBy(key, "offset")
    )
    return (
        runs_df.groupBy(key, SLICE_COLUMN)
        .agg(
            min_by(
                struct("state", "valid_from", "valid_to", "deliveries"), "version_no"
            ).alias("head"),
            max_by("state", "version_no").alias("tail_state"),
            count("*").alias("runs"),
        )
        .withColumn(
            "continues", col("head.state").eqNullSafe(lag("tail_state").over(window))
        )
        .withColumn(
            "offset",
            F.sum(col("runs") - continues.cast("int")).over(window) - col("runs"),
        )
        .withColumn("carried_on", when(continues, continued_count).otherwise(0))
        .select(
            key,
            SLICE_COLUMN,
            "continues",
            "offset",
            lead("carried_on", 1, 0).over(window).alias("overhang"),
            last(first_change_date, ignorenulls=True)
            .over(following_window)
            .alias("next_start"),
        )
    )
