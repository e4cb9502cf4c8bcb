"""Per-group selections and statistics that reduce each group map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from roadsieve.functions.quoting import identifier, literal


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, order: str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``, and append ``aggregates`` over the key's rows."""
    non_key_sql = ", ".join(identifier(name) for name in df.columns if name not in keys)
    latest = expr(f"max_by(struct({non_key_sql}), {identifier(order)}) AS _latest")
    grouped_df = df.groupBy(*keys).agg(latest, *aggregates)
    select_exprs = [
        identifier(name) if name in keys else f"_latest.{identifier(name)}"
        for name in df.columns
    ]
    return grouped_df.selectExpr(
        *select_exprs, *map(identifier, grouped_df.columns[len(keys) + 1 :])
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task sends at most ``limit`` rows
    per group. That only applies up to a threshold; a larger limit is rejected to avoid sorting a group in one task.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"raise {conf_key} to take {limit} rows per group")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to their mode, breaking ties by the smallest value."""
    return expr(
        f"min(struct(-{identifier(count_col)}, {identifier(value_col)} AS value)).value"
    )


def ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each group's distinct values with ``frequency``, ``rank`` (cumulative frequency) and ``total``.

    This gives exact quantiles without collecting or sorting a group's rows. It is meant for low-cardinality values,
    such as years or days, since one task ranks all of a group's distinct values. Nulls are excluded.
    """
    window = Window.partitionBy(*keys)
    frequency = F.sum(weight) if weight else count("*")
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("frequency"))
    )
    return counts_df.withColumns(
        {
            "rank": F.sum("frequency").over(window.orderBy(value_col)),
            "total": F.sum("frequency").over(window),
        }
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate a ``ranked_histogram`` to the smallest value with at least the given fraction at or below it."""
    return expr(
        f"min({identifier(value_col)}) FILTER (WHERE rank * {denominator:d} >= total * {numerator:d})"
    )


def median(value_col: str) -> Column:
    """Aggregate a ``ranked_histogram`` to its median, averaging the two middle values for an even count."""
    return (
        quantile(value_col, 1, 2)
        + expr(f"min({identifier(value_col)}) FILTER (WHERE rank * 2 > total)")
    ) / 2


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``field_value``, including nulls."""
    stack_args = ", ".join(f"{literal(name)}, {identifier(name)}" for name in columns)
    return df.selectExpr(
        *map(identifier, keep),
        f"stack({len(columns)}, {stack_args}) AS (column_name, field_value)",
    )
