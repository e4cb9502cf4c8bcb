"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from roadsieve.functions.quoting import is_in_integers, identifier
from roadsieve.session import materialize, shuffle_partitions

# A key with fewer rows than this is not worth salting, regardless of its share of the data.
HOT_ROWS_SETTING = "spark.roadsieve.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

_SAMPLES_PER_HOT_KEY = 200
_SALT_COLUMN = "_salt"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """Frequent keys, identified by hash. Collisions are harmless: the colliding key is simply split as well."""

    hash_sql: str
    pieces_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def test(self) -> Column:
        """A predicate matching rows with a hot key."""
        return is_in_integers(self.hash_sql, self.pieces_by_hash)

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for a row's key; 1 unless the key is hot."""
        cases = [
            when(
                is_in_integers(
                    self.hash_sql,
                    (
                        key_hash
                        for key_hash, n in self.pieces_by_hash.items()
                        if n == num_buckets
                    ),
                ),
                num_buckets,
            )
            for num_buckets in sorted(set(self.pieces_by_hash.values()))
        ]
        return coalesce(*cases, lit(1))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_rows: int | None = None,
    weight: str | None = None,
) -> HotKeys:
    """Find keys that have at least ``hot_rows`` rows and would fill at least half an average shuffle partition.

    The number of hot keys is at most twice the shuffle partition count. ``weight`` optionally names a row weight
    column. Hot keys only affect partitioning, never query results, so unweighted counts are estimated from a sample.
    """
    hot_rows = hot_rows or int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    fraction = 1.0 if weight else min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    dtypes = dict(df.dtypes)
    hash_sql = f"xxhash64({', '.join(f'try_cast({identifier(key)} AS {dtypes[key]})' for key in keys)})"
    # The rollup's grand total sorts first.
    key_counts = (
        df.sample(fraction, seed=0)
        .select(
            expr(hash_sql).alias("hash"),
            (col(weight) if weight else lit(1)).alias("rows"),
        )
        .rollup("hash")
        .agg(F.sum("rows").alias("rows"))
        .orderBy(desc("rows"), "hash")
        .take(1 + max_hot_keys)
    )
    threshold = max(
        hot_rows * fraction, key_counts[0].rows / max_hot_keys if key_counts else 0
    )
    return HotKeys(
        hash_sql,
        {
            row.hash: 2 << int(log2(row.rows / threshold))
            for row in key_counts[1:]
            if row.rows >= threshold
        },
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes, which is very large if no statistics are available."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to give the optimiser an accurate size, unless it is already known to fit a broadcast.

    An aggregate is estimated to be about as large as its input, even if it has only a few rows. Knowing its actual
    size before a join can avoid shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the keys of ``filter_df`` if they can be broadcast; otherwise return ``df`` unchanged.

    This avoids shuffling a large table when only a few keys are needed. Downstream steps must not rely on the filter.
    """
    keys_df = filter_df.select(key)
    return (
        df.join(broadcast(keys_df), key, "left_semi") if fits_broadcast(keys_df) else df
    )


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_rows: int | None = None,
    spread_by: str | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Equi-join ``left_df``, whose join keys may be skewed, to ``right_df``. The result matches a regular join.

    ``right_df`` is broadcast if it is small enough; otherwise this falls back to ``salted_join``. Spark's AQE skew
    join optimisation is no substitute, as it does not apply when either side is aggregated on the join key.

    ``counted_in`` may name a ``right_df`` column with each key's row count in ``left_df``, which saves a scan.
    """
    _validate_join_type(how)
    if fits_broadcast(right_df):
        return left_df.join(broadcast(right_df), list(keys), how)
    hot_keys = find_hot_keys(
        right_df if counted_in else left_df, keys, hot_rows, counted_in
    )
    return salted_join(left_df, right_df, keys, hot_keys, how, spread_by=spread_by)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Join by salting the hot keys in ``left_df`` and replicating their ``right_df`` rows for each salt value.

    The salt is derived from the column ``spread_by``, or else from the input partition ID. Neither depends on row
    order, so a retried task sends every row to the same partition.
    """
    _validate_join_type(how)
    if not hot_keys:
        return left_df.join(right_df, list(keys), how)

    salt_source = F.hash(spread_by) if spread_by else spark_partition_id()
    salted_df = left_df.withColumn(_SALT_COLUMN, pmod(salt_source, hot_keys.pieces))
    replicated_df = right_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), hot_keys.pieces - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _validate_join_type(how: str) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"a salted join must be one of {', '.join(_JOIN_TYPES)}, not {how!r}"
        )
