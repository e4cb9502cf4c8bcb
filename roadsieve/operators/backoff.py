"""Hierarchical backoff: predict a value from the most specific group of training rows with enough support."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from roadsieve.operators.grouping import most_frequent, quantile, ranked_histogram
from roadsieve.operators.skew import skew_join
from roadsieve.session import materialize

# Maps (counts per group and target value, grouping columns, target column) to ``estimate`` and ``support`` per group.
Estimator = Callable[[DataFrame, Sequence[str], str], DataFrame]


def group_median(counts: DataFrame, group: Sequence[str], target: str) -> DataFrame:
    """Compute each group's median, which minimises absolute error."""
    histogram = ranked_histogram(counts, group, target, weight="count")
    return histogram.groupBy(*group).agg(
        quantile(target, 1, 2).alias("estimate"), F.sum("frequency").alias("support")
    )


def group_mode(counts: DataFrame, group: Sequence[str], target: str) -> DataFrame:
    """Compute each group's mode, which maximises accuracy."""
    return counts.groupBy(*group).agg(
        most_frequent(target, "count").alias("estimate"),
        F.sum("count").alias("support"),
    )


@dataclass(frozen=True)
class BackoffModel:
    """Estimates for each feature set in ``levels``, ordered from specific to general, plus a global estimate.

    Feature values must be non-null, because ``estimates`` uses null for the features that a level does not use.
    """

    levels: Sequence[Sequence[str]]
    estimates: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        levels: Sequence[Sequence[str]],
        estimator: Estimator,
        min_support: int,
    ) -> "BackoffModel":
        """Fit all levels in one pass, keeping the global estimate and groups with at least ``min_support`` rows."""
        features = _distinct_features(levels)
        counts = (
            train_df.groupBy(*features, target)
            .count()
            .groupingSets(
                [[*level, target] for level in (*levels, ())], *features, target
            )
            .agg(F.sum("count").alias("count"))
        )
        estimates = estimator(counts, features, target)
        return cls(
            levels,
            materialize(
                estimates.filter(
                    f"support >= {min_support:d} OR {_is_level_sql((), features)}"
                )
            ),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is null only if there were no training rows."""
        features = _distinct_features(self.levels)
        estimate_cols = [f"_estimate_{i}" for i in range(len(self.levels))]
        for level, estimate_col in zip(self.levels, estimate_cols):
            lookup_df = self.estimates.filter(_is_level_sql(level, features)).select(
                *level, col("estimate").alias(estimate_col)
            )
            df = skew_join(df, lookup_df, level, "left")
        return df.withColumn(
            output_col, coalesce(*estimate_cols, self.overall_estimate())
        ).drop(*estimate_cols)

    def overall_estimate(self) -> Column:
        """Return the global estimate, which uses no features and serves as the final fallback and the baseline."""
        return (
            self.estimates.filter(_is_level_sql((), _distinct_features(self.levels)))
            .select("estimate")
            .scalar()
        )


def _distinct_features(levels: Sequence[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(feature for level in levels for feature in level))


def _is_level_sql(level: Sequence[str], features: Sequence[str]) -> str:
    return " AND ".join(
        f"{feature} IS {'NOT NULL' if feature in level else 'NULL'}"
        for feature in features
    )
