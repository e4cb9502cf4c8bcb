"""Predict the probability that a collision causes an injury, using a model trained on earlier years."""

import math
import operator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, ln, when

from roadsieve.datasets import CRASH_DAY, PERSONS_INJURED
from roadsieve.operators.conform import labels
from roadsieve.operators.grouping import melt
from roadsieve.operators.ordered import with_range_slices, with_running_aggregate
from roadsieve.operators.skew import materialize_for_size_estimate, skew_join
from roadsieve.plans.learning.scoring import HoldoutScore, ScoredPredictions
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive

HOLDOUT_FROM = "2025-01-01"

_FEATURE_COLUMNS = (
    "vehicle_type",
    "pre_crash",
    "contributing_factor_1",
    "contributing_factor_2",
)
_COLLISION_COLUMNS = ("collision_id", "data_split", "injured")
_FEATURE_KEY = ("column_name", "field_value")

# Pseudo-count that smooths each injury rate toward the base rate, so rare features get little weight.
_PRIOR_COLLISIONS = 20
_WEIGHT_TYPE = "decimal(14, 12)"


def learn_injury_risk(
    archive: Archive, holdout_from: str = HOLDOUT_FROM
) -> ScoredPredictions:
    """Fit a naive Bayes model on the collisions before ``holdout_from``, then score both data splits.

    A collision's features are the types, manoeuvres and contributing factors of its vehicles. The presence or
    absence of each feature shifts the log-odds by an amount estimated from the training set.
    """
    is_train = col("crash_day") < date.fromisoformat(holdout_from)
    outcomes = archive.crashes(CRASH_DAY, PERSONS_INJURED).filter(
        "crash_day IS NOT NULL AND persons_injured >= 0"
    )
    outcomes = outcomes.select(
        "collision_id",
        when(is_train, "train").otherwise("holdout").alias("data_split"),
        (col("persons_injured") > 0).alias("injured"),
    )
    # Every collision has the constant feature "any", so its counts give the overall injury rate.
    vehicles = skew_join(
        archive.silver(*labels(*_FEATURE_COLUMNS)), outcomes, ["collision_id"]
    ).withColumn("any", lit(""))
    features = materialize(
        melt(vehicles, ["any", *_FEATURE_COLUMNS], keep=_COLLISION_COLUMNS).distinct()
    )

    weighted_features = skew_join(
        features,
        _fit_weights(features.filter("data_split = 'train'")),
        _FEATURE_KEY,
        "left",
    )
    predictions = materialize(
        weighted_features.groupBy(*_COLLISION_COLUMNS).agg(
            expr("1 / (1 + exp(-double(sum(weight)))) AS risk")
        )
    )
    return ScoredPredictions(
        predictions,
        _compute_roc_auc(
            predictions.filter("data_split = 'holdout' AND risk IS NOT NULL")
        ),
    )


def injury_risk(
    spark: SparkSession, archive_path: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Predict the ``risk`` of every Silver collision with a known date and casualty count.

    Casualty counts are never used as features. The ROC AUC on the holdout set is logged.
    """
    return learn_injury_risk(Archive(spark, archive_path), holdout_from).reported()


def _fit_weights(train_df: DataFrame) -> DataFrame:
    """Compute each feature's log-odds weight, as a decimal so that sums do not depend on row order.

    The weight of ``any`` is the intercept: the log-odds of a collision with every feature absent. Every other weight
    is the feature's log-likelihood ratio when present minus its log-likelihood ratio when absent.
    """
    count_exprs = count("*").alias("collisions"), count_if("injured").alias("injuries")
    totals = train_df.filter("column_name = 'any'").agg(*count_exprs).first()
    base_rate = (totals.injuries + 1) / (totals.collisions + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    def log_likelihood_ratio(injuries: Column, collisions: Column) -> Column:
        rate = (injuries + _PRIOR_COLLISIONS * base_rate) / (
            collisions + _PRIOR_COLLISIONS
        )
        return (ln(rate / (1 - rate)) - base_log_odds).cast(_WEIGHT_TYPE)

    injuries = col("injuries")
    collisions = col("collisions")
    features = (
        train_df.groupBy(*_FEATURE_KEY)
        .agg(*count_exprs)
        .withColumns(
            {
                "present": log_likelihood_ratio(injuries, collisions),
                "absent": log_likelihood_ratio(
                    totals.injuries - injuries, totals.collisions - collisions
                ),
            }
        )
    )
    intercept = (
        lit(base_log_odds).cast(_WEIGHT_TYPE)
        + features.select(F.sum("absent")).scalar()
    )
    weight = when(col("column_name") == "any", intercept).otherwise(
        expr("present - absent")
    )
    return materialize_for_size_estimate(
        features.select(*_FEATURE_KEY, weight.alias("weight"))
    )


def _compute_roc_auc(predictions: DataFrame) -> HoldoutScore:
    """Compute ROC AUC: the probability that an injury collision ranks above a non-injury one. Ties count as half."""
    count_exprs = expr("count_if(injured) AS injuries"), expr(
        "count_if(NOT injured) AS harmless"
    )
    counts_by_risk = with_range_slices(
        materialize(predictions.groupBy("risk").agg(*count_exprs)), "risk"
    )
    running_counts = with_running_aggregate(
        counts_by_risk,
        "so_far",
        col("harmless"),
        ["risk"],
        aggregate=F.sum,
        combine=operator.add,
    )
    scores = running_counts.withColumn(
        "beaten", expr("so_far - harmless / 2")
    ).selectExpr(
        "coalesce(sum(injuries + harmless), 0) AS collisions",
        "try_divide(sum(injuries * beaten), double(sum(injuries)) * sum(harmless)) AS area_under_roc",
    )
    return HoldoutScore("injury_risk", "area_under_roc", *scores.first(), baseline=0.5)
