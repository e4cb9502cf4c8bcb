"""Detect clean records whose values are individually plausible but anomalous in combination."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, struct

from roadsieve.datasets import OCCUPANTS
from roadsieve.functions.text import UNKNOWN
from roadsieve.operators.conform import labels
from roadsieve.operators.ordered import SLICE_COLUMN, with_running_aggregate
from roadsieve.operators.skew import materialize_for_size_estimate, skew_join
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive

# Categorical features used for scoring. Years use five-year buckets and occupant counts use log2 buckets.
_FEATURE_EXPRESSIONS = {
    "type": f"nullif(vehicle_type, '{UNKNOWN}')",
    "make": f"nullif(vehicle_make, '{UNKNOWN}')",
    "year": "string(vehicle_year DIV 5)",
    "occupants": "string(CASE WHEN vehicle_occupants < 0 THEN -1 ELSE ceil(log2(vehicle_occupants + 1D)) END)",
}
# Each pair is a target feature and the context feature it is conditioned on.
_CONDITIONAL_FEATURE_PAIRS = (
    ("type", "make"),
    ("year", "make"),
    ("year", "type"),
    ("occupants", "type"),
)

# Pseudo-count that smooths each context towards the overall distribution, so rare contexts don't inflate scores.
_PRIOR_RECORDS = 5


def record_anomalies(spark: SparkSession, archive_path: str) -> DataFrame:
    """Rank every Silver record by how anomalous its combination of type, make, year and occupants is.

    ``anomaly_score`` is the total surprisal, in bits, of each feature given its context feature, and ``oddest``
    names the largest contributor, such as ``occupants_for_type``. Missing values add nothing to the score.
    ``anomaly_rank`` is one more than the number of records with a higher score. Scores are computed per distinct
    feature combination and ranks per distinct score, so the records themselves are never sorted.
    """
    silver = Archive(spark, archive_path).silver(
        *labels("vehicle_type", "vehicle_make"), OCCUPANTS
    )
    features = struct(
        *(expr(sql).alias(name) for name, sql in _FEATURE_EXPRESSIONS.items())
    )
    records = materialize(silver.withColumn("traits", features))
    combinations = materialize(records.groupBy("traits").count())
    scores = materialize(
        combinations.join(_score_combinations(combinations), "traits", "left").fillna(
            0, "anomaly_score"
        )
    )
    ranked = materialize(
        skew_join(
            scores,
            materialize_for_size_estimate(_rank_scores(scores)),
            ["anomaly_score"],
        )
    )
    return skew_join(records, ranked, ["traits"], counted_in="count").select(
        "anomaly_rank",
        "row_id",
        "unique_id",
        "vehicle_type",
        "vehicle_make",
        "vehicle_year",
        "vehicle_occupants",
        "anomaly_score",
        "oddest",
    )


def _rank_scores(scores: DataFrame) -> DataFrame:
    histogram = scores.groupBy("anomaly_score").agg(F.sum("count").alias("records"))
    with_sort_key = histogram.withColumns(
        {"usualness": -col("anomaly_score"), SLICE_COLUMN: floor(-col("anomaly_score"))}
    )
    running_counts = with_running_aggregate(
        with_sort_key,
        "so_far",
        col("records"),
        ["usualness"],
        aggregate=F.sum,
        combine=operator.add,
    )
    return running_counts.selectExpr(
        "anomaly_score", "so_far - records + 1 AS anomaly_rank"
    )


def _score_combinations(combinations: DataFrame) -> DataFrame:
    """Score feature combinations using leave-one-out counts, so combinations seen only once score higher."""
    stack_args = ", ".join(
        f"'{target}_for_{context}', traits.{context}, traits.{target}"
        for target, context in _CONDITIONAL_FEATURE_PAIRS
    )
    observed = combinations.selectExpr(
        "traits",
        "count",
        f"stack({len(_CONDITIONAL_FEATURE_PAIRS)}, {stack_args}) AS (expectation, context, value)",
    ).dropna(subset=["context", "value"])

    count_groupings = {
        "together": ["context", "value"],
        "in_context": ["context"],
        "with_value": ["value"],
        "total": [],
    }
    with_counts = observed
    for name, columns in count_groupings.items():
        join_keys = ["expectation", *columns]
        with_counts = skew_join(
            with_counts,
            materialize_for_size_estimate(
                observed.groupBy(*join_keys).agg(F.sum("count").alias(name))
            ),
            join_keys,
        )

    probability_sql = f"(together - 1 + {_PRIOR_RECORDS} * with_value / total) / (in_context - 1 + {_PRIOR_RECORDS})"
    return (
        with_counts.withColumn(
            "bits", expr(f"cast(-log2({probability_sql}) AS decimal(8, 4))")
        )
        .groupBy("traits")
        .agg(
            F.sum("bits").cast("double").alias("anomaly_score"),
            F.max(struct("bits", "expectation"))["expectation"].alias("oddest"),
        )
    )
