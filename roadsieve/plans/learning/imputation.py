"""Impute missing vehicle years and types from records of the same make and model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadsieve.functions.text import UNKNOWN
from roadsieve.operators.backoff import BackoffModel, group_median, group_mode
from roadsieve.operators.conform import labels
from roadsieve.operators.grouping import latest_per_key
from roadsieve.operators.quality import has_route
from roadsieve.operators.rules import DISCARD, QUARANTINE
from roadsieve.plans.learning.scoring import HoldoutScore, ScoredPredictions
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive

_MAKE = "vehicle_make"
_MODEL = "vehicle_model"
_TYPE = "vehicle_type"


def _split_train_holdout(records: DataFrame, needs_imputation: Column) -> DataFrame:
    """Materialize the latest record per key with its ``data_split``, holding out a fifth of the labelled records."""
    data_split = (
        when(needs_imputation, "impute")
        .when(col("unique_id") % 5 == 0, "holdout")
        .otherwise("train")
    )
    with_split = records.select(
        "unique_id",
        "row_id",
        data_split.alias("data_split"),
        _MAKE,
        _MODEL,
        _TYPE,
        "vehicle_year",
    )
    return materialize(latest_per_key(with_split, ["unique_id"]).drop("row_id"))


def _scored(
    model: BackoffModel,
    records: DataFrame,
    target: str,
    prediction_column: str,
    metric: str,
    metric_sql: str,
) -> ScoredPredictions:
    """Predict, then average ``metric_sql`` over the holdout set for the model and its overall-estimate baseline."""
    predictions = model.predict(records, prediction_column)
    holdout = predictions.filter("data_split = 'holdout'").withColumn(
        "baseline", model.overall_estimate()
    )
    metrics = holdout.selectExpr(
        "count(*)",
        *(
            f"avg({metric_sql.format(column)})"
            for column in (prediction_column, "baseline")
        ),
    )
    score = HoldoutScore(target, metric, *metrics.first())
    return ScoredPredictions(
        predictions.select("unique_id", "data_split", target, prediction_column), score
    )


def learn_vehicle_years(archive: Archive) -> ScoredPredictions:
    """Predict each record's vehicle year as the median of its most similar training records."""
    records = archive.records(
        *labels(_MAKE, _MODEL, _TYPE), rows=archive.current_rows()
    )
    records = _split_train_holdout(
        records.filter(~has_route(DISCARD)), has_route(QUARANTINE)
    )
    backoff_levels = [
        (_MAKE, _MODEL, _TYPE),
        (_MODEL,),
        (_MAKE, _TYPE),
        (_MAKE,),
        (_TYPE,),
    ]
    model = BackoffModel.fit(
        records.filter("data_split = 'train'"),
        "vehicle_year",
        backoff_levels,
        group_median,
        min_support=3,
    )
    return _scored(
        model,
        records,
        "vehicle_year",
        "predicted_year",
        "mean_absolute_error",
        "abs({} - vehicle_year)",
    )


def learn_vehicle_types(archive: Archive) -> ScoredPredictions:
    """Predict each Silver record's vehicle type as the mode of its most similar training records."""
    records = _split_train_holdout(
        archive.silver(*labels(_MAKE, _MODEL, _TYPE)), col(_TYPE) == UNKNOWN
    )
    backoff_levels = [(_MAKE, _MODEL), (_MODEL,), (_MAKE,)]
    model = BackoffModel.fit(
        records.filter("data_split = 'train'"),
        _TYPE,
        backoff_levels,
        group_mode,
        min_support=2,
    )
    return _scored(
        model, records, _TYPE, "predicted_type", "accuracy", "int({} = vehicle_type)"
    )


def impute_vehicle_years(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return a predicted year for every key in the latest full snapshot. Quarantined keys are marked ``impute``.

    Logs the holdout error alongside that of a baseline that always predicts the median year.
    """
    return learn_vehicle_years(Archive(spark, archive_path)).reported()


def impute_vehicle_types(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return a predicted type for every key in Silver. Keys with a missing type are marked ``impute``.

    Logs the holdout accuracy alongside that of a baseline that always predicts the most frequent type.
    """
    return learn_vehicle_types(Archive(spark, archive_path)).reported()
