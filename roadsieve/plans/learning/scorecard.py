"""Report model evaluation metrics as a table, so they can be tracked across snapshots."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadsieve.plans.learning.imputation import learn_vehicle_types, learn_vehicle_years
from roadsieve.plans.learning.injury_risk import learn_injury_risk
from roadsieve.sources.archive import Archive


def holdout_scores(spark: SparkSession, archive_path: str) -> DataFrame:
    """Train the year, type and injury models, and return the score and baseline of each that has holdout records."""
    archive = Archive(spark, archive_path)
    scores = [
        asdict(train_model(archive).holdout)
        for train_model in (learn_vehicle_years, learn_vehicle_types, learn_injury_risk)
    ]
    schema = (
        "model string, measure string, records bigint, score double, baseline double"
    )
    return spark.createDataFrame(pa.Table.from_pylist(scores), schema).filter(
        "records > 0"
    )
