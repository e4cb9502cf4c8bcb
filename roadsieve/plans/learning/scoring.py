"""Result types for evaluating models on holdout data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutScore:
    """A holdout metric for a model and for a baseline without features. Both require a non-empty holdout set."""

    model: str
    measure: str
    records: int
    score: float | None
    baseline: float | None


@dataclass(frozen=True)
class ScoredPredictions:
    """Predictions for all records, with the model's score on the holdout set."""

    predictions: DataFrame
    holdout: HoldoutScore

    def reported(self) -> DataFrame:
        """Log the holdout score and return the predictions."""
        log.info("%s", self.holdout)
        return self.predictions
