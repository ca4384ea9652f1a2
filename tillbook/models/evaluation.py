"""The evaluation result returned by every model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions and their metrics on held-out rows. A metric is None if there are no rows to score."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def build_evaluation(
    model_name: str, predictions: DataFrame, **metrics: float | None
) -> Evaluation:
    logger.info("%s on held-out rows: %s", model_name, metrics)
    return Evaluation(predictions, metrics)
