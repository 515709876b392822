"""Shared helpers for supervised models: the train/test split by day and evaluation metrics."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from holdshort.functions.times import DAY, EPOCH, floor_datetime
from holdshort.operators.ordering import time_range
from holdshort.workspace import materialize

log = logging.getLogger(__name__)

SEED = 7


@dataclass(frozen=True)
class Evaluated:
    """Test-day predictions and their evaluation metrics. A metric is None if there is no data to compute it."""

    predictions: DataFrame
    quality: dict[str, float | None]

    @classmethod
    def measure(
        cls, model_name: str, predictions: DataFrame, **metrics: Column
    ) -> "Evaluated":
        """Materialize the predictions, then compute and log the evaluation metrics."""
        materialized = materialize(predictions)
        [metrics_row] = materialized.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        ).collect()
        log.info("%s on the test day: %s", model_name, metrics_row.asDict())
        return cls(materialized, metrics_row.asDict())


def last_day(df: DataFrame, time_col: str) -> datetime:
    """Return the start of the last UTC day with data. Splitting there keeps future data out of the training set."""
    _, latest = time_range(df, time_col) or (EPOCH, EPOCH)
    return floor_datetime(latest, DAY)
