"""Models trained on stored metrics: a short-term congestion forecast and score weights that predict holding."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    pandas_udf,
    sqrt,
    try_divide,
    zeroifnull,
)

from holdshort.functions.numeric import finite_or_null
from holdshort.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    floor_datetime,
    floor_time,
    period_of_day,
    shift_time,
)
from holdshort.operators.ordering import time_range, with_moving_aggregates
from holdshort.operators.scoring import WINDOW_KEY
from holdshort.plans.models.evaluation import Evaluated
from holdshort.plans.trends.series import filter_scored_windows
from holdshort.workspace import materialize

# Length of the time slots used to estimate each airport's daily seasonality.
_SLOT = timedelta(minutes=15)
_TRAILING_WINDOW_MINUTES = (5, 15, 60)
# Maps each fitted weight to the count column it multiplies.
_WEIGHTED_COUNTS = {
    "w_inbound": "inbound_count",
    "w_outbound": "outbound_count",
    "w_holding": "holding_count",
    "w_runway": "runway_load",
}


def forecast_scores(
    metrics: DataFrame, horizon: timedelta = timedelta(minutes=15)
) -> Evaluated:
    """Forecast the last day's scores ``horizon`` ahead with a model trained on the preceding days.

    A linear model combines the airport's recent scores with its time-of-day averages. Missing minutes
    count as a score of 0. Without training data, the forecast falls back to the current score.
    """
    scores = filter_scored_windows(metrics).select(*WINDOW_KEY, "congestion_score")
    _, latest = time_range(scores, "window_start") or (EPOCH, EPOCH)
    test_start = floor_datetime(latest, DAY)
    features, feature_cols = _build_window_features(scores, horizon, test_start)
    targets = _build_forecast_target(scores, "congestion_score", horizon)
    examples = materialize(
        features.join(targets, list(WINDOW_KEY), "left").fillna({"actual": 0.0})
    )
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    train = assembled.where(col("window_start") < test_start - horizon)
    test = assembled.where(col("window_start").between(test_start, latest - horizon))

    if train.isEmpty():
        predictions = test.withColumn("prediction", col("congestion_score"))
    else:
        predictions = (
            LinearRegression(labelCol="actual", regParam=0.01, solver="normal")
            .fit(train)
            .transform(test)
        )
    forecast = greatest(
        coalesce(finite_or_null("prediction"), "congestion_score"), lit(0.0)
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual")) ** 2))

    return Evaluated.measure(
        "congestion forecast",
        predictions.select(
            *WINDOW_KEY, "congestion_score", "actual", forecast.alias("forecast")
        ),
        rmse=rmse("forecast"),
        unchanged_score_rmse=rmse("congestion_score"),
    )


def fit_weights(
    metrics: DataFrame, horizon: timedelta = timedelta(minutes=10), penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression per airport to predict the holding count ``horizon`` ahead from the four counts.

    Spark aggregates the Gram matrix (sums of pairwise products), which is sufficient to compute the
    coefficients and the error. Only that small matrix per airport is sent to Python, never the training rows.
    """
    count_cols = list(_WEIGHTED_COUNTS.values())
    variables = [
        *(col(name).cast("double") for name in count_cols),
        lit(1.0),
        col("actual").cast("double"),
    ]
    size = len(variables)
    product_sums = [
        F.sum(variables[row] * variables[column])
        for row, column in zip(*np.triu_indices(size))
    ]

    @pandas_udf("array<double>")
    def solve_ridge(sums: pd.Series) -> pd.Series:
        upper = np.zeros((len(sums), size, size))
        upper[:, *np.triu_indices(size)] = np.stack(sums.tolist())
        gram = upper + np.triu(upper, 1).swapaxes(1, 2)
        weights = np.linalg.solve(
            gram[:, :-1, :-1] + penalty * np.eye(size - 1), gram[:, :-1, -1:]
        )[..., 0]
        residual_coeffs = np.column_stack([weights, -np.ones(len(sums))])
        squared_error = np.einsum(
            "ai,aij,aj->a", residual_coeffs, gram, residual_coeffs
        ).clip(min=0)
        return pd.Series(list(np.column_stack([weights, squared_error])))

    fitted = col("fitted")
    return (
        metrics.join(
            _build_forecast_target(metrics, "holding_count", horizon), list(WINDOW_KEY)
        )
        .dropna(subset=[*count_cols, "actual"])
        .groupBy("airport_icao")
        .agg(count("*").alias("examples"), array(*product_sums).alias("sums"))
        .withColumn("fitted", solve_ridge("sums"))
        .select(
            "airport_icao",
            "examples",
            *(
                fitted[i].alias(name)
                for i, name in enumerate([*_WEIGHTED_COUNTS, "intercept"])
            ),
            sqrt(fitted[size - 1] / col("examples")).alias("rmse"),
        )
    )


def _build_forecast_target(
    metrics: DataFrame, target_col: str, horizon: timedelta
) -> DataFrame:
    """Return the value of ``target_col`` at ``horizon`` after each window as the ``actual`` column."""
    shifted_start = shift_time("window_start", -horizon).alias("window_start")
    return metrics.select(
        "airport_icao", shifted_start, col(target_col).alias("actual")
    )


def _build_window_features(
    scores: DataFrame, horizon: timedelta, test_start: datetime
) -> tuple[DataFrame, list[str]]:
    """Add trailing means and the seasonal mean scores at the current time and at the forecast horizon.

    Seasonal means use only the *other* training days; including a row's own day would cause target leakage.
    """
    trailing_means = {
        f"mean_{minutes}_min": (
            F.sum(col("congestion_score") / minutes),
            (minutes - 1) * MINUTE,
            timedelta(0),
        )
        for minutes in _TRAILING_WINDOW_MINUTES
    }
    slot_means = (
        scores.where(col("window_start") < test_start)
        .groupBy("airport_icao", floor_time("window_start", _SLOT).alias("slot_start"))
        .agg(F.sum(col("congestion_score") / (_SLOT / MINUTE)).alias("own_day"))
    )
    seasonal_totals = slot_means.groupBy(
        "airport_icao", period_of_day("slot_start", _SLOT).alias("slot")
    ).agg(F.sum("own_day").alias("all_days"))
    day_counts = slot_means.groupBy("airport_icao").agg(
        count_distinct(floor_time("slot_start", DAY)).alias("days")
    )
    other_days = col("days") - (col("slot_start") < test_start).cast("int")
    seasonal_mean = coalesce(
        try_divide(zeroifnull("all_days") - zeroifnull("own_day"), other_days),
        "mean_15_min",
    )

    df = with_moving_aggregates(
        scores, ["airport_icao"], "window_start", trailing_means
    ).join(day_counts, "airport_icao", "left")
    for name, offset in (("usual_now", timedelta(0)), ("usual_then", horizon)):
        df = (
            df.withColumn(
                "slot_start", floor_time(shift_time("window_start", offset), _SLOT)
            )
            .withColumn("slot", period_of_day("slot_start", _SLOT))
            .join(slot_means, ["airport_icao", "slot_start"], "left")
            .join(seasonal_totals, ["airport_icao", "slot"], "left")
            .select(*df.columns, seasonal_mean.alias(name))
        )
    return df, ["congestion_score", *trailing_means, "usual_now", "usual_then"]
