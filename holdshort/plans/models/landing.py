"""Regression model that predicts the time to landing of a descending aircraft."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    zeroifnull,
)

from holdshort.functions.times import seconds_between
from holdshort.operators.tracking import (
    APPROACH_TIME,
    FLIGHT_KEY,
    MOVEMENT_COLUMNS,
    landings,
    with_next_event,
)
from holdshort.plans.models.evaluation import SEED, Evaluated
from holdshort.workspace import materialize

_STATE_FEATURES = ("distance_km", "altitude_m", "velocity_ms", "vert_rate")
# Minimum plausible flying speed, also used as the fallback for missing speeds.
_MIN_SPEED_MS = 40.0
_TREE_DEPTH = 7


def predict_landing_times(observations: DataFrame, test_start: datetime) -> Evaluated:
    """Train on descents before ``test_start`` and predict the time to landing for each report from then on.

    A decision tree groups similar states, and each leaf predicts the median of its training examples.
    Unlike the mean, the median is robust to the few aircraft that are sent into a hold. Without training
    data, the prediction falls back to half the maximum approach time.
    """
    derived_features = {
        "time_to_cover": col("distance_km")
        * 1000
        / greatest("velocity_ms", lit(_MIN_SPEED_MS)),
        "time_to_descend": zeroifnull(try_divide("altitude_m", -col("vert_rate"))),
    }
    assembler = VectorAssembler(
        inputCols=[*_STATE_FEATURES, *derived_features], outputCol="features"
    )
    examples = assembler.transform(
        materialize(_label_descents(observations)).withColumns(derived_features)
    )
    train = examples.filter(col("ts") < test_start)
    test = examples.filter(col("ts") >= test_start)

    [(baseline_s,)] = train.agg(percentile_approx("actual_s", 0.5)).collect()
    if baseline_s is None:
        baseline_s = APPROACH_TIME.total_seconds() / 2
        predictions = test.withColumn("predicted_s", lit(baseline_s))
    else:
        tree = DecisionTreeRegressor(
            maxDepth=_TREE_DEPTH, minInstancesPerNode=10, leafCol="leaf", seed=SEED
        )
        model = tree.fit(train.withColumn("label", log1p("actual_s")))
        leaves = (
            model.transform(train)
            .groupBy("leaf")
            .agg(percentile_approx("actual_s", 0.5).alias("predicted_s"))
        )
        # Safe to broadcast: the tree depth bounds the number of leaves.
        predictions = (
            model.transform(test)
            .join(broadcast(leaves), "leaf", "left")
            .fillna({"predicted_s": baseline_s})
        )

    def median_absolute_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(prediction - col("actual_s")), 0.5)

    return Evaluated.measure(
        "time to landing",
        predictions.select("seq", "airport_icao", "actual_s", "predicted_s"),
        median_error_s=median_absolute_error(col("predicted_s")),
        baseline_median_error_s=median_absolute_error(lit(baseline_s)),
    )


def _label_descents(observations: DataFrame) -> DataFrame:
    """Return airborne inbound observations of flights that go on to land, with the time to landing as ``actual_s``."""
    flights = observations.filter(isnotnull("callsign"))
    observations = materialize(
        flights.select(*MOVEMENT_COLUMNS, "is_inbound", *_STATE_FEATURES)
    )
    inbound = (
        observations.filter("is_inbound AND NOT on_ground")
        .select("seq", "ts", *FLIGHT_KEY, *_STATE_FEATURES)
        .distinct()
    )
    return (
        with_next_event(inbound, landings(observations), "landed_at")
        .filter(isnotnull("landed_at"))
        .select(
            "seq",
            "ts",
            "airport_icao",
            *_STATE_FEATURES,
            seconds_between("ts", "landed_at").alias("actual_s")
        )
    )
