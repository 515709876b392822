"""Classifier that separates actual circling from false positives of the holding rule."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    hypot,
    isnotnull,
    lit,
    nullif,
    radians,
    sin,
    try_divide,
    upper,
    when,
)

from holdshort.functions.times import MINUTE, floor_time
from holdshort.operators.ordering import with_moving_aggregates
from holdshort.operators.tracking import FLIGHT_KEY
from holdshort.plans.models.evaluation import SEED, Evaluated
from holdshort.workspace import materialize

# Moving windows for feature extraction, as (minutes before, minutes after) each report.
_FEATURE_WINDOWS = {"near": (1, 1), "before": (4, 0), "after": (0, 4), "around": (6, 6)}
_BASE_FEATURES = ("distance_km", "altitude_m", "velocity_ms", "vert_rate")


def detect_circling(
    observations: DataFrame, labels: DataFrame, test_start: datetime
) -> Evaluated:
    """Train a random forest on labelled holding reports before ``test_start`` and classify those from then on.

    Class weights are balanced. If either class is missing from the training set, every probability is 0.5.
    """
    candidates, feature_cols = _build_candidate_features(observations)
    examples = materialize(candidates.join(labels, "seq", "left"))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    train = assembled.filter((col("ts") < test_start) & isnotnull("circling"))
    test = assembled.filter(col("ts") >= test_start)

    [(num_positive, num_negative)] = train.agg(
        count_if("circling"), count_if(~col("circling"))
    ).collect()
    if num_positive and num_negative:
        weight = when(col("circling"), num_negative / num_positive).otherwise(1.0)
        classifier = RandomForestClassifier(
            numTrees=20, maxDepth=6, weightCol="weight", seed=SEED
        )
        model = classifier.fit(
            train.withColumns(
                {"label": col("circling").cast("double"), "weight": weight}
            )
        )
        # Copy the model to drop its training summary, whose session is not serializable once it has observed metrics.
        classified = (
            model.copy()
            .transform(test)
            .withColumn("probability", vector_to_array("probability")[1])
        )
    else:
        classified = test.withColumn("probability", lit(0.5))

    predicted = (col("probability") >= 0.5).alias("predicted")
    correct = (col("predicted") == col("circling")).cast("double")
    recall = avg(when(col("circling"), correct))
    specificity = avg(when(~col("circling"), correct))
    return Evaluated.measure(
        "circling detector",
        classified.select(
            "seq", "icao24", "airport_icao", "probability", predicted, "circling"
        ),
        accuracy=avg(correct),
        balanced_accuracy=(recall + specificity) / 2,
    )


def _build_candidate_features(observations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return holding reports with straightness and level-flight features, and the feature column names.

    Straightness is the length of the mean heading vector: 1 on a straight line, near 0 over a full circle.
    Flights are pre-aggregated per minute, so the moving windows do not grow with traffic volume.
    """
    airborne = materialize(
        observations.filter("NOT on_ground")
        .withColumn("callsign", upper(coalesce("callsign", lit(""))))
        .select("seq", "ts", *FLIGHT_KEY, "heading", "is_holding", *_BASE_FEATURES)
        .distinct()
        .withColumn("minute", floor_time("ts", MINUTE))
    )
    # A heading of exactly 0 almost always means the value is missing.
    heading = radians(nullif("heading", lit(0.0)))
    minute_totals = airborne.groupBy(*FLIGHT_KEY, "minute").agg(
        F.sum(sin(heading)).alias("east"),
        F.sum(cos(heading)).alias("north"),
        count(heading).alias("headings"),
        count_if("is_holding").alias("level"),
    )
    aggregates = {
        f"{column}_{name}": (F.sum(column), before * MINUTE, after * MINUTE)
        for name, (before, after) in _FEATURE_WINDOWS.items()
        for column in ("east", "north", "headings", "level")
    }
    features = {}
    for name in _FEATURE_WINDOWS:
        mean_length = try_divide(
            hypot(f"east_{name}", f"north_{name}"), f"headings_{name}"
        )
        features[f"straightness_{name}"] = coalesce(mean_length, lit(1.0))
        features[f"level_{name}"] = col(f"level_{name}")
    moving_sums = with_moving_aggregates(
        minute_totals, FLIGHT_KEY, "minute", aggregates
    )
    minute_features = moving_sums.withColumns(features).select(
        *FLIGHT_KEY, "minute", *features
    )
    return airborne.filter("is_holding").join(
        minute_features, [*FLIGHT_KEY, "minute"]
    ), [*_BASE_FEATURES, *features]
