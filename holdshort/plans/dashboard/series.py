"""Pivot congestion history to the wide format that charting tools expect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdshort.plans.dashboard.panels import mean_scores_by_name


def pivot_series(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Pivot to one row per minute: ``time``, then a column per tracked airport name in code point order.

    Spark column names are case-insensitive, so apostrophes are appended to resolve name collisions.
    """
    tracked_airports = airports.filter(col("tracked_ordinal").isNotNull())
    max_pivot_values = int(history.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    names = [
        row["name"]
        for row in tracked_airports.select("name")
        .distinct()
        .orderBy("name")
        .take(max_pivot_values + 1)
    ]
    if len(names) > max_pivot_values:
        raise ValueError(
            f"more than {max_pivot_values} series; raise spark.sql.pivotMaxValues or keep the long form"
        )
    grouped_scores = mean_scores_by_name(history, tracked_airports).groupBy("time")
    return (
        grouped_scores.pivot("metric", names)
        .max("congestion")
        .toDF(*_disambiguate_column_names(["time", *names]))
    )


def _disambiguate_column_names(names: list[str]) -> list[str]:
    seen, unique_names = {""}, []
    for name in names:
        while name.casefold() in seen:
            name += "'"
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names
