"""Holding stack detection: connected components of grid cells with at least average holding density."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor

from holdshort.workspace import materialize

_CELL_KEY = ["airport_icao", "lat", "lon"]


def find_stack_areas(observations: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Return one row per area, identified by its minimum (lat, lon) cell, with size, traffic and altitude range."""
    cell_visits = materialize(
        observations.where("is_holding")
        .select(
            "seq",
            "airport_icao",
            floor(col("latitude") * cells_per_degree).cast("int").alias("lat"),
            floor(col("longitude") * cells_per_degree).cast("int").alias("lon"),
            "icao24",
            "altitude_m",
        )
        .distinct()
        .groupBy(*_CELL_KEY, "icao24")
        .agg(
            count("*").alias("reports"),
            F.min("altitude_m").alias("lowest"),
            F.max("altitude_m").alias("highest"),
        )
    )
    cell_counts = cell_visits.groupBy(*_CELL_KEY).agg(F.sum("reports").alias("reports"))
    return (
        cell_visits.join(_label_dense_cells(cell_counts), _CELL_KEY)
        .groupBy("airport_icao", "cell_lat", "cell_lon", "cells")
        .agg(
            F.sum("reports").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            F.min("lowest").alias("lowest_m"),
            F.max("highest").alias("highest_m"),
        )
    )


def _label_dense_cells(cell_counts: DataFrame) -> DataFrame:
    """Label each dense cell with its connected component's minimum cell and size, using a flood fill per airport.

    Group size is bounded by geography rather than traffic volume: only cells within the holding
    radius can occur, about 2,000 per airport at mid-latitudes.
    """

    def flood_fill(airport_cells: pd.DataFrame) -> pd.DataFrame:
        dense_cells = airport_cells[
            airport_cells.reports * len(airport_cells) >= airport_cells.reports.sum()
        ]
        coords = list(zip(dense_cells.lat.tolist(), dense_cells.lon.tolist()))
        unvisited, labels = set(coords), {}
        for seed in sorted(coords):
            if seed not in unvisited:
                continue
            unvisited.remove(seed)
            component = [seed]
            for lat, lon in component:
                neighbours = unvisited & {
                    (lat + d_lat, lon + d_lon)
                    for d_lat in (-1, 0, 1)
                    for d_lon in (-1, 0, 1)
                }
                unvisited -= neighbours
                component.extend(neighbours)
            labels.update(dict.fromkeys(component, (*seed, len(component))))
        labels_pdf = pd.DataFrame(
            [labels[coord] for coord in coords],
            dense_cells.index,
            ["cell_lat", "cell_lon", "cells"],
        )
        return dense_cells.drop(columns="reports").join(labels_pdf)

    schema = "airport_icao string, lat int, lon int, cell_lat int, cell_lon int, cells bigint"
    return cell_counts.groupBy("airport_icao").applyInPandas(flood_fill, schema)
