"""Default region: the Alps and surrounding airports."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.functions.geo import BoundingBox
from holdshort.settings import DEFAULT_RADIUS_KM
from holdshort.sources.datasets import SCHEMAS

ALPINE_BOX = BoundingBox(south=45.0, north=49.0, west=6.0, east=17.0)

# Airports inside the bounding box, in tracking order: (ICAO code, name, city, country, latitude, longitude).
_TRACKED_AIRPORTS = (
    ("LOWW", "Vienna International Airport", "Vienna", "Austria", 48.1103, 16.5697),
    ("LOWS", "Salzburg Airport", "Salzburg", "Austria", 47.7933, 13.0043),
    ("LOWG", "Graz Airport", "Graz", "Austria", 46.9911, 15.4396),
    ("LOWI", "Innsbruck Airport", "Innsbruck", "Austria", 47.2602, 11.3440),
    ("EDDM", "Munich Airport", "Munich", "Germany", 48.3537, 11.7750),
    ("EDDS", "Stuttgart Airport", "Stuttgart", "Germany", 48.6899, 9.2220),
    ("LSZH", "Zurich Airport", "Zurich", "Switzerland", 47.4647, 8.5492),
    ("LSGG", "Geneva Airport", "Geneva", "Switzerland", 46.2380, 6.1089),
    ("LIMC", "Milan Malpensa Airport", "Milan", "Italy", 45.6306, 8.7281),
    ("LIME", "Milan Bergamo Airport", "Bergamo", "Italy", 45.6739, 9.7042),
    ("LIML", "Milan Linate Airport", "Milan", "Italy", 45.4453, 9.2767),
    ("LIPZ", "Venice Marco Polo Airport", "Venice", "Italy", 45.5053, 12.3519),
    (
        "LJLJ",
        "Ljubljana Jože Pučnik Airport",
        "Ljubljana",
        "Slovenia",
        46.2237,
        14.4576,
    ),
)
# Major airports just outside the bounding box, with the same fields. These are listed but not tracked.
_UNTRACKED_AIRPORTS = (
    ("EDDF", "Frankfurt Airport", "Frankfurt", "Germany", 50.0264, 8.5431),
    ("EDDL", "Düsseldorf Airport", "Düsseldorf", "Germany", 51.2895, 6.7668),
    ("LKPR", "Václav Havel Prague Airport", "Prague", "Czechia", 50.1008, 14.2600),
    ("EPWA", "Warsaw Chopin Airport", "Warsaw", "Poland", 52.1657, 20.9671),
    ("LHBP", "Budapest Ferenc Liszt Airport", "Budapest", "Hungary", 47.4298, 19.2610),
)


def seed_airports(spark: SparkSession) -> DataFrame:
    """Return the default airports, used to seed a store when none are provided."""
    rows = [
        (*airport, DEFAULT_RADIUS_KM, ordinal)
        for ordinal, airport in enumerate(_TRACKED_AIRPORTS)
    ]
    rows += [(*airport, DEFAULT_RADIUS_KM, None) for airport in _UNTRACKED_AIRPORTS]
    return spark.createDataFrame(rows, SCHEMAS["airports"])
