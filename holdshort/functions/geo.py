"""Geometry on a spherical Earth. Angles are in degrees and distances in kilometres."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    lit,
    nanvl,
    pmod,
    radians,
    rint,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


class BoundingBox(NamedTuple):
    """A latitude/longitude box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    @classmethod
    def parse(cls, text: str) -> "BoundingBox":
        """Parse a ``"south north west east"`` string."""
        bounds = [float(bound) for bound in text.split()]
        if len(bounds) != 4 or not (bounds[0] <= bounds[1] and bounds[2] <= bounds[3]):
            raise ValueError(f"expected 'south north west east', got {text!r}")
        return cls(*bounds)

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Return whether a position is inside the box; never true for null or NaN."""
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


WORLD_BOUNDS = BoundingBox(-90.0, 90.0, -180.0, 180.0)


def position_struct() -> Column:
    """Build the ``latitude``/``longitude`` struct that the functions below expect."""
    return struct("latitude", "longitude")


def haversine(start: Column, end: Column) -> Column:
    """Return the haversine of the angle between two ``latitude``/``longitude`` structs; null if either is null.

    It increases monotonically with distance, so it is sufficient for comparing distances.
    """
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) * 0.5)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) * 0.5)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    return sin_half_dlat * sin_half_dlat + cos_lat_product * (
        sin_half_dlon * sin_half_dlon
    )


def haversine_to_km(value: Column) -> Column:
    """Convert a :func:`haversine` value to a great-circle distance."""
    # For antipodal points, rounding can push the square root above 1, where asin returns NaN.
    return nanvl(asin(sqrt(value)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def haversine_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two ``latitude``/``longitude`` structs; null if either is null."""
    return haversine_to_km(haversine(start, end))


def bearing_degrees(start: Column, end: Column) -> Column:
    """Return the initial bearing from ``start`` to ``end``, clockwise from north."""
    start_lat = radians(start["latitude"])
    end_lat = radians(end["latitude"])
    dlon = radians(end["longitude"] - start["longitude"])
    bearing = atan2(
        sin(dlon) * cos(end_lat),
        cos(start_lat) * sin(end_lat) - sin(start_lat) * cos(end_lat) * cos(dlon),
    )
    return pmod(degrees(bearing), lit(360.0))


def dead_reckon_km(
    latitude: Column, longitude: Column, heading: Column, distance_km: Column
) -> list[Column]:
    """Return ECEF x, y and z after a short distance along a heading; valid across the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    heading_rad = radians(heading)
    north_km = distance_km * cos(heading_rad)
    east_km = distance_km * sin(heading_rad)
    axis_distance_km = cos(lat) * EARTH_RADIUS_KM - sin(lat) * north_km
    return [
        axis_distance_km * cos(lon) - east_km * sin(lon),
        axis_distance_km * sin(lon) + east_km * cos(lon),
        sin(lat) * EARTH_RADIUS_KM + cos(lat) * north_km,
    ]


def turn_tenths(before: Column, after: Column) -> Column:
    """Return the ``heading`` change between two structs, in tenths of a degree from -1800 to 1799.

    Integer tenths keep sums over many turns exact. Right turns are positive.
    """

    def to_tenths(heading: Column) -> Column:
        return rint(heading % 360 * 10).cast("long")

    return (
        pmod(
            to_tenths(after["heading"]) - to_tenths(before["heading"]) + 1800, lit(3600)
        )
        - 1800
    )
