"""Geometry on a spherical Earth. A position is a struct of `latitude` and `longitude` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    degrees,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0

# Widen search areas by this factor so that no neighbour is missed due to floating-point error.
_SAFETY_FACTOR = 1.000001


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = sin(radians(destination.latitude - origin.latitude) / 2)
    sin_half_dlon = sin(radians(destination.longitude - origin.longitude) / 2)
    cos_lat_product = cos(radians(origin.latitude)) * cos(radians(destination.latitude))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def max_latitude_delta(radius_km: Column) -> Column:
    """Return a circle's maximum latitude offset from its centre, in degrees."""
    return degrees(radius_km * (_SAFETY_FACTOR / EARTH_RADIUS_KM))


def max_longitude_delta(latitude: Column, radius_km: Column) -> Column:
    """Return a circle's maximum longitude offset from its centre, in degrees, or 180 if it covers a pole."""
    latitude_delta = max_latitude_delta(radius_km)
    sin_dlon = sin(radians(latitude_delta)) / cos(radians(latitude))
    return when(
        F.abs(latitude) + latitude_delta < 90, degrees(asin(least(sin_dlon, lit(1.0))))
    ).otherwise(180.0)


def _cartesian_km(position: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred x, y and z, avoiding special cases at the poles and antimeridian."""
    latitude = radians(position.latitude)
    longitude = radians(position.longitude)
    axis_distance = EARTH_RADIUS_KM * cos(latitude)
    return (
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def bounding_diameter_km(position: Column) -> Column:
    """Aggregate positions to an upper bound on their pairwise distance, or 0 if all are equal."""
    chord = sqrt(
        sum(F.pow(F.max(coord) - F.min(coord), 2) for coord in _cartesian_km(position))
    )
    return (
        2
        * EARTH_RADIUS_KM
        * _SAFETY_FACTOR
        * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))
    )


def spatial_cell_key(
    position: Column, diameter_km: Column, subdivisions: int = 1
) -> Column:
    """Return a grid cell key. Positions in the same cell are at most `diameter_km / subdivisions` apart.

    If `subdivisions` is a power of two, each subcell is contained in a single full-size cell.
    """
    chord = 2 * EARTH_RADIUS_KM * sin(diameter_km / (2 * EARTH_RADIUS_KM))
    cell_size = chord / (3**0.5 * _SAFETY_FACTOR * subdivisions)
    x, y, z = (floor(coord / cell_size) for coord in _cartesian_km(position))
    return struct(x.alias("x"), y.alias("y"), z.alias("z"))
