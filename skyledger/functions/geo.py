"""Coordinates and distances on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def haversine_distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the haversine distance to the nearest metre, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = sin(radians(longitude_b - longitude_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(latitude_a))
        * cos(radians(latitude_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    central_angle = 2 * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, lit(0.0))))
    return floor(EARTH_RADIUS_M * central_angle + 0.5)


def to_cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous across the poles and the date line."""
    axis_distance = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }
