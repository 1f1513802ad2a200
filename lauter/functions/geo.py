"""Geospatial helpers using 3D Cartesian coordinates, which avoid special cases at the poles and the date line."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin, sqrt, struct

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(longitude: Column, latitude: Column) -> Column:
    """Check whether the coordinates are in range and not the placeholder (0, 0). NaN is out of range."""
    return (
        longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & ((longitude != 0) | (latitude != 0))
    )


def position(longitude: Column, latitude: Column) -> Column:
    """Convert longitude and latitude to a struct of Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *[
            (value * EARTH_RADIUS_METRES).alias(axis)
            for axis, value in zip(AXES, unit_vector)
        ]
    )


def chord_length(surface_metres: float) -> float:
    """Convert the great-circle distance ``surface_metres`` to a straight-line chord length."""
    return (
        2 * EARTH_RADIUS_METRES * math.sin(surface_metres / (2 * EARTH_RADIUS_METRES))
    )


def length(components: list[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def euclidean_distance(left: Column, right: Column) -> Column:
    return length([left[axis] - right[axis] for axis in AXES])
