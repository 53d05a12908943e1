"""Geospatial helpers for coordinates and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from motefield.functions.numbers import finite_number

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def _parse_degrees(text: Column, max_degrees: int) -> Column:
    return F.when(F.abs(finite_number(text)) <= max_degrees, text.try_cast("double"))


def parse_latitude(text: Column) -> Column:
    """Parse a latitude in degrees, returning null if it is malformed or outside [-90, 90]."""
    return _parse_degrees(text, 90)


def parse_longitude(text: Column) -> Column:
    """Parse a longitude in degrees, returning null if it is malformed or outside [-180, 180]."""
    return _parse_degrees(text, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to geocentric ``x``, ``y`` and ``z`` in km, avoiding special cases at the poles and the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord distance to the great-circle distance; the inverse of :func:`arc_to_chord`."""
    return 2 * EARTH_RADIUS_KM * F.asin(chord_km / (2 * EARTH_RADIUS_KM))
