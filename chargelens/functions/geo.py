"""Geospatial functions for WGS84 coordinates in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MERCATOR_RADIUS_M = 6378137.0


class Position(NamedTuple):
    """A WGS84 coordinate pair in degrees."""

    longitude: float
    latitude: float


CAPITAL = Position(19.0402, 47.4979)


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. NaN fails, as Spark orders it above all numbers."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km using the haversine formula."""
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lon_term = F.sin(F.radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred (ECEF) ``x``, ``y`` and ``z`` coordinates in km.

    Euclidean distances between these points preserve the ordering of great-circle distances, and a
    3D grid over them has no discontinuity at the antimeridian or the poles.
    """
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": parallel_radius * F.cos(F.radians(longitude)),
        "y": parallel_radius * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_length(offsets: Sequence[Column]) -> Column:
    """Return the sum of the squared offsets."""
    first, *rest = (offset * offset for offset in offsets)
    return sum(rest, first)


def mercator_x(longitude: Column) -> Column:
    """Return the Web Mercator (EPSG:3857) easting in metres."""
    return MERCATOR_RADIUS_M * F.radians(longitude)


def mercator_y(latitude: Column) -> Column:
    """Return the Web Mercator northing in metres, or null at and beyond the poles."""
    return F.when(F.abs(latitude) < 90, MERCATOR_RADIUS_M * _mercator_y(latitude))


def mercator_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the Web Mercator distance, about 1.5 times the great-circle distance at 47° north."""
    return (
        F.hypot(
            mercator_x(lon2) - mercator_x(lon1), mercator_y(lat2) - mercator_y(lat1)
        )
        / 1000
    )


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the map tile column for a longitude in [-180, 180); exact for decimal input."""
    return F.floor((longitude + 180) * 2**zoom / 360).cast("int")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the map tile row, counted from the north."""
    return F.floor(2**zoom * (1 - _mercator_y(latitude) / math.pi) / 2).cast("int")


def z_order(latitude: Column, longitude: Column, bits: int = 20) -> Column:
    """Return a Z-order key that clusters nearby positions; out-of-range values are clamped."""
    row = _grid_index(latitude, 90, bits)
    column = _grid_index(longitude, 180, bits)
    return _spread_bits(row) * 2 + _spread_bits(column)


def _mercator_y(latitude: Column) -> Column:
    return F.log(F.tan(math.pi / 4 + F.radians(latitude) / 2))


def _grid_index(degrees: Column, limit: int, bits: int) -> Column:
    clamped = F.greatest(F.least(degrees.cast("double"), F.lit(limit)), F.lit(-limit))
    return F.floor((clamped + limit) / (2 * limit) * (2**bits - 1))


def _spread_bits(value: Column) -> Column:
    """Interleave the value's bits with zeros by parsing its binary digits as base 4."""
    return F.conv(F.bin(value), 4, 10).cast("long")
