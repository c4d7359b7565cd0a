"""Geometry on a spherical Earth. Angles are in degrees and distances in nautical miles."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelwatch.config import CELL_DEG, Area
from keelwatch.functions import Operand, sql

# The mean radius of the Earth, the length of a nautical mile, and the approximation that a nautical
# mile is one minute of latitude. On this sphere a degree is slightly more than 60 nautical miles.
EARTH_RADIUS_NM = 3440.065
METRES_PER_NM = 1852.0
NM_PER_DEGREE = 60.0


def haversine_nm(
    lat_a: Operand, lon_a: Operand, lat_b: Operand, lon_b: Operand
) -> Column:
    """Return the great-circle distance between two positions, or null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(sql, (lat_a, lon_a, lat_b, lon_b))
    cos_lat_product = f"cos(radians({lat_a})) * cos(radians({lat_b}))"
    half_chord = f"sqrt({_haversine(lat_a, lat_b)} + {cos_lat_product} * {_haversine(lon_a, lon_b)})"
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return expr(f"nanvl(asin({half_chord}), pi() / 2) * {sql(2 * EARTH_RADIUS_NM)}")


def _haversine(start: str, end: str) -> str:
    return f"pow(sin(radians({end} - {start}) * 0.5D), 2D)"


def is_valid_position(lat: str, lon: str) -> Column:
    """Check whether both coordinates are in range. NaN is invalid."""
    return expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def wrap_longitude(lon: str) -> str:
    """Return SQL that wraps a longitude or longitude difference into [-180, 180), shifting by at most 360 degrees."""
    lon = sql(lon)
    return f"CASE WHEN {lon} >= 180 THEN {lon} - 360 WHEN {lon} < -180 THEN {lon} + 360 ELSE {lon} END"


def midpoint(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> tuple[Column, Column]:
    """The mean latitude and the mean longitude of two nearby positions, also across the 180th meridian."""
    mean_lon = f"({lon_a} + {lon_b}) / 2"
    mid_lon = f"IF(abs({lon_a} - {lon_b}) > 180, {wrap_longitude(f'{mean_lon} + 180')}, {mean_lon})"
    return expr(f"({lat_a} + {lat_b}) / 2"), expr(mid_lon)


def grid_cell(
    lat: str = "lat", lon: str = "lon", cell_deg: float = CELL_DEG
) -> dict[str, Column]:
    """Return the ``cell_lat`` and ``cell_lon`` index columns for a position on a grid of ``cell_deg`` degrees."""
    return {
        "cell_lat": expr(f"CAST(floor({lat} / {sql(cell_deg)}) AS INT)"),
        "cell_lon": expr(f"CAST(floor({lon} / {sql(cell_deg)}) AS INT)"),
    }


def to_ecef(lat: str, lon: str) -> tuple[str, str, str]:
    """Return SQL for ECEF x, y and z in nautical miles, which are continuous across the antimeridian and poles."""
    radius = sql(EARTH_RADIUS_NM)
    return (
        f"{radius} * cos(radians({lat})) * cos(radians({lon}))",
        f"{radius} * cos(radians({lat})) * sin(radians({lon}))",
        f"{radius} * sin(radians({lat}))",
    )


class BoundingBox(NamedTuple):
    """Limits in latitude and longitude. ``west`` exceeds ``east`` across the 180th meridian."""

    south: float
    north: float
    west: float
    east: float

    def holds(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Check whether the box contains the position. The bounds are literals, which enables data skipping."""
        south, north, west, east = map(sql, self)
        lon_operator = "AND" if self.west <= self.east else "OR"
        return expr(
            f"{lat} BETWEEN {south} AND {north} AND ({lon} >= {west} {lon_operator} {lon} <= {east})"
        )


def bounding_box(area: Area) -> BoundingBox:
    """Return a bounding box that fully contains the circular area, at any location on the globe."""
    half_height = area.radius_nm / NM_PER_DEGREE
    south = area.lat - half_height
    north = area.lat + half_height
    if south <= -90 or north >= 90:
        return BoundingBox(max(south, -90.0), min(north, 90.0), -180.0, 180.0)
    # The planar approximation is wider at typical latitudes, but would clip the circle near the poles.
    cos_lat = math.cos(math.radians(area.lat))
    spherical_half_width = math.degrees(
        math.asin(math.sin(area.radius_nm / EARTH_RADIUS_NM) / cos_lat)
    )
    half_width = max(half_height / cos_lat, spherical_half_width * (1 + 1e-9))
    west = area.lon - half_width
    east = area.lon + half_width
    return BoundingBox(
        south,
        north,
        west + 360 if west <= -180 else west,
        east - 360 if east >= 180 else east,
    )
