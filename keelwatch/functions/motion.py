"""Vessel kinematics using a planar approximation, accurate enough over the few miles between nearby vessels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt, try_divide, when

from keelwatch.functions import Operand, to_column, sql
from keelwatch.functions.geo import NM_PER_DEGREE, wrap_longitude


class Vector(NamedTuple):
    """An offset in nautical miles or a velocity in knots."""

    east: Column
    north: Column

    @classmethod
    def named(cls, prefix: str) -> Vector:
        """Build a vector from the columns that :meth:`columns` produced with this prefix."""
        return cls(to_column(f"{prefix}_east"), to_column(f"{prefix}_north"))

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return both components as prefixed columns for ``withColumns``."""
        return {f"{prefix}_east": self.east, f"{prefix}_north": self.north}

    def minus(self, other: Vector) -> Vector:
        """Subtract ``other`` from this vector."""
        return Vector(self.east - other.east, self.north - other.north)

    def scaled(self, factor: Column | float) -> Vector:
        """Multiply the vector by a scalar."""
        return Vector(self.east * factor, self.north * factor)

    def advanced(self, velocity: Vector, duration: Column) -> Vector:
        """Return the offset after moving at ``velocity`` for ``duration``."""
        return Vector(
            self.east + velocity.east * duration, self.north + velocity.north * duration
        )

    def dot(self, other: Vector) -> Column:
        """Return the dot product."""
        return self.east * other.east + self.north * other.north

    def length(self) -> Column:
        """Return the Euclidean length."""
        return sqrt(self.dot(self))


def is_valid_course(cog: str) -> Column:
    """Check whether a course is in [0, 360). Transponders send 360 for unknown."""
    return expr(f"{cog} >= 0 AND {cog} < 360")


def course_difference(cog_a: str, cog_b: str) -> Column:
    """Return the smaller angle between two courses, from 0 to 180 degrees."""
    abs_diff = f"abs({cog_a} - {cog_b})"
    return expr(f"least({abs_diff}, 360 - {abs_diff})")


def turn(from_cog: str, to_cog: str) -> Column:
    """Return the signed course change, positive to starboard, or null unless both courses are valid."""
    return when(
        is_valid_course(from_cog) & is_valid_course(to_cog),
        expr(f"pmod({to_cog} - {from_cog} + 180, 360) - 180"),
    )


def velocity(sog: Operand, cog: str) -> Vector:
    """Convert speed and course over ground to a velocity vector."""
    return Vector(
        expr(f"{sql(sog)} * sin(radians({cog}))"),
        expr(f"{sql(sog)} * cos(radians({cog}))"),
    )


def offset(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Vector:
    """Return the offset of position b relative to position a."""
    cos_mean_lat = f"cos(radians(({lat_a} + {lat_b}) / 2))"
    east = f"{wrap_longitude(f'{lon_b} - {lon_a}')} * {sql(NM_PER_DEGREE)} * {cos_mean_lat}"
    return Vector(expr(east), expr(f"({lat_b} - {lat_a}) * {sql(NM_PER_DEGREE)}"))


def time_to_closest_approach(
    relative_position: Vector, relative_velocity: Vector
) -> Column:
    """Return the time to closest point of approach (TCPA) at constant velocity; null if relative velocity is zero."""
    return try_divide(
        -relative_position.dot(relative_velocity),
        relative_velocity.dot(relative_velocity),
    )
