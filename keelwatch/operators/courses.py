"""Warnings for vessels that are on a collision course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from keelwatch.config import COLLISION_NM, MAX_KNOTS, VICINITY_NM
from keelwatch.functions import sql, with_costly
from keelwatch.functions.geo import EARTH_RADIUS_NM, NM_PER_DEGREE, haversine_nm
from keelwatch.functions.motion import (
    Vector,
    is_valid_course,
    offset,
    time_to_closest_approach,
    velocity,
)
from keelwatch.operators.joins import tiled_join
from keelwatch.operators.proximity import (
    CUBE_KEYS,
    explode_to_path_cubes,
    deduplicate_replicated_pairs,
    pairs_within,
)

# A cube's side is the distance covered at this speed in the look-ahead time, so most paths span one or two cubes.
_CUBE_KNOTS = 36.0

# Added to the distance threshold when prefiltering, so that rounding errors cannot drop a valid pair.
_TOLERANCE_NM = 1e-6

# Within this many maximum look-ahead distances of a pole, the planar approximation is too distorted to project paths.
_POLAR_LOOKAHEADS = 10

# Upper bound on nautical miles per minute of latitude, which the planar approximation treats as exactly one.
_MILES_PER_ARC_MINUTE = 1.001


def collision_course_warnings(
    pings: DataFrame,
    within_nm: float = COLLISION_NM,
    within_min: float = 10,
    range_nm: float = VICINITY_NM,
) -> DataFrame:
    """Return pairs in range that would pass ``within_nm`` in the look-ahead time at constant course and speed.

    ``pings`` must be materialized search pings. Only vessels whose projected paths come close at about the
    same time are paired, except near the poles, where all pairs within ``range_nm`` are evaluated.
    """
    velocities = (
        pings.filter(is_valid_course("cog"))
        .withColumns(velocity("sog", "cog").columns("knots"))
        .drop("cog")
    )
    lookahead_deg = (range_nm + MAX_KNOTS * within_min / 60) / NM_PER_DEGREE
    polar_lat = 90 - _POLAR_LOOKAHEADS * lookahead_deg

    pairs = converging_pairs(
        velocities.filter(F.abs("lat") <= polar_lat),
        within_nm,
        within_min,
        lookahead_deg,
    )
    warnings = _compute_cpa_warnings(pairs, within_nm, within_min, range_nm)

    polar_pings = velocities.filter(
        f"lat > {polar_lat - lookahead_deg} OR lat < {lookahead_deg - polar_lat}"
    )
    if not polar_pings.isEmpty():
        pairs = pairs_within(polar_pings, range_nm).filter(
            greatest(F.abs("lat_a"), F.abs("lat_b")) > polar_lat
        )
        warnings = warnings.unionByName(
            _compute_cpa_warnings(pairs, within_nm, within_min, range_nm),
            allowMissingColumns=True,
        )
    return warnings.select(
        "mmsi_a", "mmsi_b", "event_ts", "distance_nm", "tcpa_min", "dcpa_nm"
    )


def converging_pairs(
    velocities: DataFrame, within_nm: float, within_min: float, lookahead_deg: float
) -> DataFrame:
    """Return distinct pairs of simultaneous pings whose projected paths may come ``within_nm`` at the same time.

    Each ping is exploded to all cubes along its path. The path is buffered by the maximum error of a pair's
    planar approximation within ``lookahead_deg`` of latitude, plus the maximum deviation due to curvature.
    """
    hours = within_min / 60
    path_nm = f"(sog * {sql(hours)})"
    degrees_per_knot = sql(hours / NM_PER_DEGREE)
    distortion = f"cos(radians(greatest(abs(lat) - {lookahead_deg}, 0))) / cos(radians(abs(lat) + {lookahead_deg}))"
    curvature_margin_nm = (
        f"{path_nm} * {path_nm} / ({sql(EARTH_RADIUS_NM)} * cos(radians(lat)))"
    )
    paths = velocities.withColumn(
        "distortion", expr(distortion) * _MILES_PER_ARC_MINUTE
    ).selectExpr(
        "* EXCEPT (ts, sog, distortion)",
        "ts AS event_ts",
        f"lat + knots_north * {degrees_per_knot} AS to_lat",
        f"lon + knots_east * {degrees_per_knot} / cos(radians(lat)) AS to_lon",
        f"distortion * ({sql(within_nm / 2)} + {path_nm} * (distortion - 1) + {curvature_margin_nm}) AS margin_nm",
    )
    exploded = explode_to_path_cubes(
        paths, "to_lat", "to_lon", "margin_nm", _CUBE_KNOTS * hours + 3 * within_nm
    )
    exploded = exploded.drop("to_lat", "to_lon", "margin_nm")
    pairs = deduplicate_replicated_pairs(
        tiled_join(exploded, exploded, ["event_ts", *CUBE_KEYS]).filter(
            "mmsi_a < mmsi_b"
        )
    )

    rel_pos, rel_vel = _relative_motion()
    end_rel_pos = rel_pos.advanced(rel_vel, lit(hours))
    threshold_nm = within_nm + _TOLERANCE_NM
    for axis_offsets in (
        (rel_pos.north, end_rel_pos.north),
        (rel_pos.east, end_rel_pos.east),
    ):
        pairs = pairs.filter(
            (least(*axis_offsets) <= threshold_nm)
            & (greatest(*axis_offsets) >= -threshold_nm)
        )
    return pairs


def _relative_motion() -> tuple[Vector, Vector]:
    """Return the position and velocity of vessel b relative to vessel a."""
    velocity_a, velocity_b = (
        Vector(col(f"knots_east_{side}"), col(f"knots_north_{side}")) for side in "ab"
    )
    return offset("lat_a", "lon_a", "lat_b", "lon_b"), velocity_b.minus(velocity_a)


def _compute_cpa_warnings(
    pairs: DataFrame, within_nm: float, within_min: float, range_nm: float
) -> DataFrame:
    rel_pos, rel_vel = _relative_motion()
    return (
        with_costly(pairs, "hours", time_to_closest_approach(rel_pos, rel_vel))
        .withColumns(
            {
                "tcpa_min": col("hours") * 60,
                "dcpa_nm": rel_pos.advanced(rel_vel, col("hours")).length(),
            }
        )
        .filter(
            (col("tcpa_min") > 0)
            & (col("tcpa_min") <= within_min)
            & (col("dcpa_nm") <= within_nm)
        )
        .withColumn("distance_nm", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b"))
        .filter(col("distance_nm") <= range_nm)
    )
