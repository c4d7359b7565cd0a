"""Closest approaches in continuous time: vessels rarely report at the very moment at which they are closest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest

from keelwatch.config import COLLISION_NM
from keelwatch.functions import sql, with_costly
from keelwatch.functions.clock import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from keelwatch.functions.geo import haversine_nm, wrap_longitude
from keelwatch.functions.motion import Vector, offset, time_to_closest_approach
from keelwatch.operators.joins import tiled_join
from keelwatch.operators.proximity import (
    CUBE_KEYS,
    explode_to_nearby_cubes,
    deduplicate_replicated_pairs,
)
from keelwatch.operators.ranking import first_per_key
from keelwatch.operators.tracks import legs
from keelwatch.sources.scratch import materialize

# Legs are split into segments of this duration and joined on grid cubes of this size.
_SEGMENT_MICROS = 120 * MICROS_PER_SECOND
_CUBE_NM = 1.5


def interpolated_approaches(
    pings: DataFrame, within_nm: float = COLLISION_NM
) -> DataFrame:
    """Find each vessel pair's closest approach within ``within_nm`` by interpolating the legs of their search pings.

    Legs are split into segments at shared time bucket boundaries. Two segments can only come that close if
    their bounding spheres, each expanded by half the limit, share a cube. While each vessel stays on one
    segment their relative position changes linearly, so the time of closest approach has a closed form.
    """
    segments_by_cube = explode_to_nearby_cubes(
        materialize(_split_legs_by_tick(pings)),
        f"ball_nm + {sql(within_nm)} / 2",
        _CUBE_NM,
    )
    start_offset, end_offset = (
        offset(
            *_interpolated_position_sql(micros, "_a"),
            *_interpolated_position_sql(micros, "_b"),
        )
        for micros in ("since", "until")
    )
    relative_position = Vector.named("start")
    return (
        deduplicate_replicated_pairs(
            tiled_join(segments_by_cube, segments_by_cube, ["tick", *CUBE_KEYS]).filter(
                "mmsi_a < mmsi_b"
            )
        )
        .selectExpr(
            "*",
            "greatest(since_a, since_b) AS since",
            "least(until_a, until_b) AS until",
        )
        .filter("since <= until")
        .withColumns(start_offset.columns("start") | end_offset.columns("end"))
        .withColumn(
            "share",
            time_to_closest_approach(
                relative_position, Vector.named("end").minus(relative_position)
            ),
        )
        .withColumn(
            "closest",
            expr("since + bigint(least(greatest(share, 0), 1) * (until - since))"),
        )
        .transform(
            with_costly,
            "distance_nm",
            haversine_nm(
                *_interpolated_position_sql("closest", "_a"),
                *_interpolated_position_sql("closest", "_b"),
            ),
        )
        .filter(col("distance_nm") <= within_nm)
        .select(
            "mmsi_a",
            "mmsi_b",
            from_epoch_micros("closest").alias("event_ts"),
            "distance_nm",
        )
        .transform(first_per_key, ["mmsi_a", "mmsi_b"], ["distance_nm", "event_ts"])
    )


def _split_legs_by_tick(pings: DataFrame) -> DataFrame:
    """Split each leg into one constant-velocity segment per ``tick``, from ``since`` to ``until`` in microseconds.

    ``lat`` and ``lon`` are the position at time ``middle``; ``ball_nm`` is the segment's bounding radius around it.
    """
    ticks_sql = f"sequence(floor(sailed / {_SEGMENT_MICROS}), floor(arrived / {_SEGMENT_MICROS}))"
    bounding_radius_nm = greatest(
        *(
            haversine_nm("lat", "lon", *_interpolated_position_sql(endpoint))
            for endpoint in ("since", "until")
        )
    )
    return (
        legs(pings)
        .withColumns({"sailed": epoch_micros("prev_ts"), "arrived": epoch_micros("ts")})
        .selectExpr("*", f"explode({ticks_sql}) AS tick")
        .selectExpr(
            "mmsi",
            "tick",
            f"greatest(sailed, tick * {_SEGMENT_MICROS}) AS since",
            f"least(arrived, (tick + 1) * {_SEGMENT_MICROS}) AS until",
            "(since + until) DIV 2 AS middle",
            "(lat - prev_lat) / (arrived - sailed) AS lat_rate",
            f"{wrap_longitude('lon - prev_lon')} / (arrived - sailed) AS lon_rate",
            "prev_lat + lat_rate * (middle - sailed) AS lat",
            "prev_lon + lon_rate * (middle - sailed) AS lon",
        )
        .withColumn("ball_nm", bounding_radius_nm)
    )


def _interpolated_position_sql(micros: str, suffix: str = "") -> tuple[str, str]:
    """Build SQL expressions for a segment's interpolated latitude and longitude at time ``micros``."""
    lat, lon = (
        f"({axis}{suffix} + {axis}_rate{suffix} * ({micros} - middle{suffix}))"
        for axis in ("lat", "lon")
    )
    return lat, lon
