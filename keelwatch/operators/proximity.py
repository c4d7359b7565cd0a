"""Distance joins that are exact anywhere on the globe.

Earth-centred (ECEF) space is partitioned into cubes which, unlike a lat/lon grid, have no discontinuity
at the antimeridian and do not narrow at the poles. Each row is replicated to the cubes its search range
intersects, so rows with overlapping ranges match in an ordinary equi-join. Pairs are deduplicated by
keeping only the match in the lowest shared cube (Dittrich and Seeger, "Data Redundancy and Duplicate
Detection in Spatial Join Processing", 2000).

The default ``join`` reads its inputs twice, so materialize those that are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, posexplode

from keelwatch.functions import Operand, to_column, sql
from keelwatch.functions.clock import add_seconds_sql, slots_spanned, time_slot
from keelwatch.functions.geo import NM_PER_DEGREE, to_ecef, haversine_nm
from keelwatch.operators.joins import Join, with_join_filter, tiled_join

CUBE_KEYS = ("cube_x", "cube_y", "cube_z")

# With a cube side of six radii, a self-join replicates each ping to 1.6 cubes on average. Larger
# cubes would mean fewer copies to shuffle, but more distant pairs to discard.
RADII_PER_CUBE = 6

# Added to every radius so that rounding errors cannot drop a pair and a zero radius gives a nonzero cube size.
_TOLERANCE_NM = 1e-7


def with_cube(points: DataFrame, side_nm: Operand) -> DataFrame:
    """Add the :data:`CUBE_KEYS` of the cube containing each row's ``lat`` and ``lon``."""
    axes = to_ecef("lat", "lon")
    return points.selectExpr(
        "*",
        *(
            f"floor({axis} / {sql(side_nm)}) AS {name}"
            for name, axis in zip(CUBE_KEYS, axes)
        ),
    )


def explode_to_nearby_cubes(
    points: DataFrame, buffer_nm: Operand, side_nm: Operand
) -> DataFrame:
    """Replicate each row to every cube (:data:`CUBE_KEYS`) that may contain a position within ``buffer_nm`` of it.

    ``raised`` is a bitmask of the axes on which the row is also replicated to a lower cube.
    """
    ecef_df = points.selectExpr(
        "*",
        *(f"{axis} AS _{name}" for name, axis in zip(CUBE_KEYS, to_ecef("lat", "lon"))),
    )
    return _explode_to_box_cubes(
        ecef_df,
        [(f"_{name}", f"_{name}") for name in CUBE_KEYS],
        buffer_nm,
        side_nm,
        points.columns,
    )


def explode_to_path_cubes(
    points: DataFrame, to_lat: str, to_lon: str, buffer_nm: Operand, side_nm: Operand
) -> DataFrame:
    """Like :func:`explode_to_nearby_cubes`, but for the line segment from each row's position to a second one."""
    endpoints = zip(CUBE_KEYS, to_ecef("lat", "lon"), to_ecef(to_lat, to_lon))
    ecef_df = points.selectExpr(
        "*", *(f"array({start}, {end}) AS _{name}" for name, start, end in endpoints)
    )
    bounds = [(f"array_min(_{name})", f"array_max(_{name})") for name in CUBE_KEYS]
    return _explode_to_box_cubes(ecef_df, bounds, buffer_nm, side_nm, points.columns)


def _explode_to_box_cubes(
    ecef_df: DataFrame,
    bounds: Sequence[tuple[str, str]],
    buffer_nm: Operand,
    side_nm: Operand,
    columns: Sequence[str],
) -> DataFrame:
    """Replicate ``columns`` to the cubes within ``buffer_nm`` of a bounding box, given as (low, high) per axis."""
    buffer, side = sql(buffer_nm), sql(side_nm)
    bit_exprs = []
    for bit, (name, (low, high)) in enumerate(zip(CUBE_KEYS, bounds)):
        min_cube = f"floor(({low} - {buffer}) / {side})"
        max_cube = f"floor(({high} + {buffer}) / {side})"
        ecef_df = ecef_df.selectExpr(
            "*",
            f"posexplode(sequence({min_cube}, {max_cube})) AS (_above_{name}, {name})",
        )
        bit_exprs.append(f"IF(_above_{name} > 0, {1 << bit}, 0)")
    return ecef_df.selectExpr(
        *columns, *CUBE_KEYS, f"{' + '.join(bit_exprs)} AS raised"
    )


def deduplicate_replicated_pairs(joined: DataFrame) -> DataFrame:
    """Keep one match per pair of replicated rows: the one where no axis is ``raised`` on both sides."""
    return joined.filter("raised_a & raised_b = 0").drop("raised_a", "raised_b")


def _reach_and_side(radius_nm: Operand) -> tuple[str, str]:
    buffer = f"({sql(radius_nm)} + {sql(_TOLERANCE_NM)})"
    return buffer, f"{buffer} * {RADII_PER_CUBE}"


def _filter_within_radius(joined: DataFrame, radius_nm: Operand) -> DataFrame:
    """Add ``distance_nm`` and keep pairs within the radius. A latitude prefilter removes most distant pairs."""
    buffer, _ = _reach_and_side(radius_nm)
    return (
        joined.filter(f"abs(lat_a - lat_b) * {sql(NM_PER_DEGREE)} <= {buffer}")
        .withColumn("distance_nm", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b"))
        .filter(to_column("distance_nm") <= to_column(radius_nm))
        .drop(*CUBE_KEYS)
    )


def join_nearby(
    probes: DataFrame,
    targets: DataFrame,
    radius_nm: float,
    on: Sequence[str] = (),
    join: Join = tiled_join,
) -> DataFrame:
    """Join each probe to every target that is at most ``radius_nm`` away and matches on the ``on`` keys.

    Other columns get the suffix ``_a`` (probe) or ``_b`` (target), and ``distance_nm`` is added.
    Only the probes are replicated, so they should be the smaller side.
    """
    buffer, side = _reach_and_side(radius_nm)
    return _filter_within_radius(
        join(
            explode_to_nearby_cubes(probes, buffer, side),
            with_cube(targets, side),
            [*on, *CUBE_KEYS],
        ),
        radius_nm,
    )


def join_nearby_in_time(
    probes: DataFrame,
    targets: DataFrame,
    radius_nm: float,
    before_s: float,
    after_s: float,
    on: Sequence[str] = (),
    join: Join = tiled_join,
) -> DataFrame:
    """Like :func:`join_nearby`, but only for targets from ``before_s`` before a probe's ``ts`` to ``after_s`` after."""
    width_s = _time_bucket_width(before_s + after_s)
    buckets = slots_spanned(
        add_seconds_sql("ts", -before_s), add_seconds_sql("ts", after_s), width_s
    )
    probes = probes.withColumn("_slot", explode(buckets))
    targets = targets.withColumn("_slot", time_slot("ts", width_s))
    range_join = with_join_filter(join, _time_range_sql(before_s, after_s))
    return join_nearby(probes, targets, radius_nm, ["_slot", *on], range_join).drop(
        "_slot"
    )


def _time_bucket_width(span_s: float) -> float:
    return max(3 * span_s, 1)


def _time_range_sql(before_s: float, after_s: float) -> str:
    return f"ts_b BETWEEN {add_seconds_sql('ts_a', -before_s)} AND {add_seconds_sql('ts_a', after_s)}"


def pairs_nearby(
    points: DataFrame, radius_nm: Operand, on: Sequence[str], join: Join = tiled_join
) -> DataFrame:
    """Self-join as in :func:`join_nearby`, using a single shuffle and keeping pairs with ``mmsi_a < mmsi_b``.

    The radius may be the name of one of the ``on`` columns.
    """
    buffer, side = _reach_and_side(radius_nm)
    replicated = explode_to_nearby_cubes(points, f"{buffer} / 2", side)
    return _filter_within_radius(
        deduplicate_replicated_pairs(
            join(replicated, replicated, [*on, *CUBE_KEYS]).filter("mmsi_a < mmsi_b")
        ),
        radius_nm,
    )


def pairs_within(
    pings: DataFrame,
    radius_nm: Operand,
    by: Sequence[str] = (),
    join: Join = tiled_join,
) -> DataFrame:
    """Return vessel pairs within the radius at the same ``event_ts``. Expects one ping per vessel and timestamp."""
    return pairs_nearby(pings, radius_nm, ["ts", *by], join).withColumnRenamed(
        "ts", "event_ts"
    )


def pairs_nearby_in_time(
    pings: DataFrame, radius_nm: float, within_s: float
) -> DataFrame:
    """Like :func:`pairs_nearby`, but for pings that are at most ``within_s`` apart."""
    buckets = slots_spanned(
        "ts", add_seconds_sql("ts", within_s), _time_bucket_width(within_s)
    )
    replicated = pings.select("*", posexplode(buckets).alias("_carried", "_slot"))
    dedup_join = with_join_filter(
        tiled_join,
        f"(_carried_a = 0 OR _carried_b = 0) AND {_time_range_sql(within_s, within_s)}",
    )
    return pairs_nearby(replicated, radius_nm, ["_slot"], dedup_join).drop(
        "_slot", "_carried_a", "_carried_b"
    )
