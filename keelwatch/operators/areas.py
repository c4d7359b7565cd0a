"""Geofencing: match positions against many circular areas, each with its own time range, in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    when,
)

from keelwatch.config import DEFAULT_SEARCH, VICINITY_NM, VOYAGE_GAP_S, Search
from keelwatch.functions.geo import NM_PER_DEGREE, haversine_nm, is_valid_position
from keelwatch.operators.closest import closest_per_group
from keelwatch.operators.joins import broadcast_if_small
from keelwatch.operators.search import (
    drop_jumps_and_duplicates,
    has_ordinary_name,
    in_speed_range,
)
from keelwatch.operators.timeline import aggregate_runs, with_recent_previous


def index_areas(areas: DataFrame) -> DataFrame:
    """Build a spatial index for :func:`join_areas`, with one row per area and one-degree cell it overlaps.

    Areas with a NaN value or an out-of-range centre are dropped.
    """
    lat = col("centre_lat")
    lon = col("centre_lon")
    radius = col("radius_nm")
    half_height = least(radius / NM_PER_DEGREE, lit(180.0)) + 1e-9
    half_width = when(F.abs(lat) + half_height >= 90, 180.0).otherwise(
        degrees(asin(least(sin(radians(half_height)) / cos(radians(lat)), lit(1.0))))
    )
    south = greatest(lat - half_height, lit(-90.0))
    north = least(lat + half_height, lit(90.0))
    west = floor(lon - half_width)
    area_cells = (
        areas.filter(
            is_valid_position("centre_lat", "centre_lon")
            & (radius >= 0)
            & ~isnan(radius)
        )
        .select("area_id", lat, lon, radius, "start_ts", "end_ts")
        .withColumn("_square_lat", explode(sequence(floor(south), floor(north))))
        .withColumn(
            "_square_lon",
            explode(sequence(west, least(floor(lon + half_width), west + 359))),
        )
        .withColumn("_square_lon", pmod("_square_lon", lit(360)))
    )
    return broadcast_if_small(area_cells)


def _distance_from_centre(prefix: str = "") -> Column:
    return haversine_nm("centre_lat", "centre_lon", f"{prefix}lat", f"{prefix}lon")


def _in_period(prefix: str = "") -> Column:
    return col(f"{prefix}ts").between(col("start_ts"), col("end_ts"))


def _is_inside(prefix: str = "") -> Column:
    return coalesce(
        _in_period(prefix) & (_distance_from_centre(prefix) <= col("radius_nm")),
        lit(False),
    )


def join_areas(df: DataFrame, area_index: DataFrame, prefix: str = "") -> DataFrame:
    """Join each row to every area containing its ``ts``, ``lat`` and ``lon`` (column names optionally prefixed)."""
    cell_keys = {
        "_square_lat": floor(f"{prefix}lat"),
        "_square_lon": pmod(floor(f"{prefix}lon"), lit(360)),
    }
    return (
        df.withColumns(cell_keys)
        .join(area_index, list(cell_keys))
        .filter(_is_inside(prefix))
        .drop(*cell_keys)
    )


def closest_approach_per_area(
    pings: DataFrame,
    areas: DataFrame,
    search: Search = DEFAULT_SEARCH,
    within_nm: float = VICINITY_NM,
) -> DataFrame:
    """Find each area's closest approach in valid pings. The area's circle and period override those of ``search``."""
    moving = pings.filter(
        in_speed_range(pings, search) & has_ordinary_name(pings, search.names)
    )
    area_pings = join_areas(moving, index_areas(areas)).select(
        "area_id", "mmsi", "ts", "lat", "lon"
    )
    search_pings = drop_jumps_and_duplicates(area_pings, search.jump_nm, by=["area_id"])
    counts = search_pings.groupBy("area_id").agg(count("*").alias("pings"))
    closest = closest_per_group(search_pings, ["area_id"], within_nm, search.cell_deg)
    return (
        areas.select("area_id")
        .join(counts, "area_id", "left")
        .join(closest, "area_id", "left")
        .fillna(0, ["pings"])
        .select(
            "area_id",
            "pings",
            "mmsi_a",
            "mmsi_b",
            "event_ts",
            "lat_a",
            "lon_a",
            "distance_nm",
        )
    )


def sessionize_visits(
    fixes: DataFrame, areas: DataFrame, gap_s: float = VOYAGE_GAP_S
) -> DataFrame:
    """Sessionize fixes into visits per vessel and area. A fix outside the area or a gap over ``gap_s`` ends a visit."""
    lagged = with_recent_previous(fixes, ["mmsi"], ["ts", "lat", "lon"], gap_s)
    aggs = {"fixes": (F.sum, 1), "nearest_nm": (F.min, _distance_from_centre())}
    visits = aggregate_runs(
        join_areas(lagged, index_areas(areas)),
        ["area_id", "mmsi"],
        _is_inside("prev_"),
        aggs,
    )
    return visits.withColumnsRenamed({"start_ts": "first_ts", "end_ts": "last_ts"})


def crossings(lagged_fixes: DataFrame, area_index: DataFrame) -> DataFrame:
    """Return enter and exit events: a vessel's first fix inside an area and its first fix back outside.

    ``lagged_fixes`` must include ``prev_ts``, ``prev_lat`` and ``prev_lon``. Each fix is looked up by both
    its current and previous position. The end of an area's period does not count as an exit.
    """

    def build_lookup(crossing: str, prefix: str) -> Column:
        position = (
            col(prefix + name).alias(f"at_{name}") for name in ("ts", "lat", "lon")
        )
        return struct(lit(crossing).alias("crossing"), *position)

    lookups = lagged_fixes.select(
        "*", inline(array(build_lookup("enter", ""), build_lookup("exit", "prev_")))
    )
    crossed = when(col("crossing") == "enter", ~_is_inside("prev_")).otherwise(
        _in_period() & ~_is_inside()
    )
    return (
        join_areas(lookups, area_index, "at_")
        .filter(crossed)
        .select("area_id", "mmsi", "ts", "crossing", "lat", "lon")
    )
