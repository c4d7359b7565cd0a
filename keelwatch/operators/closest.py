"""Closest-pair search over grid-based candidate pairs.

All functions take search pings (one row per vessel and timestamp) and read them several times, so
pass a materialized DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from keelwatch.config import CELL_DEG, Search
from keelwatch.functions import sql
from keelwatch.functions.geo import (
    EARTH_RADIUS_NM,
    NM_PER_DEGREE,
    bounding_box,
    grid_cell,
    haversine_nm,
)
from keelwatch.operators.joins import broadcast_if_small, join_sides, tiled_join
from keelwatch.operators.proximity import deduplicate_replicated_pairs, pairs_within
from keelwatch.operators.ranking import first_per_key
from keelwatch.sources.scratch import materialize

# Closest first; the remaining columns break ties deterministically.
CLOSEST_PAIR_ORDER = ("distance_nm", "event_ts", "mmsi_a", "mmsi_b")

# Adjacent cells are joined within square blocks of this many cells per side.
_CELLS_PER_BLOCK = 4
_BLOCK_KEYS = ("event_ts", "block_lat", "block_lon")

_BOUND_SALT_BUCKETS = 32


def candidate_pairs(pings: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Return all vessel pairs that reported at the same timestamp from the same or adjacent grid cells."""
    exploded = _explode_to_blocks(pings, cell_deg)
    pairs = _filter_adjacent_pairs(
        tiled_join(exploded, exploded, _BLOCK_KEYS).filter("mmsi_a < mmsi_b"), cell_deg
    )
    return pairs.withColumn(
        "distance_nm", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b")
    )


def count_candidate_pairs(
    pings: DataFrame, by: Column, cell_deg: float = CELL_DEG
) -> DataFrame:
    """Count candidate ``pairs`` per value of ``by``, an expression on ``event_ts``.

    The result is derived from per-cell ping counts, without generating the pairs.
    """
    cells = (
        pings.withColumns(grid_cell(cell_deg=cell_deg))
        .groupBy("ts", "cell_lat", "cell_lon")
        .agg(
            F.min("lat").alias("lat"),
            F.min("lon").alias("lon"),
            count("*").alias("pings"),
        )
    )
    exploded = _explode_to_blocks(cells, cell_deg)
    # Exclude self-pairs within a cell, and halve the sum because each pair is counted from both sides.
    pair_count = expr(
        "sum(pings_a * IF(lat_a = lat_b AND lon_a = lon_b, pings_b - 1, pings_b)) DIV 2 AS pairs"
    )
    return (
        _filter_adjacent_pairs(join_sides(exploded, exploded, _BLOCK_KEYS), cell_deg)
        .groupBy(by)
        .agg(pair_count)
    )


def guaranteed_radius_nm(search: Search) -> float:
    """Return the distance within which simultaneous pings are always candidates: the area's minimum cell width."""
    box = bounding_box(search.area)
    return (
        search.cell_deg
        * NM_PER_DEGREE
        * math.cos(math.radians(max(-box.south, box.north)))
    )


def _lon_cell_count(cell_deg: float) -> int:
    """Return the number of cells spanning 360 degrees of longitude."""
    return 2 * math.ceil(round(180 / cell_deg, 9))


def _explode_to_blocks(points: DataFrame, cell_deg: float) -> DataFrame:
    """Explode each row to its own block and those of the cells to its north and east; ``raised`` flags the replicas."""

    def build_blocks_sql(own_cell: str, next_cell: str) -> str:
        return f"array_distinct(array(floor({own_cell} / {_CELLS_PER_BLOCK}), floor({next_cell} / {_CELLS_PER_BLOCK})))"

    num_lon_cells = _lon_cell_count(cell_deg)
    lat_blocks = build_blocks_sql("cell_lat", "(cell_lat + 1)")
    lon_blocks = build_blocks_sql(
        f"pmod(cell_lon, {num_lon_cells})", f"pmod(cell_lon + 1, {num_lon_cells})"
    )
    return (
        points.withColumnRenamed("ts", "event_ts")
        .withColumns(grid_cell(cell_deg=cell_deg))
        .selectExpr("*", f"posexplode({lat_blocks}) AS (_north, block_lat)")
        .selectExpr("*", f"posexplode({lon_blocks}) AS (_east, block_lon)")
        .selectExpr("*", "_north + 2 * _east AS raised")
        .drop("cell_lat", "cell_lon", "_north", "_east")
    )


def _filter_adjacent_pairs(joined: DataFrame, cell_deg: float) -> DataFrame:
    return (
        deduplicate_replicated_pairs(joined)
        .filter(_in_adjacent_cells(cell_deg))
        .drop("block_lat", "block_lon")
    )


def _in_adjacent_cells(cell_deg: float) -> Column:
    """Whether sides a and b lie in the same or neighbouring cells, also across the 180th meridian."""
    lat_cell_diff, lon_cell_diff = (
        f"floor({axis}_a / {sql(cell_deg)}) - floor({axis}_b / {sql(cell_deg)})"
        for axis in ("lat", "lon")
    )
    return expr(
        f"abs({lat_cell_diff}) <= 1 AND pmod({lon_cell_diff} + 1, {_lon_cell_count(cell_deg)}) <= 2"
    )


def closest_approach(pings: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Return the closest candidate pair, with no distance threshold, or no rows if there are no candidates."""
    return _closest_vessel_pairs(_pruned_candidate_pairs(pings, 1, cell_deg), 1)


def top_closest_pairs(
    pings: DataFrame, k: int = 100, cell_deg: float = CELL_DEG
) -> DataFrame:
    """Return the ``k`` closest vessel pairs, each at its closest approach, with their ``rank``."""
    top_pairs = _closest_vessel_pairs(_pruned_candidate_pairs(pings, k, cell_deg), k)
    row = struct(*CLOSEST_PAIR_ORDER, *top_pairs.drop(*CLOSEST_PAIR_ORDER).columns)
    ranked = top_pairs.agg(sort_array(collect_list(row)).alias("rows")).select(
        posexplode("rows")
    )
    return ranked.selectExpr("pos + 1 AS rank", "col.*")


def closest_per_group(
    pings: DataFrame,
    by: Sequence[str],
    within_nm: float | None = None,
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Return the closest pair per ``by`` group, among all pairs ``within_nm`` if given, else among candidate pairs."""
    limit_nm = _max_candidate_distance_nm(cell_deg) if within_nm is None else within_nm
    upper_bound = expr("min(struct(distance_nm, event_ts)) AS _bound")
    bounds = materialize(
        _sample_candidate_pairs(pings, cell_deg, by).groupBy(*by).agg(upper_bound)
    )
    bounded = pings.join(broadcast_if_small(bounds), list(by), "left").selectExpr(
        *pings.columns,
        f"least(_bound.distance_nm, {sql(limit_nm)}) AS _radius",
        "_bound.event_ts AS _tie_ts",
    )
    pairs = _pairs_within_bound(bounded, 1, by)
    if within_nm is None:
        pairs = pairs.filter(_in_adjacent_cells(cell_deg))
    return first_per_key(pairs, by, CLOSEST_PAIR_ORDER)


def _max_candidate_distance_nm(cell_deg: float) -> float:
    return math.radians(math.hypot(2 * cell_deg, 2 * cell_deg)) * EARTH_RADIUS_NM


def _closest_vessel_pairs(pairs: DataFrame, k: int) -> DataFrame:
    if k > 1:
        pairs = first_per_key(pairs, ["mmsi_a", "mmsi_b"], ["distance_nm", "event_ts"])
    return pairs.orderBy(*CLOSEST_PAIR_ORDER).limit(k)


def _pruned_candidate_pairs(pings: DataFrame, k: int, cell_deg: float) -> DataFrame:
    """Return a small set of candidates that includes the closest approaches of the ``k`` closest vessel pairs.

    The number of candidates is quadratic in the traffic, so they are not enumerated. Any ``k`` vessel
    pairs give an upper bound on the top-k distances, and only pairs within that bound are generated.
    """
    sampled = _closest_vessel_pairs(_sample_candidate_pairs(pings, cell_deg), k)
    approaches = sampled.selectExpr("distance_nm", "CAST(event_ts AS STRING)").collect()
    radius_nm, tie_ts = (
        max(approaches)
        if len(approaches) == k
        else (_max_candidate_distance_nm(cell_deg), None)
    )
    bounded = pings.withColumns(
        {"_radius": lit(radius_nm), "_tie_ts": lit(tie_ts).cast("timestamp_ntz")}
    )
    return _pairs_within_bound(bounded, k).filter(_in_adjacent_cells(cell_deg))


def _sample_candidate_pairs(
    pings: DataFrame, cell_deg: float, by: Sequence[str] = ()
) -> DataFrame:
    """Sample likely close candidates by pairing each ping with the next ping south in its cell, if any.

    Salting splits a hot cell across tasks. It loosens the bound slightly but does not affect the final result.
    """
    salt = expr(f"pmod(xxhash64(mmsi, ts), {_BOUND_SALT_BUCKETS})")
    cell_window = Window.partitionBy(
        "ts", *by, "cell_lat", "cell_lon", "_salt"
    ).orderBy("lat", "lon", "mmsi")
    return (
        pings.withColumns(grid_cell(cell_deg=cell_deg) | {"_salt": salt})
        .withColumns(
            {
                f"other_{name}": lag(name).over(cell_window)
                for name in ("mmsi", "lat", "lon")
            }
        )
        .filter("other_mmsi IS NOT NULL")
        .select(
            *by,
            least("mmsi", "other_mmsi").alias("mmsi_a"),
            greatest("mmsi", "other_mmsi").alias("mmsi_b"),
            col("ts").alias("event_ts"),
            haversine_nm("lat", "lon", "other_lat", "other_lon").alias("distance_nm"),
        )
    )


def _pairs_within_bound(pings: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the pairs that can match or improve on the bound: distance ``_radius`` at time ``_tie_ts``.

    A bound of zero means that vessels, possibly thousands, report identical positions. In that case
    only timestamps up to ``_tie_ts`` and the lowest MMSIs at each position can rank in the top ``k``.
    """
    tied = limit_vessels_per_position(
        pings.filter("_radius = 0 AND ts <= _tie_ts"), k + 1, by
    )
    eligible = pings.filter("_radius > 0").unionByName(tied).drop("_tie_ts")
    # Pad the radius so the pair that set the bound still matches on a machine that rounds differently.
    eligible = eligible.withColumn("_radius", expr("_radius * (1 + 1e-9)"))
    # No skew handling is needed: a dense cube of this size would have produced a tighter bound.
    return pairs_within(eligible, "_radius", by=[*by, "_radius"], join=join_sides).drop(
        "_radius"
    )


def limit_vessels_per_position(
    pings: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``limit`` lowest MMSIs per position and timestamp, as co-located vessels tie on every distance."""
    return first_per_key(pings, ["ts", *by, "lat", "lon"], ["mmsi"], limit)
