"""Spatial aggregations of vessel traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.operators import clustering, traffic
from keelwatch.plans.closest import SEARCH_PAIRS_SQL
from keelwatch.plans.pings import (
    CELL_SQL,
    FIX_STEPS_SQL,
    VALID_PINGS_SQL,
    VESSEL_FIXES_SQL,
    stored_search_pings,
    valid_pings,
    vessel_fixes,
)
from keelwatch.plans.tracks import LEGS_SQL
from keelwatch.sources.scratch import make_scratch_path
from keelwatch.sources.stored import PartitionedTable


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by grid cell and ship type, with per-cell subtotals and a grand total."""
    return traffic.density_grid(vessel_fixes(spark, data_dir, through="ship_type"))


TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT CASE grouping(cell_lat, ship_type) WHEN 0 THEN 'cell_type' WHEN 1 THEN 'cell' ELSE 'total' END AS level,
    cell_lat, cell_lon, ship_type, count(*) AS fixes, count(DISTINCT mmsi) AS vessels,
    count(*) FILTER (sog >= 5) AS transit_fixes, avg(sog) AS mean_sog
FROM (SELECT mmsi, sog, {CELL_SQL}, coalesce(nullif(ship_type, ''), 'Undefined') AS ship_type FROM ({VESSEL_FIXES_SQL}))
GROUP BY GROUPING SETS ((cell_lat, cell_lon, ship_type), (cell_lat, cell_lon), ())
"""


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed graph of movements between grid cells, showing shipping lanes and their direction."""
    return traffic.cell_flows(vessel_fixes(spark, data_dir, through="lon"))


CELL_FLOWS_SQL = f"""
WITH flows AS MATERIALIZED (
    SELECT floor(prev_lat / 0.15e0)::INT AS from_cell_lat, floor(prev_lon / 0.15e0)::INT AS from_cell_lon,
        floor(lat / 0.15e0)::INT AS to_cell_lat, floor(lon / 0.15e0)::INT AS to_cell_lon,
        count(*) AS legs, count(DISTINCT mmsi) AS vessels
    FROM ({LEGS_SQL}) WHERE from_cell_lat <> to_cell_lat OR from_cell_lon <> to_cell_lon GROUP BY ALL
)
SELECT flows.*, coalesce(back.legs, 0) AS opposite_legs
FROM flows LEFT JOIN flows AS back (to_cell_lat, to_cell_lon, from_cell_lat, from_cell_lon)
    USING (from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon)
"""


def anchorage_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anchorages and harbours as connected components of grid cells where multiple vessels were stationary."""
    return clustering.anchorages(vessel_fixes(spark, data_dir, through="sog"))


ANCHORAGE_DISCOVERY_SQL = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT [floor(lat / 0.005e0)::INT, floor(lon / 0.005e0)::INT] AS cell, count(DISTINCT mmsi) AS vessels
    FROM ({VESSEL_FIXES_SQL}) WHERE sog < 0.3e0 GROUP BY ALL HAVING vessels >= 2
),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM cells AS a JOIN cells AS b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
reach (cell, origin) AS (
    SELECT cell, cell FROM cells UNION SELECT other, origin FROM reach JOIN touching USING (cell) WHERE origin < other
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, vessels, root[1] AS root_cell_lat, root[2] AS root_cell_lon,
    count(*) OVER (PARTITION BY root) AS anchorage_cells
FROM cells JOIN (SELECT cell, min(origin) AS root FROM reach GROUP BY cell) USING (cell)
"""


def approx_vessels_per_cell(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and overall distinct vessel counts per cell from persisted daily sketches."""
    path = f"{output_dir or make_scratch_path(spark, 'traffic')}/vessel_sketches"
    sketch_table = PartitionedTable(
        spark,
        path,
        "cell_lat int, cell_lon int, pings bigint, sketch binary, day date",
        "day",
    )
    sketch_table.replace(traffic.vessel_sketches(valid_pings(spark, data_dir)))
    return traffic.vessel_estimates(sketch_table.read())


EXACT_VESSELS_PER_CELL_SQL = f"""
SELECT {CELL_SQL}, period, count(*) AS pings, count(DISTINCT mmsi) AS vessels
FROM (SELECT *, unnest([ts::DATE::VARCHAR, 'all']) AS period FROM ({VALID_PINGS_SQL})) GROUP BY ALL
"""


def approx_passing_distances(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Estimate passing distance quantiles per pair of ship types, for calibrating the collision distance threshold."""
    return traffic.passing_distances(
        stored_search_pings(spark, data_dir, search, "ship_type")
    )


ALL_PASSING_DISTANCES_SQL = f"""
SELECT list_sort([coalesce(nullif(kind, ''), 'Undefined') FOR kind IN [a.ship_type, b.ship_type]]) AS ship_types,
    list(distance_nm ORDER BY distance_nm) AS distances
FROM ({SEARCH_PAIRS_SQL}) WHERE distance_nm <= 5 GROUP BY ALL
"""


def approx_reporting_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting interval quantiles for moving vessels in each cell."""
    return traffic.reporting_intervals(vessel_fixes(spark, data_dir, through="sog"))


ALL_REPORTING_INTERVALS_SQL = f"""
SELECT [floor(prev_lat / 0.15e0)::INT, floor(prev_lon / 0.15e0)::INT] AS cell,
    list(elapsed_s ORDER BY elapsed_s) AS intervals
FROM ({FIX_STEPS_SQL}) WHERE elapsed_s <= 1800 AND prev_sog >= 5 GROUP BY ALL
"""
