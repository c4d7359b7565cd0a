"""Vessel encounter queries: episodes, classification, outcomes and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.operators import clustering, encounters
from keelwatch.plans.closest import SEARCH_PAIRS_SQL, pairs_sql
from keelwatch.plans.pings import (
    CELL_SQL,
    SEARCH_PINGS_SQL,
    VESSEL_FIXES_SQL,
    distance_sql,
    seconds_between_sql,
    stored_search_pings,
    valid_pings,
    vessel_fixes,
)
from keelwatch.plans.tracks import (
    VESSEL_STOPS_SQL,
    build_sessionization_sql,
    vessel_stops,
)

_ENCOUNTER_PAIRS_SQL = build_sessionization_sql(
    f"FROM ({SEARCH_PAIRS_SQL}) WHERE distance_nm <= 0.5",
    "mmsi_a, mmsi_b",
    "event_ts",
    600,
)


def encounter_episodes(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Sessionize the timestamps at which two vessels were within 0.5 nautical miles into encounters."""
    return encounters.episodes(stored_search_pings(spark, data_dir, search))


ENCOUNTER_EPISODES_SQL = f"""
SELECT mmsi_a, mmsi_b, min(event_ts) OVER episode AS start_ts, max(event_ts) OVER episode AS end_ts,
    count(*) OVER episode AS samples, distance_nm AS min_distance_nm, event_ts AS closest_ts, lat_a, lon_a
FROM ({_ENCOUNTER_PAIRS_SQL}) WINDOW episode AS (PARTITION BY mmsi_a, mmsi_b, session)
QUALIFY row_number() OVER (episode ORDER BY distance_nm, event_ts) = 1
"""
_NEAR_MISSES_SQL = (
    f"SELECT * FROM ({ENCOUNTER_EPISODES_SQL}) WHERE min_distance_nm <= 0.1e0"
)
_NEAR_MISS_FIXES_SQL = f"""
SELECT * FROM (SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi FROM ({_NEAR_MISSES_SQL}))
JOIN ({VESSEL_FIXES_SQL}) USING (mmsi)
WHERE ts BETWEEN closest_ts - INTERVAL 10 MINUTE AND closest_ts + INTERVAL 10 MINUTE
"""


def _near_misses(spark: SparkSession, data_dir: str, search: Search) -> DataFrame:
    return encounters.near_misses(encounter_episodes(spark, data_dir, search))


def encounter_geometry(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Classify each encounter as head-on, crossing or same-way, and compute the vessels' relative speed."""
    return encounters.geometry(
        stored_search_pings(spark, data_dir, search, "sog", "cog")
    )


ENCOUNTER_GEOMETRY_SQL = f"""
WITH opening AS (
    SELECT *, a.cog >= 0 AND a.cog < 360 AND b.cog >= 0 AND b.cog < 360 AS usable FROM ({_ENCOUNTER_PAIRS_SQL})
    WHERE gap_s IS NULL OR gap_s > 600
)
SELECT mmsi_a, mmsi_b, event_ts AS start_ts,
    CASE WHEN usable THEN round(180 - abs(180 - abs(a.cog - b.cog)), 3) END AS course_diff,
    CASE WHEN course_diff IS NULL THEN 'unknown' WHEN course_diff < 45 THEN 'same_way'
        WHEN course_diff > 165 THEN 'head_on' ELSE 'crossing' END AS kind,
    CASE WHEN usable THEN sqrt(pow(a.sog * sin(radians(a.cog)) - b.sog * sin(radians(b.cog)), 2)
        + pow(a.sog * cos(radians(a.cog)) - b.sog * cos(radians(b.cog)), 2)) END AS relative_knots
FROM opening
"""


def give_way_conduct(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Identify the give-way vessel in each crossing encounter and compute both vessels' course changes."""
    return encounters.assess_give_way(
        stored_search_pings(spark, data_dir, search, "cog")
    )


GIVE_WAY_CONDUCT_SQL = f"""
WITH sides AS (
    SELECT *, unnest([a, b]) AS own, unnest([b, a]) AS other FROM ({_ENCOUNTER_PAIRS_SQL})
),
views AS MATERIALIZED (
    SELECT mmsi_a, mmsi_b, event_ts AS start_ts, own.mmsi, own.cog, min(distance_nm) OVER episode AS min_distance_nm,
        (other.lon - own.lon) * cos(radians((lat_a + lat_b) / 2)) * cos(radians(own.cog))
            > (other.lat - own.lat) * sin(radians(own.cog)) AS to_starboard,
        first(own.cog) OVER (episode ORDER BY distance_nm, event_ts) AS later,
        CASE WHEN later >= 0 AND later < 360 THEN (later - own.cog + 540) % 360 - 180 END AS turn
    FROM sides WINDOW episode AS (PARTITION BY mmsi_a, mmsi_b, session, own.mmsi)
    QUALIFY event_ts = min(event_ts) OVER episode AND own.cog >= 0 AND own.cog < 360
)
SELECT bound.mmsi AS give_way_mmsi, free.mmsi AS stand_on_mmsi, start_ts, bound.min_distance_nm,
    bound.turn AS give_way_turn_deg, free.turn AS stand_on_turn_deg
FROM views AS bound JOIN views AS free USING (mmsi_a, mmsi_b, start_ts)
WHERE bound.to_starboard AND NOT free.to_starboard
    AND round(180 - abs(180 - abs(bound.cog - free.cog)), 3) BETWEEN 45 AND 165
"""


def encounter_aftermath(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Classify whether each vessel slowed or stopped reporting after a near miss, to identify likely collisions."""
    return encounters.classify_aftermath(
        _near_misses(spark, data_dir, search),
        valid_pings(spark, data_dir, through="sog"),
    )


ENCOUNTER_AFTERMATH_SQL = f"""
SELECT mmsi_a, mmsi_b, closest_ts, mmsi, avg(sog) FILTER (ts <= closest_ts) AS sog_before,
    count(*) FILTER (ts > closest_ts + INTERVAL 2 MINUTE) AS fixes_after,
    avg(sog) FILTER (ts > closest_ts + INTERVAL 2 MINUTE) AS sog_after,
    CASE WHEN fixes_after = 0 THEN 'silent' WHEN sog_before IS NULL OR sog_after IS NULL THEN 'unknown'
        WHEN sog_after < sog_before / 2 THEN 'slowed' ELSE 'continued' END AS outcome
FROM ({_NEAR_MISS_FIXES_SQL}) GROUP BY mmsi_a, mmsi_b, closest_ts, mmsi
"""


def encounter_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return both vessels' full tracks around each near miss, including subsequent low-speed fixes."""
    return encounters.full_tracks(
        _near_misses(spark, data_dir, search),
        valid_pings(spark, data_dir, through="lon"),
    )


ENCOUNTER_TRACKS_SQL = f"""
SELECT mmsi_a, mmsi_b, closest_ts, mmsi, count(*)::INT AS points, list(struct_pack(ts, lat, lon) ORDER BY ts) AS track
FROM ({_NEAR_MISS_FIXES_SQL}) GROUP BY ALL
"""


def vessel_encounter_ranking(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Rank vessels by near-miss count, then by encounter count."""
    return encounters.rank_vessels(encounter_episodes(spark, data_dir, search))


VESSEL_ENCOUNTER_RANKING_SQL = f"""
WITH vessels AS (
    SELECT mmsi, count(*) AS episodes, count(*) FILTER (min_distance_nm <= 0.1e0) AS near_misses,
        count(DISTINCT partner) AS partners, min(min_distance_nm) AS closest_nm,
        first(partner ORDER BY min_distance_nm, partner) AS closest_partner
    FROM (
        SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS partner, min_distance_nm
        FROM ({ENCOUNTER_EPISODES_SQL})
    ) GROUP BY mmsi
)
SELECT *, rank() OVER (ORDER BY near_misses DESC, episodes DESC) AS rank FROM vessels
"""


def vessels_in_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs that intentionally sail together, based on movement rather than ship names."""
    return encounters.find_pairs_in_company(
        vessel_fixes(spark, data_dir, through="sog")
    )


VESSELS_IN_COMPANY_SQL = f"""
WITH moving AS (SELECT * FROM ({VESSEL_FIXES_SQL}) WHERE sog >= 5),
together AS (SELECT * EXCLUDE (a, b) FROM ({pairs_sql("FROM moving")}) WHERE distance_nm <= 0.5)
SELECT mmsi_a, mmsi_b, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS samples,
    avg(distance_nm) AS mean_distance_nm, min(distance_nm) AS min_distance_nm
FROM ({build_sessionization_sql("FROM together", "mmsi_a, mmsi_b", "event_ts", 600)})
GROUP BY mmsi_a, mmsi_b, session HAVING end_ts >= start_ts + INTERVAL 20 MINUTE
"""


def alongside_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs stopped alongside each other, where proximity does not indicate a collision."""
    return encounters.find_alongside_stops(vessel_stops(spark, data_dir))


ALONGSIDE_STOPS_SQL = f"""
WITH stops AS MATERIALIZED ({VESSEL_STOPS_SQL})
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.start_ts AS start_a, b.start_ts AS start_b,
    greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end,
    {seconds_between_sql("overlap_start", "overlap_end")} AS overlap_s,
    {distance_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_nm
FROM stops AS a JOIN stops AS b ON a.mmsi < b.mmsi WHERE overlap_s >= 900 AND distance_nm <= 0.1e0
"""


def near_miss_rate_map(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Compute near misses per 1,000 vessel-hours for each grid cell."""
    return encounters.near_miss_rates(stored_search_pings(spark, data_dir, search))


NEAR_MISS_RATE_MAP_SQL = f"""
WITH traffic AS (
    SELECT cell_lat, cell_lon, count(DISTINCT (mmsi, date_trunc('hour', ts))) AS vessel_hours
    FROM ({SEARCH_PINGS_SQL}) GROUP BY ALL
),
misses AS (SELECT lat_a AS lat, lon_a AS lon, {CELL_SQL} FROM ({_NEAR_MISSES_SQL}))
SELECT cell_lat, cell_lon, vessel_hours, count(lat) AS near_misses,
    1000 * count(lat) / vessel_hours AS rate_per_1000_hours
FROM traffic LEFT JOIN misses USING (cell_lat, cell_lon) GROUP BY cell_lat, cell_lon, vessel_hours
"""


def near_miss_hotspots(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Group near-miss locations into hotspots of arbitrary shape using density-based clustering (DBSCAN)."""
    near_misses = _near_misses(spark, data_dir, search)
    locations = near_misses.selectExpr(
        *encounters.PAIR_KEYS, "start_ts AS ts", "lat_a AS lat", "lon_a AS lon"
    )
    return (
        clustering.hotspots(locations, ties=encounters.PAIR_KEYS)
        .withColumnRenamed("ts", "start_ts")
        .drop("lat", "lon")
    )


NEAR_MISS_HOTSPOTS_SQL = f"""
WITH RECURSIVE places AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY start_ts, mmsi_a, mmsi_b) AS id FROM ({_NEAR_MISSES_SQL})
),
near AS MATERIALIZED (
    SELECT p.id, q.id AS other FROM places AS p JOIN places AS q
        ON {distance_sql("p.lat_a", "p.lon_a", "q.lat_a", "q.lon_a")} <= 1
),
cores AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING count(*) >= 4),
reach (id, origin) AS (
    SELECT id, id FROM cores
    UNION SELECT other, origin FROM reach JOIN near USING (id) WHERE origin < other AND other IN (FROM cores)
),
numbered AS (SELECT id AS other, dense_rank() OVER (ORDER BY min(origin)) AS hotspot FROM reach GROUP BY id)
SELECT mmsi_a, mmsi_b, start_ts,
    CASE WHEN count(*) >= 4 THEN 'core' WHEN count(hotspot) > 0 THEN 'border' ELSE 'noise' END AS role,
    min(hotspot) AS hotspot
FROM places JOIN near USING (id) LEFT JOIN numbered USING (other) GROUP BY mmsi_a, mmsi_b, start_ts
"""
