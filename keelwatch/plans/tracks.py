"""Per-vessel track queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.jobs import track_export
from keelwatch.operators import areas, hulls, last_good, simplify, tracks
from keelwatch.operators.search import search_pings
from keelwatch.plans.closest import DISTANCE_FROM_AREA_CENTRE_SQL, VALID_AREAS_SQL
from keelwatch.plans.pings import (
    FIX_STEPS_SQL,
    SEARCH_PINGS_SQL,
    VESSEL_FIXES_SQL,
    seconds_between_sql,
    valid_pings,
    vessel_fixes,
)
from keelwatch.sources.scratch import make_scratch_path
from keelwatch.sources.tables import load_table

LEGS_SQL = f"SELECT * FROM ({FIX_STEPS_SQL}) WHERE elapsed_s <= 600 AND step_nm <= 5"


def build_sessionization_sql(
    source_sql: str, partition_keys: str, ts_col: str, max_gap_s: int
) -> str:
    """Build SQL that adds a per-key ``session`` number to ``source_sql``, incremented at gaps over ``max_gap_s``."""
    return f"""
    SELECT *, count(*) FILTER (gap_s > {max_gap_s}) OVER (PARTITION BY {partition_keys} ORDER BY {ts_col}) AS session
    FROM (SELECT *, {seconds_between_sql(f"lag({ts_col}) OVER (PARTITION BY {partition_keys} ORDER BY {ts_col})", ts_col)} AS gap_s FROM ({source_sql}))
    """


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vessel's fixes into voyages at gaps over 30 minutes, with distance and speed statistics."""
    return tracks.voyages(vessel_fixes(spark, data_dir, through="sog"))


VOYAGE_SEGMENTS_SQL = f"""
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes,
    coalesce(sum(step_nm) FILTER (gap_s <= 1800 AND step_nm <= 5), 0) AS sailed_nm,
    count(*) FILTER (gap_s <= 1800 AND step_nm > 5) AS jumps, avg(sog) AS mean_sog, max(sog) AS max_sog
FROM ({build_sessionization_sql(FIX_STEPS_SQL, "mmsi", "ts", 1800)}) GROUP BY mmsi, session
"""


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and location of each vessel stop lasting at least 15 minutes."""
    return tracks.stops(vessel_fixes(spark, data_dir, through="sog"))


VESSEL_STOPS_SQL = f"""
WITH with_speed AS (SELECT * FROM ({VESSEL_FIXES_SQL}) WHERE sog IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (sog >= 0.3e0) OVER (PARTITION BY mmsi ORDER BY ts) AS moves
    FROM ({build_sessionization_sql("FROM with_speed", "mmsi", "ts", 1800)})
)
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes,
    list(lat ORDER BY lat)[(count(*) + 1) // 2] AS lat, list(lon ORDER BY lon)[(count(*) + 1) // 2] AS lon
FROM numbered WHERE sog < 0.3e0 GROUP BY mmsi, session, moves HAVING end_ts >= start_ts + INTERVAL 15 MINUTE
"""


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to whole minutes by interpolating along each leg."""
    return tracks.resample(
        vessel_fixes(spark, data_dir, through="lon")
    ).withColumnRenamed("tick_ts", "minute_ts")


RESAMPLED_TRACKS_SQL = f"""
WITH minutes AS (
    SELECT *, unnest(range(date_trunc('minute', prev_ts) + INTERVAL 1 MINUTE, ts, INTERVAL 1 MINUTE)) AS minute_ts
    FROM ({LEGS_SQL})
),
moved AS (
    SELECT *, {seconds_between_sql("prev_ts", "minute_ts")} / elapsed_s AS part,
        prev_lon + part * (lon - prev_lon - 360 * floor((lon - prev_lon + 180) / 360)) AS unwrapped
    FROM minutes
)
SELECT mmsi, minute_ts, prev_lat + part * (lat - prev_lat) AS lat,
    unwrapped - 360 * floor((unwrapped + 180) / 360) AS lon, true AS interpolated
FROM moved
UNION ALL SELECT mmsi, ts, lat, lon, false FROM ({VESSEL_FIXES_SQL}) WHERE ts = date_trunc('minute', ts)
"""


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for storage and plotting. Dropped fixes can be reconstructed to within 0.05 nautical miles."""
    return simplify.simplify(vessel_fixes(spark, data_dir, through="lon"))


def track_geojson_export(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Return daily vessel tracks in the search area and write them as newline-delimited GeoJSON, partitioned by day."""
    pings = search_pings(valid_pings(spark, data_dir, through="ship_name"), search)
    return track_export.export(
        pings, f"{output_dir or make_scratch_path(spark, 'export')}/daily_tracks"
    )


DAILY_TRACKS_SQL = f"""
SELECT mmsi, ts::DATE AS day, count(*) AS points, coalesce(nullif(arg_max(ship_name, ts), ''), 'Unknown') AS name,
    list([lon, lat] ORDER BY ts) AS coordinates
FROM ({SEARCH_PINGS_SQL}) GROUP BY ALL
"""


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance sailed and time spent in transit, moving slowly and stationary, per vessel and day."""
    return tracks.daily_activity(vessel_fixes(spark, data_dir, through="sog"))


VESSEL_DAILY_ACTIVITY_SQL = f"""
WITH days AS (SELECT mmsi, ts::DATE AS day, count(*) AS fixes FROM ({VESSEL_FIXES_SQL}) GROUP BY ALL)
SELECT mmsi, day, fixes, coalesce(sum(step_nm), 0) AS sailed_nm,
    coalesce(sum(elapsed_s) FILTER (prev_sog >= 5), 0) AS transit_s,
    coalesce(sum(elapsed_s) FILTER (prev_sog >= 0.3e0 AND prev_sog < 5), 0) AS slow_s,
    coalesce(sum(elapsed_s) FILTER (prev_sog < 0.3e0), 0) AS still_s,
    coalesce(sum(elapsed_s) FILTER (prev_sog IS NULL), 0) AS unknown_s
FROM days LEFT JOIN (SELECT *, prev_ts::DATE AS day FROM ({LEGS_SQL})) USING (mmsi, day) GROUP BY ALL
"""


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel visit to a watch area, with the timestamps of its first and last fix."""
    return areas.sessionize_visits(
        vessel_fixes(spark, data_dir, through="lon"),
        load_table(spark, data_dir, "watch_areas"),
    )


AREA_VISITS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts) AS fix_no
    FROM ({build_sessionization_sql(VESSEL_FIXES_SQL, "mmsi", "ts", 1800)})
),
inside AS (
    SELECT area_id, mmsi, ts, session, {DISTANCE_FROM_AREA_CENTRE_SQL} AS from_centre,
        fix_no - row_number() OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS fixes_outside
    FROM numbered JOIN ({VALID_AREAS_SQL}) ON ts BETWEEN start_ts AND end_ts WHERE from_centre <= radius_nm
)
SELECT area_id, mmsi, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS fixes, min(from_centre) AS nearest_nm
FROM inside GROUP BY area_id, mmsi, session, fixes_outside
"""


def last_good_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each fix as accepted or rejected based on its distance from the vessel's last accepted fix."""
    return last_good.flag_accepted_fixes(vessel_fixes(spark, data_dir, through="lon"))


def shared_mmsi_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pings of MMSIs shared by multiple hulls into one plausible track per hull."""
    return hulls.split_shared_tracks(valid_pings(spark, data_dir))
