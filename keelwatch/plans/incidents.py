"""Queries that reconcile reported incidents with the AIS archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.operators import incidents
from keelwatch.plans.encounters import ENCOUNTER_AFTERMATH_SQL, encounter_aftermath
from keelwatch.plans.pings import (
    DISTANCE_FROM_CENTRE_SQL,
    HAS_KEYWORD_AS_WORD_SQL,
    HAS_KEYWORD_SQL,
    IN_BOX_SQL,
    IN_MONTH_SQL,
    VALID_PINGS_SQL,
    VESSEL_FIXES_SQL,
    distance_sql,
    drop_jumps_and_duplicates_sql,
    seconds_between_sql,
    steps_sql,
    valid_pings,
    parse_integer_sql,
)
from keelwatch.sources.scratch import make_scratch_path, materialize
from keelwatch.sources.stored import replace_partitions
from keelwatch.sources.tables import load_table

_INCIDENTS_SQL = f"""
SELECT incident_id, reported_ts, lat AS site_lat, lon AS site_lon,
    {parse_integer_sql("mmsi_a")} AS vessel_a, nullif({parse_integer_sql("mmsi_b")}, vessel_a) AS vessel_b
FROM incidents
"""
_AROUND_REPORT_SQL = (
    "ts BETWEEN reported_ts - INTERVAL 10 MINUTE AND reported_ts + INTERVAL 10 MINUTE"
)


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.parse_incidents(load_table(spark, data_dir, "incidents"))


def incident_reconstruction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each incident's closest-approach distance and time, and write the tracks to ``incident_tracks``."""
    reported_incidents = _load_incidents(spark, data_dir)
    tracks = incidents.incident_tracks(
        reported_incidents, valid_pings(spark, data_dir, through="lon")
    )
    tracks = materialize(
        tracks.select("incident_id", "mmsi", "ts", "lat", "lon", "side")
    )
    replace_partitions(
        tracks,
        f"{output_dir or make_scratch_path(spark, 'incidents')}/incident_tracks",
        "side",
    )
    return incidents.reconstruct_incidents(reported_incidents, tracks)


INCIDENT_RECONSTRUCTION_SQL = f"""
WITH fixes AS MATERIALIZED ({VESSEL_FIXES_SQL}),
a AS (SELECT * FROM ({_INCIDENTS_SQL}) JOIN fixes ON mmsi = vessel_a AND {_AROUND_REPORT_SQL}),
b AS (SELECT * FROM ({_INCIDENTS_SQL}) JOIN fixes ON mmsi = vessel_b AND {_AROUND_REPORT_SQL}),
closest AS (
    SELECT incident_id, ts AS closest_ts, {distance_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_nm
    FROM a JOIN b USING (incident_id, ts)
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY distance_nm, ts) = 1
)
SELECT incident_id, (SELECT count(*) FROM a WHERE a.incident_id = incidents.incident_id) AS points_a,
    (SELECT count(*) FROM b WHERE b.incident_id = incidents.incident_id) AS points_b, closest_ts, distance_nm
FROM incidents LEFT JOIN closest USING (incident_id)
"""


def _nearby_vessel_fixes_sql(time_predicate: str) -> str:
    return f"""
    SELECT *, {distance_sql("site_lat", "site_lon", "lat", "lon")} AS distance_nm
    FROM ({_INCIDENTS_SQL}) JOIN ({VESSEL_FIXES_SQL}) ON {time_predicate}
    WHERE abs(site_lat) <= 90 AND abs(site_lon) <= 180
        AND mmsi IS DISTINCT FROM vessel_a AND mmsi IS DISTINCT FROM vessel_b
    """


def incident_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uninvolved vessels within two nautical miles of each incident around its reported time."""
    return incidents.witnesses(
        _load_incidents(spark, data_dir), valid_pings(spark, data_dir, through="lon")
    )


INCIDENT_WITNESSES_SQL = f"""
SELECT incident_id, mmsi, count(*) AS fixes, min(distance_nm) AS distance_nm,
    first(ts ORDER BY distance_nm, ts) AS nearest_ts
FROM ({_nearby_vessel_fixes_sql(_AROUND_REPORT_SQL)}) WHERE distance_nm <= 2 GROUP BY incident_id, mmsi
"""


def incident_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response time of the first rescue, patrol, pilot or tug vessel to reach each incident."""
    return incidents.responders(
        _load_incidents(spark, data_dir),
        valid_pings(spark, data_dir, through="ship_name"),
    )


INCIDENT_RESPONDERS_SQL = f"""
WITH arrivals AS (
    SELECT incident_id, mmsi AS responder_mmsi, ts AS arrival_ts,
        {seconds_between_sql("reported_ts", "ts")} / 60 AS response_min
    FROM ({_nearby_vessel_fixes_sql("ts > reported_ts AND ts <= reported_ts + INTERVAL 2 HOUR")})
    WHERE distance_nm <= 1 AND {HAS_KEYWORD_AS_WORD_SQL}
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY ts, mmsi) = 1
)
SELECT incident_id, responder_mmsi, arrival_ts, response_min FROM incidents LEFT JOIN arrivals USING (incident_id)
"""


def unreported_collisions(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find vessels that slowed or stopped reporting after a near miss with no matching incident report."""
    return incidents.find_unreported_collisions(
        encounter_aftermath(spark, data_dir, search), _load_incidents(spark, data_dir)
    )


UNREPORTED_COLLISIONS_SQL = f"""
SELECT * FROM ({ENCOUNTER_AFTERMATH_SQL})
ANTI JOIN ({_INCIDENTS_SQL}) ON mmsi IN (vessel_a, vessel_b) AND abs({seconds_between_sql("reported_ts", "closest_ts")}) <= 1800
WHERE outcome IN ('slowed', 'silent')
"""


def missed_incident_audit(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Report which incidents the search detects and which cleaning rule filters out each missed one."""
    pings = valid_pings(spark, data_dir, through="ship_name")
    return incidents.audit_search(_load_incidents(spark, data_dir), pings, search)


MISSED_INCIDENT_AUDIT_SQL = f"""
WITH ranges AS MATERIALIZED ({VALID_PINGS_SQL}),
reported AS MATERIALIZED ({_INCIDENTS_SQL}),
named AS (SELECT * FROM ranges WHERE NOT {HAS_KEYWORD_SQL}),
in_month AS (SELECT * FROM named WHERE {IN_MONTH_SQL}),
box AS (SELECT * FROM in_month WHERE {IN_BOX_SQL}),
circle AS (SELECT * FROM box WHERE {DISTANCE_FROM_CENTRE_SQL} <= 50),
speed AS (SELECT * FROM circle WHERE sog BETWEEN 5 AND 50),
remaining AS MATERIALIZED (
    SELECT 1 AS stage_no, mmsi, ts, lat, lon FROM ranges
    UNION SELECT 2, mmsi, ts, lat, lon FROM named
    UNION SELECT 3, mmsi, ts, lat, lon FROM in_month
    UNION SELECT 4, mmsi, ts, lat, lon FROM box
    UNION SELECT 5, mmsi, ts, lat, lon FROM circle
    UNION SELECT 6, mmsi, ts, lat, lon FROM speed
    UNION SELECT 7, mmsi, ts, lat, lon FROM ({steps_sql("FROM speed")}) WHERE step_nm <= 5
    UNION SELECT 8, mmsi, ts, lat, lon FROM ({drop_jumps_and_duplicates_sql("FROM speed")})
),
a AS (SELECT * FROM reported JOIN remaining ON mmsi = vessel_a AND {_AROUND_REPORT_SQL}),
b AS (SELECT * FROM reported JOIN remaining ON mmsi = vessel_b AND {_AROUND_REPORT_SQL}),
contacts AS (
    SELECT incident_id, max(stage_no) AS last_stage_no,
        count(DISTINCT ts) FILTER (stage_no = 1) AS at_first, count(DISTINCT ts) FILTER (stage_no = 8) AS at_last
    FROM a JOIN b USING (incident_id, stage_no, ts)
    WHERE {distance_sql("a.lat", "a.lon", "b.lat", "b.lon")} <= 0.1 GROUP BY incident_id
)
SELECT incident_id, verdict, coalesce(at_first, 0) AS valid_contacts, coalesce(at_last, 0) AS search_contacts,
    CASE WHEN reported_ts IS NULL OR vessel_a IS NULL OR vessel_b IS NULL THEN 'unusable'
        WHEN incident_id NOT IN (SELECT incident_id FROM a INTERSECT SELECT incident_id FROM b) THEN 'unheard'
        WHEN last_stage_no IS NULL THEN 'no_contact'
        ELSE ['names', 'month', 'box', 'circle', 'speed', 'jumps', 'repeats', 'found'][last_stage_no] END AS outcome
FROM reported JOIN (SELECT incident_id, verdict FROM incidents) USING (incident_id)
LEFT JOIN contacts USING (incident_id)
"""
