"""Queries for the closest approach, its report, and related nearest-neighbour searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.jobs import closest_approach as job
from keelwatch.jobs import daily_closest
from keelwatch.operators import areas, closest, nearest, report
from keelwatch.plans.pings import (
    HAS_KEYWORD_SQL,
    SEARCH_PINGS_SQL,
    VALID_PINGS_SQL,
    VESSEL_FIXES_SQL,
    distance_sql,
    drop_jumps_and_duplicates_sql,
    stored_search_pings,
    valid_pings,
)
from keelwatch.sources.scratch import make_scratch_path, materialize
from keelwatch.sources.tables import load_table


def pairs_sql(pings_sql: str, join_keys: str = "ts") -> str:
    """Build SQL that self-joins ``pings_sql`` on ``join_keys`` to pair vessels; ``a`` and ``b`` hold their rows."""
    return f"""
    WITH paired AS MATERIALIZED ({pings_sql})
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS event_ts, a.lat AS lat_a, a.lon AS lon_a,
        b.lat AS lat_b, b.lon AS lon_b, a.ship_name AS name_a, b.ship_name AS name_b,
        {distance_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_nm, a, b
    FROM paired AS a JOIN paired AS b USING ({join_keys}) WHERE a.mmsi < b.mmsi
    """


SEARCH_PAIRS_SQL = pairs_sql(SEARCH_PINGS_SQL)
IN_ADJACENT_CELLS_SQL = (
    "abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1"
)
CLOSEST_PAIR_ORDER_SQL = "distance_nm, event_ts, mmsi_a, mmsi_b"
AROUND_EVENT_SQL = """ts BETWEEN date_trunc('second', event_ts) - INTERVAL 10 MINUTE
    AND date_trunc('second', event_ts) + INTERVAL 10 MINUTE"""
_EVENT_TIME_SQL = "replace(strftime(event_ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
DISTANCE_FROM_AREA_CENTRE_SQL = distance_sql("centre_lat", "centre_lon", "lat", "lon")
VALID_AREAS_SQL = """
SELECT * FROM watch_areas WHERE abs(centre_lat) <= 90 AND abs(centre_lon) <= 180 AND NOT isnan(radius_nm)
"""


def candidate_pairs(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return all pairs of moving vessels that reported at the same timestamp from the same or adjacent cells."""
    pings = stored_search_pings(spark, data_dir, search, "ship_name")
    return report.as_events(closest.candidate_pairs(pings, search.cell_deg))


CANDIDATE_PAIRS_SQL = (
    f"SELECT * EXCLUDE (a, b) FROM ({SEARCH_PAIRS_SQL}) WHERE {IN_ADJACENT_CELLS_SQL}"
)


def closest_approach(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the closest candidate pair of moving vessels at the same timestamp, with no distance threshold."""
    pings = stored_search_pings(spark, data_dir, search, "ship_name")
    return report.as_events(closest.closest_approach(pings, search.cell_deg))


CLOSEST_APPROACH_SQL = (
    f"SELECT * FROM ({CANDIDATE_PAIRS_SQL}) ORDER BY {CLOSEST_PAIR_ORDER_SQL} LIMIT 1"
)


def closest_approach_report(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Log the closest approach summary, write it to ``results.txt``, and return its lines."""
    lines = report.summary_lines(
        job.find_closest_approach(valid_pings(spark, data_dir), search).event
    )
    job.write_summary(lines, output_dir or make_scratch_path(spark, "closest-approach"))
    return lines


CLOSEST_APPROACH_REPORT_SQL = f"""
SELECT unnest(range(1, 9))::INT AS line_no, unnest([
    'Vessel A MMSI : ' || mmsi_a,
    'Vessel A Name : ' || coalesce(nullif(name_a, ''), 'Unknown'),
    'Vessel B MMSI : ' || mmsi_b,
    'Vessel B Name : ' || coalesce(nullif(name_b, ''), 'Unknown'),
    'Timestamp     : ' || {_EVENT_TIME_SQL},
    printf('Latitude      : %.6f', lat_a),
    printf('Longitude     : %.6f', lon_a),
    printf('Distance      : %.4f nm (%.0f m)', distance_nm, distance_nm * 1852)]) AS line
FROM ({CLOSEST_APPROACH_SQL})
"""


def closest_approach_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return both vessels' search pings for the ten minutes before and after the closest approach."""
    return report.event_tracks(
        *job.find_closest_approach(valid_pings(spark, data_dir), search)
    )


def _event_tracks_sql(pings_sql: str) -> str:
    return f"""
    SELECT CASE WHEN mmsi = mmsi_a THEN 'A' ELSE 'B' END AS side, mmsi,
        row_number() OVER (PARTITION BY mmsi ORDER BY ts)::INT AS seq, ts, lat, lon
    FROM ({pings_sql}) JOIN ({CLOSEST_APPROACH_SQL}) ON mmsi IN (mmsi_a, mmsi_b) AND {AROUND_EVENT_SQL}
    """


CLOSEST_APPROACH_TRACKS_SQL = _event_tracks_sql(SEARCH_PINGS_SQL)


def closest_approach_full_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Like :func:`closest_approach_tracks`, but use all fixes so a vessel stopped by the event keeps its full track."""
    pings = valid_pings(spark, data_dir)
    return report.event_tracks(job.find_closest_approach(pings, search).event, pings)


CLOSEST_APPROACH_FULL_TRACKS_SQL = _event_tracks_sql(VESSEL_FIXES_SQL)


def closest_approach_map_layers(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the event map as GeoJSON and HTML, and return its layers."""
    return _write_map(
        job.find_closest_approach(valid_pings(spark, data_dir), search), output_dir
    )


def _write_map(result: job.SearchResult, output_dir: str | None) -> DataFrame:
    """Write the map for a search result and return its layers."""
    layers = materialize(report.map_layers(result.event, report.event_tracks(*result)))
    job.write_map(
        result.event,
        layers,
        output_dir or make_scratch_path(layers.sparkSession, "closest-approach"),
    )
    return layers


CLOSEST_APPROACH_MAP_LAYERS_SQL = f"""
WITH event AS MATERIALIZED ({CLOSEST_APPROACH_SQL}),
lines AS MATERIALIZED (
    SELECT lower(side) AS suffix, mmsi, list(struct_pack(lat, lon) ORDER BY ts) AS points,
        coalesce(nullif(CASE side WHEN 'A' THEN name_a ELSE name_b END, ''), 'Vessel ' || side) AS name
    FROM ({CLOSEST_APPROACH_TRACKS_SQL}) JOIN event ON mmsi IN (mmsi_a, mmsi_b) GROUP BY ALL
)
SELECT 'track_' || suffix AS layer, mmsi, name || ' (MMSI ' || mmsi || ')' AS label, points FROM lines
UNION ALL SELECT 'start_' || suffix, mmsi, name || ' — start', [points[1]] FROM lines
UNION ALL SELECT 'end_' || suffix, mmsi, name || ' — end', [points[-1]] FROM lines
UNION ALL SELECT 'event', NULL, 'Closest approach', [struct_pack(lat := lat_a, lon := lon_a)] FROM event
UNION ALL SELECT 'centre', NULL, NULL, [struct_pack(lat := (lat_a + lat_b) / 2, lon := (lon_a + lon_b) / 2)] FROM event
"""


def closest_approach_map_page(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the event map as ``collision_map.html``, and return the lines of its event marker and its legend."""
    result = job.find_closest_approach(valid_pings(spark, data_dir), search)
    _write_map(result, output_dir)
    return report.map_texts(result.event)


CLOSEST_APPROACH_MAP_PAGE_SQL = f"""
WITH event AS MATERIALIZED (
    SELECT *, 'Time: ' || {_EVENT_TIME_SQL} AS time_line FROM ({CLOSEST_APPROACH_SQL})
)
SELECT 'marker' AS element, unnest(range(1, 4))::INT AS line_no,
    unnest(['Closest approach', printf('Distance: %.4f nm', distance_nm), time_line]) AS line
FROM event
UNION ALL SELECT 'legend', unnest(range(1, 7))::INT, unnest([
    'MMSI ' || mmsi_a || ' — ' || coalesce(nullif(name_a, ''), 'Unknown'),
    'MMSI ' || mmsi_b || ' — ' || coalesce(nullif(name_b, ''), 'Unknown'),
    'Closest approach',
    time_line,
    printf('Distance: %.4f nm (%.0f m)', distance_nm, distance_nm * 1852),
    printf('Lat: %.5f Lon: %.5f', lat_a, lon_a)])
FROM event
"""


def top_closest_pairs(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` closest vessel pairs, ranked, each at its own closest approach."""
    pings = stored_search_pings(spark, data_dir, search, "ship_name")
    return report.as_events(
        closest.top_closest_pairs(pings, top_n, search.cell_deg), "rank"
    )


TOP_CLOSEST_PAIRS_SQL = f"""
WITH best AS (
    SELECT * FROM ({CANDIDATE_PAIRS_SQL})
    QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY {CLOSEST_PAIR_ORDER_SQL}) = 1
)
SELECT row_number() OVER (ORDER BY {CLOSEST_PAIR_ORDER_SQL})::INT AS rank, * FROM best QUALIFY rank <= 100
"""


def closest_approach_per_area(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find the closest approach within each watch area and its time range, in a single job."""
    watch_areas = load_table(spark, data_dir, "watch_areas")
    return areas.closest_approach_per_area(
        valid_pings(spark, data_dir), watch_areas, search
    )


_PINGS_PER_AREA_SQL = f"""
SELECT area_id, ping.* FROM ({VALID_PINGS_SQL}) AS ping JOIN ({VALID_AREAS_SQL}) ON ts BETWEEN start_ts AND end_ts
WHERE {DISTANCE_FROM_AREA_CENTRE_SQL} <= radius_nm AND sog BETWEEN 5 AND 50 AND NOT {HAS_KEYWORD_SQL}
"""
CLOSEST_APPROACH_PER_AREA_SQL = f"""
WITH searched AS MATERIALIZED ({drop_jumps_and_duplicates_sql(_PINGS_PER_AREA_SQL, "area_id, mmsi")}),
best AS (
    SELECT a.area_id, * FROM ({pairs_sql("FROM searched", "area_id, ts")}) WHERE distance_nm <= 5
    QUALIFY row_number() OVER (PARTITION BY a.area_id ORDER BY {CLOSEST_PAIR_ORDER_SQL}) = 1
)
SELECT area_id, (SELECT count(*) FROM searched WHERE searched.area_id = watch_areas.area_id) AS pings,
    mmsi_a, mmsi_b, event_ts, lat_a, lon_a, distance_nm
FROM watch_areas LEFT JOIN best USING (area_id)
"""


def daily_closest_backfill(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill each day's closest approach into a results table, skipping days that are already present."""
    path = f"{output_dir or make_scratch_path(spark, 'results')}/daily_closest"
    first_day = search.period.start.date()
    last_day = search.period.end.date()
    return daily_closest.backfill(
        valid_pings(spark, data_dir), path, first_day, last_day, search
    )


DAILY_CLOSEST_BACKFILL_SQL = f"""
WITH days AS (SELECT DATE '2021-12-01' + range::INT AS day FROM range(31)),
best AS (
    SELECT event_ts::DATE AS day, count(*) OVER (PARTITION BY event_ts::DATE) AS pairs, * FROM ({CANDIDATE_PAIRS_SQL})
    QUALIFY row_number() OVER (PARTITION BY event_ts::DATE ORDER BY {CLOSEST_PAIR_ORDER_SQL}) = 1
)
SELECT day, coalesce(pairs, 0) AS pairs, mmsi_a, mmsi_b, event_ts, lat_a, lon_a, distance_nm
FROM days LEFT JOIN best USING (day)
"""


def nearest_vessels(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """For each search ping, return the three nearest other vessels within five nautical miles at that timestamp."""
    return nearest.nearest_vessels(stored_search_pings(spark, data_dir, search))


NEAREST_VESSELS_SQL = f"""
WITH directed AS (
    SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, event_ts AS ts, unnest([mmsi_b, mmsi_a]) AS other_mmsi, distance_nm
    FROM ({SEARCH_PAIRS_SQL}) WHERE distance_nm <= 5
)
SELECT mmsi, ts, row_number() OVER (PARTITION BY mmsi, ts ORDER BY distance_nm, other_mmsi)::INT AS rank,
    other_mmsi, distance_nm
FROM directed QUALIFY rank <= 3
"""
