"""Pipeline stages that parse, validate and filter raw reports into search pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.functions.geo import grid_cell
from keelwatch.jobs import archive
from keelwatch.operators import cleaning
from keelwatch.operators import search as stages
from keelwatch.sources.scratch import make_scratch_path
from keelwatch.sources.tables import load_table


def distance_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build SQL for the great-circle (haversine) distance in nautical miles."""
    haversine = (
        f"(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"
    )
    return f"(2 * 3440.065e0 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def parse_integer_sql(column: str) -> str:
    """Build SQL that parses a string column, such as an MMSI, as a BIGINT, or null if invalid."""
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({column}) AS BIGINT) END"


def parse_decimal_sql(column: str) -> str:
    """Build SQL that parses a string column as a finite DOUBLE, or null if invalid."""
    cast_expr = f"try_cast(trim({column}) AS DOUBLE)"
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def seconds_between_sql(start_ts: str, end_ts: str) -> str:
    """Build SQL for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


KEYWORDS_SQL = "'KBV|RESCUE|SAR|PILOT|TUG|SPARBANKEN|SJÖMANSHUSET|KUSTBEVAKNING'"
UPPER_NAME_SQL = "upper(replace(ship_name, 'ß', 'SS'))"
HAS_KEYWORD_SQL = f"regexp_matches({UPPER_NAME_SQL}, {KEYWORDS_SQL})"
HAS_KEYWORD_AS_WORD_SQL = (
    rf"regexp_matches({UPPER_NAME_SQL}, '(^|\PL)(' || {KEYWORDS_SQL} || ')($|\PL)')"
)
IN_MONTH_SQL = "ts BETWEEN TIMESTAMP '2021-12-01' AND TIMESTAMP '2021-12-31 23:59:59'"
IN_BOX_SQL = "abs(lat - 55.225e0) <= 50 / 60 AND abs(lon - 14.245e0) <= 50 / 60 / cos(radians(55.225e0))"
DISTANCE_FROM_CENTRE_SQL = distance_sql("55.225e0", "14.245e0", "lat", "lon")
STEP_SQL = distance_sql("prev_lat", "prev_lon", "lat", "lon")
PING_ORDER_SQL = "ts, lat, lon, sog, cog, ship_name, ship_type, nav_status"
CELL_SQL = "floor(lat / 0.15e0)::INT AS cell_lat, floor(lon / 0.15e0)::INT AS cell_lon"


def typed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw reports into typed columns; unparseable values become null."""
    return cleaning.parse_reports(load_table(spark, data_dir, "ais_reports"))


TYPED_PINGS_SQL = rf"""
WITH split AS (
    SELECT *, regexp_extract(
        trim(regexp_replace(time_text, '^(\d\d)/(\d\d)/(\d{{4}})( \d\d:\d\d:\d\d)$', '\3-\2-\1\4'), ' '),
        '^(\d{{4}}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS t
    FROM ais_reports
)
SELECT {parse_integer_sql("mmsi")} AS mmsi,
    try_cast(trim(t.day || ' ' || t.clock || left(t.fraction, 7)) AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(t.sign || t.hours AS INT) * 60 + try_cast(t.sign || t.minutes AS INT), 0)) AS ts,
    {parse_decimal_sql("lat")} AS lat, {parse_decimal_sql("lon")} AS lon,
    {parse_decimal_sql("sog")} AS sog, {parse_decimal_sql("cog")} AS cog,
    * EXCLUDE (mmsi, time_text, lat, lon, sog, cog, t)
FROM split
"""


def valid_pings(
    spark: SparkSession, data_dir: str, through: str = "nav_status"
) -> DataFrame:
    """Return reports that have an MMSI, timestamp and position and pass the range checks.

    Columns after ``through`` in the ping column order are dropped.
    """
    return cleaning.prune_ping_columns(
        cleaning.valid_pings(load_table(spark, data_dir, "ais_reports")), through
    )


IS_VALID_SQL = """(mmsi BETWEEN 100000000 AND 999999999 AND ts IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (sog IS NULL OR sog BETWEEN 0 AND 50))"""
VALID_PINGS_SQL = f"WITH typed AS MATERIALIZED ({TYPED_PINGS_SQL}) SELECT * FROM typed WHERE {IS_VALID_SQL}"


def rejected_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine reports that fail validation, with their raw values and the rejection reason."""
    reports = load_table(spark, data_dir, "ais_reports")
    return archive.quarantine(
        reports, output_dir or make_scratch_path(spark, "archive"), source=data_dir
    )


REJECTED_REPORTS_SQL = f"""
WITH raw AS (SELECT *, report FROM ais_reports AS report),
typed AS (WITH ais_reports AS (SELECT * FROM raw) SELECT * FROM ({TYPED_PINGS_SQL})),
judged AS (
    SELECT report, CASE
        WHEN mmsi IS NULL THEN 'mmsi_unreadable'
        WHEN ts IS NULL THEN 'time_unreadable'
        WHEN lat IS NULL OR lon IS NULL THEN 'position_unreadable'
        WHEN mmsi NOT BETWEEN 100000000 AND 999999999 THEN 'mmsi_range'
        WHEN abs(lat) > 90 THEN 'lat_range'
        WHEN abs(lon) > 180 THEN 'lon_range'
        WHEN sog NOT BETWEEN 0 AND 50 THEN 'sog_range' END AS reason
    FROM typed
)
SELECT report.*, reason FROM judged WHERE reason IS NOT NULL
"""


def vessel_fixes(
    spark: SparkSession, data_dir: str, through: str = "nav_status"
) -> DataFrame:
    """Deduplicate valid pings by vessel and timestamp, without applying the area, period or speed filters."""
    return cleaning.first_per_instant(valid_pings(spark, data_dir, through))


VESSEL_FIXES_SQL = f"""
SELECT * FROM ({VALID_PINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY {PING_ORDER_SQL}) = 1
"""
FIX_STEPS_SQL = f"""
SELECT *, {STEP_SQL} AS step_nm, {seconds_between_sql("prev_ts", "ts")} AS elapsed_s
FROM (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat,
        lag(lon) OVER w AS prev_lon, lag(sog) OVER w AS prev_sog
    FROM ({VESSEL_FIXES_SQL}) WINDOW w AS (PARTITION BY mmsi ORDER BY ts)
)
"""


def area_pings(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return valid pings within the search period and radius whose ship name has no excluded keyword."""
    return stages.area_pings(valid_pings(spark, data_dir), search)


AREA_PINGS_SQL = f"""
SELECT *, {DISTANCE_FROM_CENTRE_SQL} AS dist_to_centre FROM ({VALID_PINGS_SQL})
WHERE NOT {HAS_KEYWORD_SQL} AND {IN_MONTH_SQL} AND dist_to_centre <= 50
"""


def transit_steps(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return area pings at transit speed, each with the distance from the vessel's previous transit ping."""
    transit_pings = stages.transit_pings(valid_pings(spark, data_dir), search)
    return stages.with_steps(cleaning.prune_ping_columns(transit_pings, "sog"))


def steps_sql(pings_sql: str, partition_by: str = "mmsi") -> str:
    """Build SQL that adds the previous position and the distance from it to each row of ``pings_sql``."""
    return f"""
    SELECT *, coalesce({STEP_SQL}, 0) AS step_nm
    FROM (
        SELECT *, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
        FROM ({pings_sql}) WINDOW w AS (PARTITION BY {partition_by} ORDER BY {PING_ORDER_SQL})
    )
    """


TRANSIT_PINGS_SQL = f"SELECT * EXCLUDE (dist_to_centre) FROM ({AREA_PINGS_SQL}) WHERE sog BETWEEN 5 AND 50"
TRANSIT_STEPS_SQL = f"SELECT mmsi, ts, lat, lon, sog, prev_lat, prev_lon, step_nm FROM ({steps_sql(TRANSIT_PINGS_SQL)})"


def search_pings(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return search pings with grid cells, after dropping position jumps and deduplicating by vessel and timestamp."""
    return stages.search_pings(valid_pings(spark, data_dir), search).withColumns(
        grid_cell(cell_deg=search.cell_deg)
    )


def drop_jumps_and_duplicates_sql(pings_sql: str, partition_by: str = "mmsi") -> str:
    """Build SQL that drops position jumps and duplicates from the result of ``pings_sql`` and adds the grid cell."""
    return f"""
    SELECT * EXCLUDE (prev_lat, prev_lon, step_nm), {CELL_SQL} FROM ({steps_sql(pings_sql, partition_by)})
    WHERE step_nm <= 5 QUALIFY row_number() OVER (PARTITION BY {partition_by}, ts ORDER BY {PING_ORDER_SQL}) = 1
    """


SEARCH_PINGS_SQL = drop_jumps_and_duplicates_sql(TRANSIT_PINGS_SQL)


def stored_search_pings(
    spark: SparkSession, data_dir: str, search: Search, *extra_columns: str
) -> DataFrame:
    """Materialize the search pings' positions and ``extra_columns`` for operators that pair them."""
    return stages.materialize_search_pings(
        valid_pings(spark, data_dir), search, *extra_columns
    )


def stage_funnel(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Count the rows and distinct vessels remaining after each search stage."""
    return stages.stage_funnel(typed_pings(spark, data_dir), search)


STAGE_FUNNEL_SQL = f"""
WITH raw AS MATERIALIZED ({TYPED_PINGS_SQL}),
essentials AS (SELECT * FROM raw WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
ranges AS (SELECT * FROM essentials WHERE {IS_VALID_SQL}),
named AS (SELECT * FROM ranges WHERE NOT {HAS_KEYWORD_SQL}),
in_month AS (SELECT * FROM named WHERE {IN_MONTH_SQL}),
box AS (SELECT * FROM in_month WHERE {IN_BOX_SQL}),
circle AS (SELECT * FROM box WHERE {DISTANCE_FROM_CENTRE_SQL} <= 50),
speed AS (SELECT * FROM circle WHERE sog BETWEEN 5 AND 50),
counts (stage_no, stage, rows_left, vessels_left) AS (
    SELECT 1, 'raw', count(*), count(DISTINCT mmsi) FROM raw
    UNION ALL SELECT 2, 'essentials', count(*), count(DISTINCT mmsi) FROM essentials
    UNION ALL SELECT 3, 'ranges', count(*), count(DISTINCT mmsi) FROM ranges
    UNION ALL SELECT 4, 'names', count(*), count(DISTINCT mmsi) FROM named
    UNION ALL SELECT 5, 'month', count(*), count(DISTINCT mmsi) FROM in_month
    UNION ALL SELECT 6, 'box', count(*), count(DISTINCT mmsi) FROM box
    UNION ALL SELECT 7, 'circle', count(*), count(DISTINCT mmsi) FROM circle
    UNION ALL SELECT 8, 'speed', count(*), count(DISTINCT mmsi) FROM speed
    UNION ALL SELECT 9, 'jumps', count(*), count(DISTINCT mmsi) FROM ({steps_sql("FROM speed")}) WHERE step_nm <= 5
    UNION ALL SELECT 10, 'repeats', count(*), count(DISTINCT mmsi) FROM ({drop_jumps_and_duplicates_sql("FROM speed")})
)
SELECT stage_no, stage, rows_left,
    coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_dropped, vessels_left
FROM counts
"""
