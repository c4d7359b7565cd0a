"""Queries that run the streaming jobs to completion on a replay of the recorded feed.

Each output directory is tied to one recording: rerunning a query with it resumes from the checkpoint,
and fails if the recording has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.plans.closest import (
    CLOSEST_PAIR_ORDER_SQL,
    DISTANCE_FROM_AREA_CENTRE_SQL,
    VALID_AREAS_SQL,
    pairs_sql,
)
from keelwatch.plans.pings import (
    CELL_SQL,
    DISTANCE_FROM_CENTRE_SQL,
    HAS_KEYWORD_SQL,
    IN_MONTH_SQL,
    IS_VALID_SQL,
    drop_jumps_and_duplicates_sql,
    seconds_between_sql,
    steps_sql,
    parse_integer_sql,
)
from keelwatch.plans.tracks import build_sessionization_sql
from keelwatch.sources.feed_folder import replay
from keelwatch.sources.scratch import make_scratch_path
from keelwatch.sources.tables import load_table
from keelwatch.streaming import alerts, ingest, summaries
from keelwatch.streaming.runner import StreamOutput

MESSAGES_SQL = f"""
SELECT *, coalesce({IS_VALID_SQL}, false) AS is_valid, {seconds_between_sql("ts", "received_at")} AS delay_s
FROM (SELECT * REPLACE ({parse_integer_sql("mmsi")} AS mmsi, CASE WHEN NOT isnan(cog) THEN cog END AS cog) FROM ais_feed)
"""


def _replay_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, StreamOutput]:
    output = StreamOutput(output_dir or make_scratch_path(spark, "stream"))
    return replay(load_table(spark, data_dir, "ais_feed"), output.folder), output


def stream_ping_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed by vessel and timestamp, quarantining invalid, late and future-dated messages."""
    return ingest.ingest_fixes(*_replay_feed(spark, data_dir, output_dir)).wait()


FEED_FIXES_SQL = f"""
SELECT mmsi, ts, lat, lon, sog, cog, ship_type, ship_name, nav_status, msg_id, received_at
FROM ({MESSAGES_SQL}) WHERE is_valid AND delay_s BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY received_at, msg_id) = 1
"""


def stream_jump_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all feed fixes, flagging position jumps from the vessel's previous fix in event time."""
    return alerts.flag_jumps(*_replay_feed(spark, data_dir, output_dir)).wait()


FEED_JUMPS_SQL = f"SELECT mmsi, ts, lat, lon, step_nm, step_nm > 5 AS is_jump FROM ({steps_sql(FEED_FIXES_SQL)})"


def stream_collision_alerts(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each timestamp at which two moving vessels in the area are within the collision distance."""
    return alerts.alert_on_contacts(
        *_replay_feed(spark, data_dir, output_dir), search
    ).wait()


_FEED_TRANSIT_SQL = f"""
SELECT * FROM ({FEED_FIXES_SQL})
WHERE NOT {HAS_KEYWORD_SQL} AND {IN_MONTH_SQL} AND {DISTANCE_FROM_CENTRE_SQL} <= 50 AND sog BETWEEN 5 AND 50
"""
_FEED_PAIRS_SQL = f"SELECT * EXCLUDE (a, b) FROM ({pairs_sql(drop_jumps_and_duplicates_sql(_FEED_TRANSIT_SQL))})"
FEED_CONTACTS_SQL = f"SELECT * FROM ({_FEED_PAIRS_SQL}) WHERE distance_nm <= 0.1e0"


def stream_hourly_closest(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the closest approach in each hour of the feed."""
    return alerts.track_hourly_closest(
        *_replay_feed(spark, data_dir, output_dir), search
    ).wait()


HOURLY_CLOSEST_SQL = f"""
SELECT hour_start, count(*) OVER (PARTITION BY hour_start) AS pairs, mmsi_a, mmsi_b, event_ts, distance_nm
FROM (SELECT *, date_trunc('hour', event_ts) AS hour_start FROM ({_FEED_PAIRS_SQL}) WHERE distance_nm <= 5)
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY {CLOSEST_PAIR_ORDER_SQL}) = 1
"""


def stream_latest_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vessel's latest position and last known name."""
    return summaries.track_latest_positions(
        *_replay_feed(spark, data_dir, output_dir)
    ).wait()


LATEST_POSITIONS_SQL = f"""
SELECT mmsi, ts, lat, lon, sog, nav_status, last_value(nullif(ship_name, '') IGNORE NULLS) OVER w AS ship_name
FROM ({MESSAGES_SQL}) WHERE is_valid AND delay_s >= 0
WINDOW w AS (PARTITION BY mmsi ORDER BY ts, received_at, msg_id) QUALIFY lead(ts) OVER w IS NULL
"""


def stream_cell_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate traffic per grid cell over 30-minute windows that slide every 10 minutes."""
    return summaries.count_cell_traffic(
        *_replay_feed(spark, data_dir, output_dir)
    ).wait()


CELL_TRAFFIC_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(back) AS window_start, {CELL_SQL},
    count(*) AS fixes, count(DISTINCT mmsi) AS vessels, avg(sog) AS mean_sog
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ({FEED_FIXES_SQL})) GROUP BY ALL
"""


def stream_voyage_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize feed fixes into voyages using a 30-minute inactivity gap."""
    return summaries.close_voyages(*_replay_feed(spark, data_dir, output_dir)).wait()


FEED_VOYAGES_SQL = f"""
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes, max(sog) AS max_sog
FROM ({build_sessionization_sql(FEED_FIXES_SQL, "mmsi", "ts", 1800)}) GROUP BY mmsi, session
"""


def stream_area_crossings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a geofence event whenever a vessel in the feed enters or exits a watch area."""
    areas = load_table(spark, data_dir, "watch_areas")
    return alerts.report_crossings(
        *_replay_feed(spark, data_dir, output_dir), areas
    ).wait()


AREA_CROSSINGS_SQL = f"""
SELECT area_id, mmsi, ts, CASE WHEN inside THEN 'enter' ELSE 'exit' END AS crossing, lat, lon
FROM (
    SELECT area_id, mmsi, ts, lat, lon, {DISTANCE_FROM_AREA_CENTRE_SQL} <= radius_nm AS inside
    FROM ({FEED_FIXES_SQL}) JOIN ({VALID_AREAS_SQL}) ON ts BETWEEN start_ts AND end_ts
)
QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY area_id, mmsi ORDER BY ts)
"""


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a vessel at transit speed stops reporting for more than 10 minutes."""
    return alerts.alert_on_silence(*_replay_feed(spark, data_dir, output_dir)).wait()


SILENCES_SQL = f"""
SELECT mmsi, ts AS last_ts, lat, lon, sog FROM ({FEED_FIXES_SQL})
QUALIFY sog >= 5 AND coalesce(lead(ts) OVER (PARTITION BY mmsi ORDER BY ts), max(ts) OVER ()) > ts + INTERVAL 600 SECOND
"""


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report feed health per arrival hour: volume, redeliveries, invalid values, late messages and clock skew."""
    return summaries.monitor_health(*_replay_feed(spark, data_dir, output_dir)).wait()


FEED_HEALTH_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries, count(DISTINCT msg_id) AS messages,
    count(DISTINCT msg_id) FILTER (NOT is_valid) AS invalid,
    count(DISTINCT msg_id) FILTER (is_valid AND delay_s < 0) AS early,
    count(DISTINCT msg_id) FILTER (is_valid AND delay_s > 3600) AS late,
    count(DISTINCT msg_id) FILTER (is_valid AND delay_s BETWEEN 0 AND 3600) AS timely
FROM ({MESSAGES_SQL}) GROUP BY ALL
"""
