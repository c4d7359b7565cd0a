"""Queries for the incrementally updated tables: the ping archive and the vessel name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import archive, name_history
from keelwatch.operators import registry
from keelwatch.operators.cleaning import PING_COLUMNS
from keelwatch.plans.pings import (
    KEYWORDS_SQL,
    UPPER_NAME_SQL,
    VESSEL_FIXES_SQL,
    vessel_fixes,
    parse_integer_sql,
)
from keelwatch.plans.streams import MESSAGES_SQL
from keelwatch.sources.scratch import make_scratch_path
from keelwatch.sources.tables import load_table

_DECLARED_NAMES_SQL = f"""
SELECT mmsi, ts, min(name) AS name
FROM (SELECT {parse_integer_sql("mmsi")} AS mmsi, ts, trim({UPPER_NAME_SQL}, ' @') AS name FROM static_reports)
WHERE mmsi BETWEEN 100000000 AND 999999999 AND ts IS NOT NULL AND name <> '' GROUP BY ALL
"""


def ping_archive_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fixes partitioned by day, quarantine the rejected reports, and return the archive's manifest."""
    reports = load_table(spark, data_dir, "ais_reports")
    archive_dir = output_dir or make_scratch_path(spark, "archive")
    return archive.build_manifest(
        archive.load_reports(reports, archive_dir, source=data_dir)
    )


ARCHIVE_MANIFEST_SQL = f"""
SELECT ts::DATE AS day, count(*) AS fixes, count(DISTINCT mmsi) AS vessels, min(ts) AS first_ts, max(ts) AS last_ts,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM ({VESSEL_FIXES_SQL}) GROUP BY ALL
"""


def ping_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fixes partitioned by day, upsert the feed's late and corrected messages, and return the table."""
    archive_dir = output_dir or make_scratch_path(spark, "archive")
    archive.store_fixes(load_table(spark, data_dir, "ais_reports"), archive_dir)
    return archive.merge_feed(
        load_table(spark, data_dir, "ais_feed"), archive_dir
    ).select(*PING_COLUMNS, "origin")


MERGED_ARCHIVE_SQL = f"""
WITH stored AS MATERIALIZED ({VESSEL_FIXES_SQL}),
changes AS MATERIALIZED (
    SELECT mmsi, ts, lat, lon, sog, cog, ship_type, ship_name, nav_status
    FROM ({MESSAGES_SQL}) WHERE is_valid AND delay_s >= 0
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY received_at DESC, msg_id DESC) = 1
)
SELECT *, 'archive' AS origin FROM stored ANTI JOIN changes USING (mmsi, ts)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN stored USING (mmsi, ts)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN stored USING (mmsi, ts)
"""


def name_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each unnamed fix with the name from its vessel's latest static report at or before the fix."""
    fixes = vessel_fixes(spark, data_dir, through="ship_name")
    return registry.backfill_names(fixes, load_table(spark, data_dir, "static_reports"))


NAME_BACKFILL_SQL = f"""
SELECT fix.mmsi, fix.ts, name AS filled_name, declared.ts AS name_ts, regexp_matches(name, {KEYWORDS_SQL}) AS blocked
FROM ({VESSEL_FIXES_SQL}) AS fix
ASOF LEFT JOIN ({_DECLARED_NAMES_SQL}) AS declared ON fix.mmsi = declared.mmsi AND fix.ts >= declared.ts
WHERE coalesce(fix.ship_name, '') = ''
"""


def vessel_name_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Merge all static reports in batches that overlap in time, and return each vessel's names with validity periods."""
    reports = load_table(spark, data_dir, "static_reports")
    history_dir = output_dir or make_scratch_path(spark, "names")
    for batch in reports.randomSplit([1.0] * num_batches, seed=0):
        history = name_history.merge_delivery(batch, history_dir)
    return history


VESSEL_NAME_HISTORY_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts)
        - row_number() OVER (PARTITION BY mmsi, name ORDER BY ts) AS other_names_before
    FROM ({_DECLARED_NAMES_SQL})
)
SELECT mmsi, min(ts) AS valid_from, lead(min(ts)) OVER (PARTITION BY mmsi ORDER BY min(ts)) AS valid_to,
    name AS ship_name, count(*) AS reports
FROM numbered GROUP BY mmsi, name, other_names_before
"""
