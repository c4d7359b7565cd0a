"""Queries over a folder of position CSV files, stored in the ``csv_lines`` table with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.jobs import closest_approach as job
from keelwatch.operators.cleaning import REPORT_COLUMNS, valid_pings
from keelwatch.plans.closest import (
    AROUND_EVENT_SQL,
    CLOSEST_PAIR_ORDER_SQL,
    IN_ADJACENT_CELLS_SQL,
    pairs_sql,
)
from keelwatch.plans.pings import (
    DISTANCE_FROM_CENTRE_SQL,
    HAS_KEYWORD_SQL,
    IN_MONTH_SQL,
    IS_VALID_SQL,
    TYPED_PINGS_SQL,
    drop_jumps_and_duplicates_sql,
)
from keelwatch.sources import csv_folder
from keelwatch.sources.line_archive import (
    archived_names,
    get_archived_headers,
    build_archive_manifest,
)
from keelwatch.sources.scratch import make_scratch_path, create_scratch_folder
from keelwatch.sources.tables import load_table
from keelwatch.streaming.csv_load import load_files
from keelwatch.streaming.runner import StreamOutput

_SPLIT_LINES_SQL = r"""
SELECT file_name, header_line, CASE WHEN text = chr(65279) || header_line THEN header_line ELSE text END AS line,
    [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)]
        AS fields
FROM (
    SELECT file_name, line AS text,
        regexp_replace(arg_min(line, line_id) OVER (PARTITION BY file_name), '^\x{FEFF}', '') AS header_line
    FROM csv_lines WHERE ends_with(file_name, '.csv')
)
"""
_HEADER_NAMES_SQL = ", ".join(
    f"('{field}', {list(aliases)})"
    for field, aliases in csv_folder.HEADER_NAMES.items()
)


def _load_restored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "csv_lines")
    file_names = archived_names(lines)
    return csv_folder.read_reports(
        spark,
        build_archive_manifest(lines, file_names, create_scratch_folder(spark)),
        file_names,
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's field-to-header mapping and whether it contains all required ping fields."""
    headers = get_archived_headers(
        load_table(spark, data_dir, "csv_lines").filter("endswith(file_name, '.csv')")
    )
    return csv_folder.audit_headers(csv_folder.with_column_positions(headers))


CSV_HEADER_AUDIT_SQL = f"""
WITH chosen AS (
    SELECT file_name, field, fields, [name FOR name IN accepted IF list_contains(fields, name)][1] AS header
    FROM (SELECT DISTINCT file_name, fields FROM ({_SPLIT_LINES_SQL}) WHERE line = header_line),
        (VALUES {_HEADER_NAMES_SQL}) AS known (field, accepted)
)
SELECT file_name, field, header, CASE WHEN header IS NOT NULL THEN list_position(fields, header) END AS column_no,
    count(header) FILTER (field IN ('mmsi', 'time_text', 'lat', 'lon')) OVER (PARTITION BY file_name) = 4 AS file_usable
FROM chosen
"""


def csv_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data rows of all files into a common schema of string columns, regardless of header layout."""
    return _load_restored_reports(spark, data_dir).select("file_name", *REPORT_COLUMNS)


_FIELDS_SQL = ", ".join(
    f"nullif(fields[column_no['{field}']], '') AS {field}" for field in REPORT_COLUMNS
)
_FILE_REPORTS_SQL = f"""
SELECT file_name, {_FIELDS_SQL}, column_no
FROM ({_SPLIT_LINES_SQL})
JOIN (SELECT file_name, map(list(field), list(column_no)) AS column_no FROM ({CSV_HEADER_AUDIT_SQL}) GROUP BY ALL)
    USING (file_name)
WHERE line <> header_line AND trim(line, ' ') <> ''
"""
_FILE_PINGS_SQL = f"WITH ais_reports AS MATERIALIZED ({_FILE_REPORTS_SQL}) SELECT * FROM ({TYPED_PINGS_SQL})"
CSV_FOLDER_LOAD_SQL = f"SELECT * EXCLUDE (column_no) FROM ({_FILE_REPORTS_SQL})"


def csv_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Land the files in ``deliveries`` batches, run the loader after each, and return the load ledger."""
    output = StreamOutput(output_dir or make_scratch_path(spark, "csv-load"))
    lines = load_table(spark, data_dir, "csv_lines")
    file_names = archived_names(lines)
    for batch_index in range(deliveries):
        batch_files = file_names.filter(
            f"pmod(xxhash64(file_name), {deliveries}) = {batch_index}"
        )
        ledger = load_files(
            spark,
            build_archive_manifest(lines, batch_files, output.path("landing")),
            output,
            file_names,
        ).wait()
    return ledger


CSV_INCREMENTAL_LOAD_SQL = f"""
WITH judged AS (SELECT file_name, ts, coalesce({IS_VALID_SQL}, false) AS is_valid FROM ({_FILE_PINGS_SQL}))
SELECT file_name, count(is_valid) AS data_rows, count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    min(ts) FILTER (is_valid) AS first_ts, max(ts) FILTER (is_valid) AS last_ts
FROM (SELECT DISTINCT file_name FROM csv_lines WHERE ends_with(file_name, '.csv')) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""


def closest_approach_from_files(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the closest-approach job end to end on the CSV files and write its summary, tracks and map."""
    pings = valid_pings(_load_restored_reports(spark, data_dir))
    return job.run(
        pings, output_dir or make_scratch_path(spark, "closest-approach"), search
    )


_FILE_TRANSIT_PINGS_SQL = f"""
WITH typed AS MATERIALIZED ({_FILE_PINGS_SQL})
SELECT * EXCLUDE (file_name, column_no) FROM typed
WHERE {IS_VALID_SQL} AND {IN_MONTH_SQL} AND {DISTANCE_FROM_CENTRE_SQL} <= 50
    AND (column_no['ship_name'] IS NULL OR NOT {HAS_KEYWORD_SQL})
    AND (column_no['sog'] IS NULL OR sog BETWEEN 5 AND 50)
"""
CLOSEST_APPROACH_FROM_FILES_SQL = f"""
WITH searched AS MATERIALIZED ({drop_jumps_and_duplicates_sql(_FILE_TRANSIT_PINGS_SQL)}),
event AS (SELECT * FROM ({pairs_sql("FROM searched")}) WHERE {IN_ADJACENT_CELLS_SQL} ORDER BY {CLOSEST_PAIR_ORDER_SQL} LIMIT 1)
SELECT * EXCLUDE (a, b) REPLACE (coalesce(name_a, 'Unknown') AS name_a, coalesce(name_b, 'Unknown') AS name_b),
    (SELECT count(*) FROM searched WHERE mmsi = mmsi_a AND {AROUND_EVENT_SQL}) AS points_a,
    (SELECT count(*) FROM searched WHERE mmsi = mmsi_b AND {AROUND_EVENT_SQL}) AS points_b
FROM event
"""
