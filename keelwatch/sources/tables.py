"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ais_reports": (
        "mmsi string, time_text string, lat string, lon string, sog string, cog string, "
        "ship_type string, ship_name string, nav_status string"
    ),
    "ais_feed": (
        "msg_id bigint, received_at timestamp_ntz, mmsi string, ts timestamp_ntz, lat double, lon double, "
        "sog double, cog double, ship_type string, ship_name string, nav_status string"
    ),
    "csv_lines": "line_id bigint, file_name string, line string",
    "static_reports": "mmsi string, ts timestamp_ntz, ship_name string, ship_type string, length_m int",
    "incidents": (
        "incident_id bigint, reported_ts timestamp_ntz, mmsi_a string, mmsi_b string, "
        "lat double, lon double, verdict string, narrative string"
    ),
    "watch_areas": (
        "area_id bigint, area_name string, centre_lat double, centre_lon double, radius_nm double, "
        "start_ts timestamp_ntz, end_ts timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files at ``path`` using the schema for ``table_name`` in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table by name from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet", table_name)
