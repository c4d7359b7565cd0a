"""Read a directory of position CSV files, resolving columns from each file's own header.

Spark's CSV reader applies one header to all files and silently misaligns columns when their layouts differ.
This module reads the files as text, which keeps large files splittable across tasks, and joins
each line to its file's column positions.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
)

from keelwatch.functions import with_costly
from keelwatch.functions.csv_text import split_fields
from keelwatch.functions.names import null_if_empty
from keelwatch.operators.search import NO_NAME_FIELD, NO_SPEED_FIELD
from keelwatch.session import with_settings
from keelwatch.sources import files
from keelwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

# Header aliases that data providers use for each field, in priority order.
HEADER_NAMES = {
    "mmsi": ("MMSI", "mmsi"),
    "time_text": ("# Timestamp", "Timestamp", "timestamp", "BaseDateTime"),
    "lat": ("Latitude", "latitude", "LAT", "lat"),
    "lon": ("Longitude", "longitude", "LON", "lon"),
    "sog": ("SOG", "sog", "Speed"),
    "cog": ("COG", "cog", "Course"),
    "ship_type": ("Ship type", "ship_type", "Type of Ship"),
    "ship_name": ("Name", "name", "ShipName", "VesselName"),
    "nav_status": ("Navigational status", "Status", "nav_status"),
}
REQUIRED_FIELDS = ("mmsi", "time_text", "lat", "lon")

_BYTE_ORDER_MARK = "\ufeff"

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 1 << 36,
    "spark.sql.files.openCostInBytes": 1 << 36,
}

_BATCH_FILES_PER_CORE = 16
_BROADCAST_THRESHOLD_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 128


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of the ``*.csv`` files directly under ``input_dir``, which may be a glob pattern."""
    pattern = f"{input_dir}/*.csv"
    if files.glob_exists(spark, pattern):
        return _with_file_metadata(spark.read.text(pattern))
    log.warning("No file matches %s", pattern)
    return _with_file_metadata(spark.read.text([]))


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines like :func:`read_lines`, but from literal file paths, escaping any glob characters."""
    return _with_file_metadata(
        spark.read.text([re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths])
    )


def stream_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the ``path`` of each new ``*.csv`` file in ``input_dir``, scaling the micro-batch size with core count.

    Unseen files are picked up regardless of their modification time.
    """
    files_per_batch = _BATCH_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.schema(schema).load(f"{input_dir}/*.csv").select("path")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start = 0 AS in_first_split",
        "value AS line",
    )


def strip_byte_order_mark(line: Column | str) -> Column:
    """Strip a leading byte-order mark (BOM), as the file reader does: it is an encoding marker, not content."""
    return regexp_replace(line, f"^{_BYTE_ORDER_MARK}", "")


def read_file_headers(
    lines: DataFrame, name_mapping: DataFrame | None = None
) -> DataFrame:
    """Materialize one row per file with ``file_name``, ``header`` and ``column_no`` (see :func:`with_column_positions`).

    Only the first line of each file is read. Part files in a directory named ``*.csv`` use the directory's name.
    ``name_mapping`` optionally maps each on-disk name (``file``) to a different ``file_name``.
    """
    spark = lines.sparkSession
    # Spark returns the path as a URI, where a plus sign is literal and must not be decoded as a space.
    encoded_name = regexp_extract("file_path", r"^.*/([^/]*\.csv)(/|$)", 1)
    file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    first_lines = (
        _first_row_per_partition(lines)
        .filter("in_first_split")
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    headers = (
        first_lines.withColumn("file_name", file_name)
        if name_mapping is None
        else first_lines.join(name_mapping, file_name == col("file"))
    )
    with with_settings(spark, _ONE_FILE_PER_TASK):
        return materialize(
            with_column_positions(
                headers.selectExpr("file_path", "file_name", "line AS header")
            )
        )


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Apply only the ``LocalLimit`` of ``limit(1)`` to stop each task early. The DataFrame API does not expose it."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def with_column_positions(headers: DataFrame) -> DataFrame:
    """Add ``column_no``, a struct with each field's 1-based position in ``header``, or null if it is missing."""
    positions = (
        coalesce(
            *(
                F.expr(f"nullif(int(array_position(names, '{alias}')), 0)")
                for alias in aliases
            )
        ).alias(field)
        for field, aliases in HEADER_NAMES.items()
    )
    split_headers = with_costly(headers, "names", split_fields("header"))
    return split_headers.withColumn("column_no", struct(*positions)).drop("names")


def audit_headers(headers: DataFrame) -> DataFrame:
    """Report the source column for each file and field, and whether the file has all required fields."""
    is_usable = " AND ".join(
        f"column_no.{field} IS NOT NULL" for field in REQUIRED_FIELDS
    )
    return (
        headers.selectExpr(
            "file_name", "header", f"{is_usable} AS file_usable", "column_no.*"
        )
        .distinct()
        .unpivot(
            ["file_name", "header", "file_usable"],
            list(HEADER_NAMES),
            "field",
            "column_no",
        )
        .withColumn("names", split_fields("header"))
        .selectExpr(
            "file_name",
            "field",
            "get(names, column_no - 1) AS header",
            "column_no",
            "file_usable",
        )
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse lines into raw string reports with ``file_name`` and flags for a missing name or speed column.

    Blank lines and repeated headers, with or without a BOM, are skipped. Missing and empty fields
    are null, and extra fields are ignored. Fields missing from a header are logged. ``headers`` is read twice.
    """
    header_stats = _summarize_headers(headers)
    for field in HEADER_NAMES:
        if header_stats[field].lacking:
            log.warning(
                "No column for %s in %d file(s), such as %s",
                field,
                *header_stats[field],
            )
    hinted_headers = (
        broadcast(headers)
        if header_stats.bytes <= _BROADCAST_THRESHOLD_BYTES
        else headers.hint("merge")
    )
    is_data = f"line <> header AND line <> '{_BYTE_ORDER_MARK}' || header AND trim(line) <> ''"
    data_lines = (
        lines.select("file_path", "line")
        .join(hinted_headers, "file_path")
        .filter(is_data)
    )
    report = struct(
        *(
            null_if_empty(f"get(fields, column_no.{field} - 1)").alias(field)
            for field in HEADER_NAMES
        )
    )
    split_lines = with_costly(
        data_lines, "fields", split_fields("line", limit=header_stats.last_column + 1)
    )
    return with_costly(split_lines, "report", report).select(
        "file_name",
        "report.*",
        isnull("column_no.ship_name").alias(NO_NAME_FIELD),
        isnull("column_no.sog").alias(NO_SPEED_FIELD),
    )


def _summarize_headers(headers: DataFrame) -> Row:
    """Return the headers' estimated size (``bytes``) and the highest column position used (``last_column``).

    For each field, also return the number of files missing it (``lacking``) and an ``example`` file name.
    """
    missing_field_exprs = {
        field: f"IF(column_no.{field} IS NULL, file_name, NULL)"
        for field in HEADER_NAMES
    }
    return headers.selectExpr(
        f"coalesce(sum(octet_length(file_path || file_name || header) + {_ROW_OVERHEAD_BYTES}), 0) AS bytes",
        "coalesce(max(array_max(array(column_no.*))), 0) AS last_column",
        *(
            f"struct(count({expr}) AS lacking, min({expr}) AS example) AS {field}"
            for field, expr in missing_field_exprs.items()
        ),
    ).first()


def read_reports(
    spark: SparkSession, input_dir: str, name_mapping: DataFrame | None = None
) -> DataFrame:
    """Read raw reports from all ``*.csv`` files in ``input_dir``. See :func:`parse_lines` for the output format."""
    lines = read_lines(spark, input_dir)
    return parse_lines(lines, read_file_headers(lines, name_mapping))
