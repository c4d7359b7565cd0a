"""Restore text files that were archived as a table of lines (``line_id``, ``file_name``, ``line``).

Files are restored to ``volume=<number>/digest=<file name hash>[.csv]/part-*`` and read in place.
Hashing makes any name safe on any file system; :func:`archived_names` maps digests back to file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode, expr, min_by

from keelwatch.operators.joins import prepare_aggregate_for_join
from keelwatch.sources import files
from keelwatch.sources.csv_folder import strip_byte_order_mark

VOLUME_LINES = 500_000


def get_archived_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` of each ``file_name`` with any byte-order mark stripped, without restoring the files."""
    return lines.groupBy("file_name").agg(
        strip_byte_order_mark(min_by("line", "line_id")).alias("header")
    )


def archived_names(lines: DataFrame, volume_lines: int = VOLUME_LINES) -> DataFrame:
    """Map each ``file_name`` to its restored name (``file``), first line ID (``first_id``) and number of ``volumes``."""
    agg_exprs = F.min("line_id").alias("first_id"), ceil(
        count("*") / volume_lines
    ).alias("volumes")
    digest_expr = (
        "sha2(file_name, 256) || IF(endswith(file_name, '.csv'), '.csv', '') AS digest"
    )
    return prepare_aggregate_for_join(
        lines.groupBy("file_name")
        .agg(*agg_exprs)
        .selectExpr("*", digest_expr, "'digest=' || digest AS file")
    )


def build_archive_manifest(
    lines: DataFrame, name_mapping: DataFrame, output_dir: str
) -> str:
    """Restore the files in :func:`archived_names` that are missing from ``output_dir`` and return a glob for its volumes.

    Lines are sorted by ``line_id``, and partially written files are never visible. Each output file is written
    by a single task, so large files are hash-partitioned into volumes that each start with the header line.
    """
    spark = lines.sparkSession
    volume_ids = expr(
        "IF(line_id = first_id, sequence(0, volumes - 1), array(pmod(xxhash64(line_id), volumes)))"
    )
    lines_to_write = lines.join(name_mapping, "file_name").select(
        explode(volume_ids).alias("volume"), "digest", "line_id", "line"
    )
    if files.glob_exists(spark, f"{output_dir}/volume=*"):
        existing_lines = spark.read.schema(
            "value string, volume bigint, digest string"
        ).text(output_dir)
        lines_to_write = lines_to_write.join(
            prepare_aggregate_for_join(existing_lines.drop("value").distinct()),
            ["volume", "digest"],
            "anti",
        )
    (
        lines_to_write.repartition(
            spark.sparkContext.defaultParallelism, "volume", "digest"
        )
        .sortWithinPartitions("volume", "digest", "line_id")
        .drop("line_id")
        .write.mode("append")
        .partitionBy("volume", "digest")
        .text(output_dir)
    )
    return f"{output_dir}/volume=*"
