"""Load position files exactly once as they arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from keelwatch.operators.cleaning import PING_COLUMNS, REPORT_COLUMNS, validate_reports
from keelwatch.sources.csv_folder import (
    read_file_headers,
    parse_lines,
    read_files,
    stream_paths,
)
from keelwatch.sources.scratch import cached, scratch_scope
from keelwatch.streaming.runner import StreamJob, StreamOutput

_LEDGER_SCHEMA = "file_name string, valid_rows bigint, rejected_rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"


def load_files(
    spark: SparkSession,
    folder: str,
    output: StreamOutput,
    names: DataFrame | None = None,
) -> StreamJob:
    """Append valid rows from new ``*.csv`` files to ``pings`` and invalid rows to ``quarantine``.

    The job's result is the ledger, with one row per file name. Files must appear atomically: write them
    with a different extension, then rename them. For ``names``, see :func:`read_file_headers`.
    """

    def load_batch(new_files: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: Spark lists a batch's files twice if any file name looks like a glob pattern.
        lines = read_files(
            new_files.sparkSession, sorted({row.path for row in new_files.collect()})
        )
        with scratch_scope():
            headers = read_file_headers(lines, names)
            reports = parse_lines(lines, headers).select("file_name", *REPORT_COLUMNS)
            is_valid = isnull("reason")
            with cached(
                validate_reports(reports).withColumn("raw", when(~is_valid, col("raw")))
            ) as validated:
                output.write_batch(
                    validated.filter(is_valid).select("file_name", *PING_COLUMNS),
                    "pings",
                    batch_id,
                )
                output.write_batch(
                    validated.filter(~is_valid).select("raw.*", "reason"),
                    "quarantine",
                    batch_id,
                )
                valid_ts = when(is_valid, col("ts"))
                ledger_entries = (
                    validated.unionByName(
                        headers.select("file_name"), allowMissingColumns=True
                    )
                    .groupBy("file_name")
                    .agg(
                        count(valid_ts).alias("valid_rows"),
                        count("reason").alias("rejected_rows"),
                        F.min(valid_ts).alias("first_ts"),
                        F.max(valid_ts).alias("last_ts"),
                    )
                )
                output.write_batch(ledger_entries, "ledger", batch_id)

    def read_ledger() -> DataFrame:
        return (
            output.read_batches(spark, "ledger", _LEDGER_SCHEMA)
            .groupBy("file_name")
            .agg(
                (F.sum("valid_rows") + F.sum("rejected_rows")).alias("data_rows"),
                F.sum("valid_rows").alias("valid_rows"),
                F.sum("rejected_rows").alias("rejected_rows"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )

    return StreamJob(
        [output.for_each_batch(stream_paths(spark, folder), "files", load_batch)],
        read_ledger,
    )
