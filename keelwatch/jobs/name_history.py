"""Incrementally maintain a vessel name history table from static reports, including late-arriving ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelwatch.functions.clock import month_of
from keelwatch.operators.registry import declared_names, name_periods, deduplicate_names
from keelwatch.sources.scratch import materialize
from keelwatch.sources.stored import PartitionedTable, vessel_bucket

_NAME_SCHEMA = "mmsi bigint, ts timestamp_ntz, ship_name string"
_PERIOD_SCHEMA = "mmsi bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, ship_name string, reports bigint"


def merge_delivery(static_reports: DataFrame, history_dir: str) -> DataFrame:
    """Merge a batch of static reports into the ``history`` table and return the updated table.

    A late-arriving report can split a validity period. The periods alone are not enough to compute the
    split, so ``declared_names`` stores the name at every timestamp. That table is large, so only the month
    partitions affected by the batch are read. They are aggregated into ``monthly_periods``, which are then
    combined into the history. The merge is idempotent, and rerunning it completes an interrupted run.
    """
    spark = static_reports.sparkSession
    names_table = PartitionedTable(
        spark, f"{history_dir}/declared_names", f"{_NAME_SCHEMA}, month date", "month"
    )
    monthly_table = PartitionedTable(
        spark,
        f"{history_dir}/monthly_periods",
        f"{_PERIOD_SCHEMA}, month date",
        "month",
    )
    history_table = PartitionedTable(
        spark, f"{history_dir}/history", f"{_PERIOD_SCHEMA}, bucket int", "bucket"
    )

    incoming = materialize(_with_month(declared_names(static_reports)))
    merged = names_table.merge(
        incoming,
        lambda existing, new: _with_month(deduplicate_names(existing.unionByName(new))),
    )
    monthly_table.replace(name_periods(merged, by=["month"]))

    period_starts = monthly_table.read().selectExpr(
        "mmsi", "valid_from AS ts", "ship_name", "reports"
    )
    history_table.replace(
        name_periods(period_starts, reports="reports").withColumn(
            "bucket", vessel_bucket()
        )
    )
    return history_table.read().drop("bucket")


def _with_month(names: DataFrame) -> DataFrame:
    return names.withColumn("month", month_of("ts"))
