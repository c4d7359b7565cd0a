"""The ping archive: typed fixes partitioned by day, which searches read without parsing or deduplicating again."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from keelwatch.config import Period
from keelwatch.functions.clock import day_of, within_period
from keelwatch.operators.cleaning import (
    PING_COLUMNS,
    REPORT_COLUMNS,
    validate_reports,
    ping_order,
    rejected_reports,
    valid_pings,
)
from keelwatch.operators.feed import filter_plausible_messages
from keelwatch.operators.ranking import first_per_key
from keelwatch.operators.timeline import has_skewed_timestamp
from keelwatch.sources.scratch import materialize, scratch_scope
from keelwatch.sources.stored import PartitionedTable

# Fixes from the feed keep their arrival time and message ID, which determine precedence among later corrections.
_FIXES_SCHEMA = (
    "mmsi bigint, ts timestamp_ntz, lat double, lon double, sog double, cog double, ship_type string, "
    "ship_name string, nav_status string, origin string, received_at timestamp_ntz, msg_id bigint, day date"
)

# The unique key of a fix, which is also the table's sort order.
_KEY = ("day", "mmsi", "ts")

# Version ordering: for the same key, the row that sorts highest on these columns is kept.
_VERSION = ("received_at", "msg_id", *PING_COLUMNS[2:])


def fixes_table(spark: SparkSession, archive_dir: str) -> PartitionedTable:
    """Return the archive's fixes table."""
    return PartitionedTable(
        spark, f"{archive_dir}/fixes", _FIXES_SCHEMA, "day", presorted=True
    )


def read_fixes(spark: SparkSession, archive_dir: str, period: Period) -> DataFrame:
    """Read the stored fixes for a period, pruning day partitions outside it."""
    pruned_df = (
        fixes_table(spark, archive_dir)
        .read()
        .filter(col("day").between(period.start.date(), period.end.date()))
    )
    return pruned_df.filter(within_period("ts", period)).select(*PING_COLUMNS)


def load_reports(
    reports: DataFrame, archive_dir: str, source: str, add: bool = False
) -> DataFrame:
    """Combine :func:`quarantine` with :func:`store_fixes` or :func:`add_fixes`, reading and parsing reports once."""
    with scratch_scope():
        is_valid = isnull("reason")
        validated_df = validate_reports(reports.select(*REPORT_COLUMNS))
        validated_df = materialize(
            validated_df.withColumn("raw", when(~is_valid, col("raw")))
        )
        _replace_rejects(
            validated_df.filter(~is_valid).select("raw.*", "reason"),
            archive_dir,
            source,
        )
        return (_add_pings if add else _store_pings)(
            validated_df.filter(is_valid).select(*PING_COLUMNS), archive_dir
        )


def quarantine(reports: DataFrame, archive_dir: str, source: str) -> DataFrame:
    """Write rejected raw reports with their ``reason`` to quarantine, and return the stored rows.

    ``source`` identifies where the reports came from, such as their directory. Only that source's
    partition is overwritten, and it is overwritten even if this run has no rejects.
    """
    return _replace_rejects(
        rejected_reports(reports.select(*REPORT_COLUMNS)), archive_dir, source
    )


def _replace_rejects(
    rejected_df: DataFrame, archive_dir: str, source: str
) -> DataFrame:
    partition_path = f"{archive_dir}/quarantine/source_id={uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"
    rejected_df.withColumn("source", lit(source)).hint("rebalance").write.mode(
        "overwrite"
    ).parquet(partition_path)
    return rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(
        partition_path
    )


def store_fixes(reports: DataFrame, archive_dir: str) -> DataFrame:
    """Store fixes parsed from raw reports, overwriting the day partitions they cover, and return the table."""
    with scratch_scope():
        return _store_pings(
            _materialize_by_vessel(valid_pings(reports.select(*REPORT_COLUMNS))),
            archive_dir,
        )


def _store_pings(pings: DataFrame, archive_dir: str) -> DataFrame:
    table = fixes_table(pings.sparkSession, archive_dir)
    table.replace(_to_archive_fixes(pings))
    return table.read()


def add_fixes(reports: DataFrame, archive_dir: str) -> DataFrame:
    """Upsert fixes from raw reports. Use instead of :func:`store_fixes` for partial days, such as late-arriving data.

    An existing fix is kept unless a new report for the same vessel and timestamp sorts first by
    ``ping_order``. Reports never overwrite fixes from the feed.
    """
    with scratch_scope():
        return _add_pings(
            _materialize_by_vessel(valid_pings(reports.select(*REPORT_COLUMNS))),
            archive_dir,
        )


def _add_pings(pings: DataFrame, archive_dir: str) -> DataFrame:
    def merge_fixes(stored: DataFrame, new_df: DataFrame) -> DataFrame:
        return first_per_key(
            _in_ranges(stored.unionByName(new_df)),
            _KEY,
            [isnull("msg_id"), *ping_order(new_df)],
        )

    table = fixes_table(pings.sparkSession, archive_dir)
    with scratch_scope():
        table.merge(materialize(_to_archive_fixes(pings)), merge_fixes)
    return table.read()


def _to_archive_fixes(pings: DataFrame) -> DataFrame:
    provenance = {
        "origin": lit("archive"),
        "received_at": lit(None).cast("timestamp_ntz"),
        "msg_id": lit(None).cast("bigint"),
    }
    with_day_df = _deduplicate_if_skewed(pings, ping_order(pings)).withColumn(
        "day", day_of("ts")
    )
    return first_per_key(_in_ranges(with_day_df), _KEY, ping_order(pings)).withColumns(
        provenance
    )


def _materialize_by_vessel(rows: DataFrame) -> DataFrame:
    """Sort each partition by vessel and timestamp, then materialize. Sorting makes files and shuffles much smaller."""
    return materialize(rows.sortWithinPartitions("mmsi", "ts"))


def _in_ranges(rows: DataFrame) -> DataFrame:
    """Range-partition by key, so one shuffle colocates versions of a fix and clusters by day. Scans the input twice."""
    return rows.repartitionByRange(*_KEY)


def _deduplicate_if_skewed(rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per vessel and timestamp if a hot key would skew a partition. Expects materialized rows."""
    if has_skewed_timestamp(rows, ["mmsi"]):
        return _materialize_by_vessel(first_per_key(rows, ["ts", "mmsi"], order_by))
    return rows


def merge_feed(feed_df: DataFrame, archive_dir: str) -> DataFrame:
    """Upsert live messages into the fixes table and return it. Day partitions with no messages are not rewritten.

    The most recently received version of a fix replaces the entire row. The merge is idempotent and
    order-independent, so messages may arrive in any number of batches, in any order, and more than once.
    """
    table = fixes_table(feed_df.sparkSession, archive_dir)
    changes = filter_plausible_messages(feed_df).withColumns(
        {"origin": lit("inserted"), "day": day_of("ts")}
    )
    with scratch_scope():
        table.merge(
            _deduplicate_if_skewed(
                _materialize_by_vessel(changes), [struct(*_VERSION).desc()]
            ),
            _latest_versions,
        )
    return table.read()


def _latest_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    version = struct(*_VERSION)
    origin = (
        when(isnull("latest.msg_id"), "archive")
        .when(col("archived"), "updated")
        .otherwise("inserted")
    )
    return (
        _in_ranges(stored.unionByName(changes))
        .groupBy(*_KEY)
        .agg(
            F.max(version).alias("latest"),
            bool_or(col("origin") != "inserted").alias("archived"),
        )
        .select("mmsi", "ts", "latest.*", origin.alias("origin"), "day")
    )


def build_manifest(fixes: DataFrame) -> DataFrame:
    """Summarize fixes by day: fix count, distinct vessel count, time range and bounding box."""
    return fixes.groupBy("day").agg(
        count("*").alias("fixes"),
        count_distinct("mmsi").alias("vessels"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )
