"""Partitioned Parquet tables that jobs update in place. Concurrent writers are not supported."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from keelwatch.sources import files

_VESSEL_BUCKETS = 8


def vessel_bucket() -> Column:
    """Return the hash bucket used to partition tables keyed by ``mmsi``."""
    return pmod(F.hash("mmsi"), lit(_VESSEL_BUCKETS))


def replace_partitions(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``rows`` using dynamic partition overwrite, leaving all other partitions untouched."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*partition_by).format(file_format).save(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path`` partitioned by a single low-cardinality column, such as the day.

    If ``presorted`` is set, callers must supply rows range-partitioned with that column as the leading key.
    They are written without another shuffle, using zstd because it compresses sorted data well.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    presorted: bool = False

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return read_if_present(self.spark, self.path, self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``."""
        self._finish_stopped_merges()
        self._publish(rows)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)`` and return their rows.

        Partition overwrite is not atomic and there is no other copy of the existing rows, so the
        merged result is fully staged first. If publishing is interrupted, the next write completes
        it. ``changes`` is read twice, so pass a materialized or cached DataFrame.
        """
        self._finish_stopped_merges()
        affected_partitions = changes.agg(collect_set(self.partition)).first()[0]
        partition_filter = col(self.partition).isin(affected_partitions)
        if affected_partitions:
            staging_dir = files.ManagedFolder(
                self.spark, f"{self._stages}/{uuid.uuid4().hex}"
            )
            merged = merge_fn(self.read().filter(partition_filter), changes)
            merged.write.mode("append").options(**self._file_options).parquet(
                staging_dir.path
            )
            files.write_text(self.spark, f"{staging_dir.path}/_COMPLETE", "")
            self._publish_stage(staging_dir.path)
            staging_dir.remove()
        return self.read().filter(partition_filter)

    @property
    def _stages(self) -> str:
        return f"{self.path}/_staged"

    @property
    def _file_options(self) -> dict[str, str]:
        return {"compression": "zstd"} if self.presorted else {}

    def _publish(self, rows: DataFrame) -> None:
        # Like range partitioning, rebalancing writes one file per small partition and splits large ones across tasks.
        balanced_rows = (
            rows if self.presorted else rows.hint("rebalance", self.partition)
        )
        replace_partitions(
            balanced_rows, self.path, self.partition, **self._file_options
        )

    def _publish_stage(self, staging_path: str) -> None:
        self._publish(self.spark.read.schema(self.schema).parquet(staging_path))
        files.rename_if_absent(
            self.spark, f"{staging_path}/_COMPLETE", f"{staging_path}/_PUBLISHED"
        )

    def _finish_stopped_merges(self) -> None:
        for name in files.list_names(self.spark, self._stages):
            if files.exists(self.spark, f"{self._stages}/{name}/_COMPLETE"):
                self._publish_stage(f"{self._stages}/{name}")
