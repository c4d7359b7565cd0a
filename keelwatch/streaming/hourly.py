"""An aggregate table with one row per hour, updated incrementally by each batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keelwatch.functions import to_column
from keelwatch.functions.clock import hour_start, month_of
from keelwatch.operators.timeline import AggregateSpec
from keelwatch.sources.scratch import cached
from keelwatch.sources.stored import PartitionedTable


@dataclass(frozen=True)
class HourlyAggregateTable:
    """A table of the ``totals`` aggregates per ``hour_start``, with their types declared in ``schema``.

    Each row stores the ID of the last batch merged into it, so a replayed batch is not counted twice.
    """

    path: str
    schema: str
    totals: Mapping[str, AggregateSpec]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current hourly aggregates. The latest hour may be incomplete."""
        return self._table(spark).read().drop("batch", "month")

    def add(self, ts_col: str, df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch by the hour of ``ts_col`` and merge the result into the table."""
        batch_totals = (
            df.groupBy(hour_start(ts_col).alias("hour_start"))
            .agg(
                *(
                    aggregate(to_column(value)).alias(name)
                    for name, (aggregate, value) in self.totals.items()
                )
            )
            .withColumns(
                {"batch": lit(batch_id).cast("bigint"), "month": month_of("hour_start")}
            )
        )

        def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unapplied = updates.join(
                existing.filter(col("batch") >= batch_id), "hour_start", "anti"
            )
            agg_exprs = (
                aggregate(col(name)).alias(name)
                for name, (aggregate, _) in self.totals.items()
            )
            by_hour = existing.unionByName(unapplied).groupBy("month", "hour_start")
            return by_hour.agg(F.max("batch").alias("batch"), *agg_exprs)

        with cached(batch_totals):
            self._table(df.sparkSession).merge(batch_totals, merge_totals)

    def _table(self, spark: SparkSession) -> PartitionedTable:
        schema = f"hour_start timestamp_ntz, {self.schema}, batch bigint, month date"
        return PartitionedTable(spark, self.path, schema, "month")
