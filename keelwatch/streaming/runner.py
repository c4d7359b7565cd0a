"""Run streaming queries and persist state between batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keelwatch.session import with_settings
from keelwatch.sources import files
from keelwatch.sources.stored import (
    create_empty_df,
    read_if_present,
    replace_partitions,
)

# Merge session windows before the shuffle to limit skew from high-volume vessels.
_STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class OutOfOrderError(RuntimeError):
    """Raised when messages arrived behind the watermark and were dropped from the results."""


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries and a function that reads their output so far."""

    queries: Sequence[StreamingQuery]
    results: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the results. If one fails, all are stopped.

        Raises :class:`OutOfOrderError` if Spark drops any rows for arriving behind the watermark.
        """
        try:
            terminated, last_checked = False, {}
            while not terminated:
                terminated = all([query.awaitTermination(1) for query in self.queries])
                for query in self.queries:
                    if (progress := query.lastProgress) and last_checked.get(
                        progress.id
                    ) != progress.timestamp:
                        last_checked[progress.id] = progress.timestamp
                        _raise_on_dropped_rows(query)
        finally:
            for query in self.queries:
                query.stop()
        return self.results()


def _raise_on_dropped_rows(query: StreamingQuery) -> None:
    for batch in query.recentProgress:
        if dropped := sum(
            operator.numRowsDroppedByWatermark for operator in batch.stateOperators
        ):
            raise OutOfOrderError(
                f"{dropped} message(s) of batch {batch.batchId} landed after later ones and are not in the results. "
                "Run the job into a new output folder with the files in order, or start it again to go on without them."
            )


@dataclass(frozen=True)
class StreamOutput:
    """Output location and run settings for a streaming job.

    With an ``interval`` such as ``"1 minute"`` the job keeps running; without one it processes the
    available data and stops. ``state_partitions`` is fixed when a job first starts and defaults to one
    per core.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, table: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table}"

    def append(self, df: DataFrame, table: str, *partition_by: str) -> StreamJob:
        """Append a stream to a table through Spark's file sink, which commits each batch exactly once."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", self.path(table))
            .partitionBy(*partition_by)
        )
        query = self._start(df.sparkSession, writer, table)
        return StreamJob(
            [query],
            lambda: df.sparkSession.read.schema(df.schema).parquet(self.path(table)),
        )

    def for_each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` on every batch. The last batch may be replayed after a restart."""
        return self._start(df.sparkSession, df.writeStream.foreachBatch(handler), name)

    def write_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write a batch idempotently by overwriting its own partition."""
        replace_partitions(
            df.withColumn("batch", lit(batch_id)), self.path(table), "batch"
        )

    def read_batches(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read all rows that :meth:`write_batch` has written to a table."""
        return read_if_present(spark, self.path(table), schema).drop("batch")

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        # A query copies the session's settings when it starts.
        with with_settings(
            spark,
            _STREAM_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.path(f"checkpoints/{name}"))
                .start()
            )


class BatchStateTable:
    """A small table of state carried between batches, such as fixes still waiting for the vessel's next fix.

    It replaces per-vessel streaming state, which would route all fixes for one MMSI
    through a single task. Each batch writes its own version, so a replayed batch starts
    from the same state as its first attempt.
    """

    def __init__(self, path: str, schema: str) -> None:
        self._path, self._schema = path, schema
        self._written: list[files.ManagedFolder] = []

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the latest version written before ``batch_id``."""
        versions = (
            name.removeprefix("batch=") for name in files.list_names(spark, self._path)
        )
        prior_versions = [
            int(version)
            for version in versions
            if version.isdigit() and int(version) < batch_id
        ]
        if not prior_versions:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(
            f"{self._path}/batch={max(prior_versions)}"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write this batch's version and remove this run's versions that are no longer needed for recovery."""
        version_path = f"{self._path}/batch={batch_id}"
        if not files.exists(df.sparkSession, version_path):
            self._written.append(files.ManagedFolder(df.sparkSession, version_path))
        replace_partitions(df.withColumn("batch", lit(batch_id)), self._path, "batch")
        if len(self._written) > 2:
            self._written.pop(0).remove()
