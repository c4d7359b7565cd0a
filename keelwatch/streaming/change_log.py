"""A keyed table that a stream updates incrementally by writing only each batch's changes."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keelwatch.sources import files
from keelwatch.sources.stored import create_empty_df

BATCHES_PER_SNAPSHOT = 16

_COMPLETE = "_COMPLETE"


class _Entry(NamedTuple):
    batch_id: int
    is_snapshot: bool
    path: str


class ChangeLog:
    """A table stored as a snapshot plus per-batch changes. ``latest`` deduplicates them to one row per key.

    Every ``batches_per_snapshot`` batches the changes are compacted into a new snapshot. An entry is visible
    and immutable once it is marked complete, so replaying a batch is a no-op.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        latest: Callable[[DataFrame], DataFrame],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self._path = path
        self._schema = schema
        self._latest = latest
        self._batches_per_snapshot = batches_per_snapshot
        self._written: dict[int, files.ManagedFolder] = {}

    def read(
        self, spark: SparkSession, before_batch: float = float("inf")
    ) -> DataFrame:
        """Return the latest row per key from the batches before ``before_batch``."""
        return self._latest(self._rows(spark, self._entries(spark, before_batch)))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes and remove this run's entries that are no longer needed for recovery or reads."""
        spark = changes.sparkSession
        if files.glob_exists(spark, f"{self._path}/{batch_id}-*/{_COMPLETE}"):
            return
        entries = self._entries(spark, batch_id)
        should_compact = len(entries) >= self._batches_per_snapshot
        base_df = self._rows(spark, entries if should_compact else [])
        kind = "snapshot" if should_compact else "changes"
        folder = self._written[batch_id] = files.ManagedFolder(
            spark, f"{self._path}/{batch_id}-{kind}-{uuid.uuid4().hex}"
        )
        self._latest(base_df.union(changes.select(*base_df.columns))).write.mode(
            "append"
        ).parquet(folder.path)
        files.write_text(spark, f"{folder.path}/{_COMPLETE}", "")
        for stale_id in [
            entry_id
            for entry_id in self._written
            if should_compact and entry_id < entries[0].batch_id
        ]:
            self._written.pop(stale_id).remove()

    def _entries(self, spark: SparkSession, before_batch: float) -> list[_Entry]:
        """List the committed entries before ``before_batch``, starting from the latest snapshot among them."""
        entries = []
        for marker in files.glob_paths(spark, f"{self._path}/*/{_COMPLETE}"):
            folder = marker.removesuffix(f"/{_COMPLETE}")
            batch_id, kind, _ = folder.rpartition("/")[2].split("-")
            if int(batch_id) < before_batch:
                entries.append(_Entry(int(batch_id), kind == "snapshot", folder))
        snapshot_batch_id = max(
            (entry.batch_id for entry in entries if entry.is_snapshot), default=0
        )
        return sorted(entry for entry in entries if entry.batch_id >= snapshot_batch_id)

    def _rows(self, spark: SparkSession, entries: list[_Entry]) -> DataFrame:
        paths = [entry.path for entry in entries]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )
