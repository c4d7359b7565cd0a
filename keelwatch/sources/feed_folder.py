"""File source for the live feed: a directory that receives Parquet files in arrival order.

Streams buffer a fix until later reports show that no earlier fix can still arrive. When the feed
is idle, a heartbeat serves the same purpose: a row with a ``received_at`` and no ``msg_id``.
"""

from __future__ import annotations

import math
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.clock import timestamp_literal
from keelwatch.sources import files
from keelwatch.sources.scratch import draft_of
from keelwatch.sources.tables import SCHEMAS

_END_OF_TIME = datetime(9999, 12, 31)
_BATCH_BYTES_PER_CORE = 16 << 20

# Bounds on rows per replay file, provided the recording is large enough. A micro-batch reads at most
# one file per core, so a longer recording increases the batch count rather than the state size.
_MIN_FILE_ROWS = 25_000
_MAX_FILE_ROWS = 400_000


def read_feed(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``feed_dir`` as a stream of messages, oldest file first.

    Streaming state holds at least one micro-batch, so by default a backlog is read in batches sized to the cluster.
    Unseen files are picked up regardless of their modification time.
    """
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return (
        spark.readStream.schema(SCHEMAS["ais_feed"])
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(feed_dir)
    )


def send_heartbeat(spark: SparkSession, feed_dir: str, now: datetime) -> None:
    """Append a heartbeat indicating that every message received before ``now`` has been written to ``feed_dir``."""
    spark.range(1, numPartitions=1).select(
        timestamp_literal(now).alias("received_at")
    ).write.mode("append").parquet(feed_dir)


def close_feed(spark: SparkSession, feed_dir: str) -> None:
    """Permanently close the feed with a final heartbeat, so that streams flush all buffered rows."""
    send_heartbeat(spark, feed_dir, _END_OF_TIME)


def replay(recording: DataFrame, work_dir: str, min_batches: int = 2) -> DataFrame:
    """Replay a recorded feed as a bounded stream in ``received_at`` order.

    The recording is written once, to ``replayed_feed`` under ``work_dir``. Later calls reuse it,
    so a restarted stream resumes on the same files. A different recording raises ``ValueError``.
    """
    spark = recording.sparkSession
    feed_dir = f"{work_dir}/replayed_feed"
    row_count, checksum = recording.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(28)))"
    ).first()
    fingerprint = f"_RECORDING_{row_count}_{checksum}"
    files_per_batch = max(
        2,
        min(
            row_count // (min_batches * _MIN_FILE_ROWS),
            spark.sparkContext.defaultParallelism,
        ),
    )
    if not files.exists(spark, feed_dir):
        num_batches = max(
            min_batches, math.ceil(row_count / (files_per_batch * _MAX_FILE_ROWS))
        )
        with draft_of(spark, feed_dir) as staging_dir:
            # Reserve one file slot for the final heartbeat so it does not need an extra micro-batch.
            _write_in_arrival_order(
                recording, staging_dir, num_batches * files_per_batch - 1
            )
            close_feed(spark, staging_dir)
            files.write_text(spark, f"{staging_dir}/{fingerprint}", "")
    if not files.exists(spark, f"{feed_dir}/{fingerprint}"):
        raise ValueError(
            f"{work_dir} holds the results of another recording; choose a new output folder"
        )
    return read_feed(spark, feed_dir, files_per_batch)


def _write_in_arrival_order(
    recording: DataFrame, feed_dir: str, num_files: int
) -> None:
    """Write the recording as Parquet files range-partitioned by ``received_at``.

    File streams read in modification time order, so the times are set one second apart, ending in the past.
    """
    spark = recording.sparkSession
    recording.repartitionByRange(num_files, "received_at").write.mode("append").parquet(
        feed_dir
    )
    part_files = sorted(
        files.glob_paths(spark, f"{feed_dir}/part-*"),
        key=lambda path: (len(path), path),
    )
    first_mtime_ms = int(time.time() - len(part_files) - 1) * 1000
    for index, part_file in enumerate(part_files):
        files.set_modification_time(spark, part_file, first_mtime_ms + index * 1000)
