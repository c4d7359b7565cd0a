"""Streaming summaries of the feed: traffic per cell, voyages, latest positions and feed health."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    session_window,
    struct,
    try_divide,
    when,
    window,
)

from keelwatch.config import VOYAGE_GAP_S
from keelwatch.functions.geo import grid_cell
from keelwatch.functions.names import null_if_empty
from keelwatch.operators.feed import (
    filter_plausible_messages,
    classify_message,
    parse_messages,
)
from keelwatch.operators.traffic import CELL_KEYS
from keelwatch.streaming.change_log import BATCHES_PER_SNAPSHOT, ChangeLog
from keelwatch.streaming.hourly import HourlyAggregateTable
from keelwatch.streaming.ingest import (
    from_event_time,
    deduplicate_feed_fixes,
    with_event_time,
)
from keelwatch.streaming.runner import StreamJob, StreamOutput

_ORDERING_FIELDS_DDL = "ts timestamp_ntz, received_at timestamp_ntz, msg_id bigint"
_LATEST_SCHEMA = (
    f"mmsi bigint, position struct<{_ORDERING_FIELDS_DDL}, lat double, lon double, sog double, nav_status string>, "
    f"naming struct<{_ORDERING_FIELDS_DDL}, ship_name string>"
)


def count_cell_traffic(
    feed: DataFrame,
    output: StreamOutput,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> StreamJob:
    """Append the fix count, vessel count and mean speed per cell and sliding window to ``cell_traffic``.

    Streaming does not support distinct counts, so this aggregates per vessel first and then per cell.
    """
    cell_traffic = (
        deduplicate_feed_fixes(feed, through="sog")
        .withColumns(grid_cell())
        .groupBy(window("event_time", length, slide), *CELL_KEYS, "mmsi")
        .agg(
            count("*").alias("fixes"),
            F.sum("sog").alias("sog_sum"),
            count("sog").alias("sog_count"),
        )
        .groupBy("window", *CELL_KEYS)
        .agg(
            F.sum("fixes").alias("fixes"),
            count("*").alias("vessels"),
            try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
        )
        .select(
            from_event_time("window.start").alias("window_start"),
            *CELL_KEYS,
            "fixes",
            "vessels",
            "mean_sog",
        )
    )
    return output.append(cell_traffic, "cell_traffic")


def close_voyages(
    feed: DataFrame, output: StreamOutput, gap_s: int = VOYAGE_GAP_S
) -> StreamJob:
    """Append a voyage to ``voyages`` once its vessel has not reported for more than ``gap_s``."""
    voyages = (
        deduplicate_feed_fixes(feed, through="sog")
        .groupBy("mmsi", session_window("event_time", f"{gap_s} seconds"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("fixes"),
            F.max("sog").alias("max_sog"),
        )
        .drop("session_window")
    )
    return output.append(voyages, "voyages")


def track_latest_positions(
    feed: DataFrame,
    output: StreamOutput,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> StreamJob:
    """Upsert each vessel's latest position and name into ``latest_positions``, including late-arriving messages.

    Both are max aggregates, so batch order and replays do not affect the result. Each batch
    writes only the vessels it contains; see :class:`ChangeLog`.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return df.groupBy("mmsi").agg(
            F.max("position").alias("position"), F.max("naming").alias("naming")
        )

    table = ChangeLog(
        output.path("latest_positions"),
        _LATEST_SCHEMA,
        get_latest_records,
        batches_per_snapshot,
    )
    ordering_cols = ["ts", "received_at", "msg_id"]
    messages = filter_plausible_messages(feed).select(
        "mmsi",
        struct(*ordering_cols, "lat", "lon", "sog", "nav_status").alias("position"),
        when(
            null_if_empty("ship_name").isNotNull(), struct(*ordering_cols, "ship_name")
        ).alias("naming"),
    )
    position_cols = [
        f"position.{name}" for name in ("ts", "lat", "lon", "sog", "nav_status")
    ]
    query = output.for_each_batch(messages, "latest_positions", table.add)
    return StreamJob(
        [query],
        lambda: table.read(feed.sparkSession).select(
            "mmsi", *position_cols, "naming.ship_name"
        ),
    )


def monitor_health(feed: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain ``feed_health`` with counts of deliveries, distinct messages and each message kind per arrival hour.

    A redelivery has the same arrival time as the original, so deduplication state is kept for only one second.
    """
    kinds = ("invalid", "early", "late", "timely")
    totals = {"deliveries": (F.sum, "deliveries"), "messages": (F.sum, 1)}
    totals |= {kind: (F.sum, (col("kind") == kind).cast("int")) for kind in kinds}
    table = HourlyAggregateTable(
        output.path("feed_health"),
        ", ".join(f"{name} bigint" for name in totals),
        totals,
    )
    messages = (
        with_event_time(parse_messages(feed), "received_at", delay_s=0)
        .groupBy(
            "event_time", "msg_id", "received_at", classify_message().alias("kind")
        )
        .agg(count("msg_id").alias("deliveries"))
        .filter(col("deliveries") > 0)
    )
    query = output.for_each_batch(
        messages, "feed_health", partial(table.add, "received_at")
    )
    return StreamJob([query], lambda: table.read(feed.sparkSession))
