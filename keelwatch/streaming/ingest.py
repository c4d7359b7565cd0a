"""Convert live messages, which may be duplicated or out of order, into fixes in report-time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, timestamp_micros

from keelwatch.functions.clock import (
    DAY_S,
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    from_epoch_micros,
)
from keelwatch.operators.cleaning import prune_ping_columns
from keelwatch.operators.feed import (
    FEED_FIX_COLUMNS,
    MAX_DELAY_S,
    classify_message,
    deduplicate_by_arrival,
    parse_messages,
)
from keelwatch.streaming.runner import StreamJob, StreamOutput

# The watermark starts at the Unix epoch and would drop earlier rows, so event times are shifted forward by this
# offset. Using whole days keeps window boundaries aligned with the original timestamps.
_EVENT_TIME_OFFSET_MICROS = 1_000_000 * DAY_S * MICROS_PER_SECOND


def is_heartbeat() -> Column:
    """Return whether a feed row is a heartbeat, which carries only a timestamp."""
    return isnull("msg_id")


def with_event_time(df: DataFrame, ts_expr: str, delay_s: int) -> DataFrame:
    """Add the watermarked column ``event_time``: ``ts_expr`` plus a fixed offset, as a timezone-aware timestamp."""
    event_time = timestamp_micros(epoch_micros(ts_expr) + _EVENT_TIME_OFFSET_MICROS)
    # Add one second because Spark drops rows that fall exactly on the watermark.
    return df.withColumn("event_time", event_time).withWatermark(
        "event_time", f"{delay_s + 1} seconds"
    )


def from_event_time(event_time: str) -> Column:
    """Convert an event time or window bound back to the original time by removing the offset."""
    return from_epoch_micros(f"unix_micros({event_time}) - {_EVENT_TIME_OFFSET_MICROS}")


def deduplicate_feed_fixes(feed: DataFrame, through: str = "nav_status") -> DataFrame:
    """Emit the first valid, timely message per vessel and timestamp once the watermark has passed it.

    A timely message is at most an hour old on arrival, so fixes more than an hour behind the
    newest are final. Each batch therefore holds all fixes for its timestamps, which are later than those
    of the previous batch. State is keyed by vessel and timestamp, so no MMSI becomes a hot key.
    """
    messages = prune_ping_columns(
        parse_messages(feed).filter(is_heartbeat() | (classify_message() == "timely")),
        through,
    )
    ts_expr = "coalesce(ts, received_at)"
    return deduplicate_by_arrival(
        with_event_time(messages, ts_expr, MAX_DELAY_S), "event_time", "mmsi"
    ).filter(~is_heartbeat())


def ingest_fixes(feed: DataFrame, output: StreamOutput) -> StreamJob:
    """Append deduplicated fixes to ``fixes``, partitioned by day.

    Invalid messages go to ``quarantine``, and early or late messages go to ``untimely``.
    """
    fixes = output.append(
        deduplicate_feed_fixes(feed).select(
            *FEED_FIX_COLUMNS, day_of("ts").alias("day")
        ),
        "fixes",
        "day",
    )
    messages = feed.filter(~is_heartbeat()).withColumn("raw", struct(*feed.columns))
    classified = parse_messages(messages).select(
        "raw.*", classify_message().alias("reason")
    )
    quarantine = output.append(
        classified.filter(col("reason") == "invalid"), "quarantine"
    )
    untimely = output.append(
        classified.filter(col("reason").isin("early", "late")), "untimely"
    )
    return StreamJob(
        [*fixes.queries, *quarantine.queries, *untimely.queries],
        lambda: fixes.results().drop("day"),
    )
