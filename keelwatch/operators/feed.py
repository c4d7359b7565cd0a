"""Validation and deduplication of live messages, shared by streaming jobs and batch jobs that read a recorded feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, struct, when

from keelwatch.functions import with_costly
from keelwatch.functions.clock import add_seconds_sql
from keelwatch.functions.parsing import whole_number
from keelwatch.operators.cleaning import PING_COLUMNS, is_valid

# A message is timely if it arrives at most this many seconds after its event time.
MAX_DELAY_S = 3600

FEED_FIX_COLUMNS = (*PING_COLUMNS, "msg_id", "received_at")


def parse_messages(feed: DataFrame) -> DataFrame:
    """Convert messages to pings: parse ``mmsi`` as a number and replace NaN courses with null."""
    return with_costly(feed, "mmsi", whole_number("mmsi")).withColumn(
        "cog", nanvl("cog", lit(None))
    )


def classify_message() -> Column:
    """Classify a parsed message as ``invalid``, ``early`` (due to clock skew), ``late`` or ``timely``."""
    return (
        when(~is_valid(), "invalid")
        .when(expr("ts > received_at"), "early")
        .when(expr(f"ts < {add_seconds_sql('received_at', -MAX_DELAY_S)}"), "late")
        .otherwise("timely")
    )


def filter_plausible_messages(feed: DataFrame) -> DataFrame:
    """Keep valid messages, including late ones, unless their event time is after their arrival time."""
    return parse_messages(feed).filter(is_valid()).filter("ts <= received_at")


def deduplicate_by_arrival(messages: DataFrame, *keys: str) -> DataFrame:
    """Keep the first message to arrive for each key. Uses an aggregation, so it also works on streams."""
    value_columns = messages.drop(*keys, "received_at", "msg_id").columns
    first_message = F.min(struct("received_at", "msg_id", *value_columns))
    return (
        messages.groupBy(*keys)
        .agg(first_message.alias("_first"))
        .select(*keys, "_first.*")
    )


def feed_fixes(feed: DataFrame) -> DataFrame:
    """Return the first valid, timely message per vessel and timestamp in a recorded feed."""
    timely_messages = parse_messages(feed).filter(classify_message() == "timely")
    return deduplicate_by_arrival(timely_messages, "ts", "mmsi").select(
        *FEED_FIX_COLUMNS
    )
