"""Streaming alerts that compare consecutive fixes: position jumps, contacts, area crossings and silences.

Deduplicated fixes arrive in report-time order, so the only state a batch needs is each vessel's
last fix. Carrying that state over lets batches use the same operators as the archive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from keelwatch.config import (
    COLLISION_NM,
    DEFAULT_SEARCH,
    JUMP_NM,
    LEG_GAP_S,
    TRANSIT_KNOTS,
    VICINITY_NM,
    Search,
)
from keelwatch.functions.clock import epoch_micros, from_epoch_micros, add_seconds_sql
from keelwatch.operators.areas import crossings, index_areas
from keelwatch.operators.closest import CLOSEST_PAIR_ORDER
from keelwatch.operators.proximity import pairs_within
from keelwatch.operators.report import as_events
from keelwatch.operators.search import step_nm, transit_pings
from keelwatch.operators.timeline import with_neighbours
from keelwatch.sources.scratch import cached
from keelwatch.streaming.change_log import ChangeLog
from keelwatch.streaming.hourly import HourlyAggregateTable
from keelwatch.streaming.ingest import deduplicate_feed_fixes
from keelwatch.streaming.runner import BatchStateTable, StreamJob, StreamOutput

_POSITION_SCHEMA = "mmsi bigint, ts timestamp_ntz, lat double, lon double"


def _start_vessel_stream(
    fixes: DataFrame,
    output: StreamOutput,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``batch_handler`` on each batch of fixes, with ``prev_ts``, ``prev_lat`` and ``prev_lon`` added."""
    position_cols = ["ts", "lat", "lon"]

    def get_latest_fixes(df: DataFrame) -> DataFrame:
        return df.groupBy("mmsi").agg(
            *(max_by(column, "ts").alias(column) for column in position_cols)
        )

    last_fixes = ChangeLog(
        output.path(f"handover/{name}"), _POSITION_SCHEMA, get_latest_fixes
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count() == 0:
                return
            batch_vessels = batch.select("mmsi").distinct()
            previous = last_fixes.read(batch.sparkSession, batch_id).join(
                batch_vessels, "mmsi", "semi"
            )
            combined = batch.withColumn("is_new", lit(True)).unionByName(
                previous, allowMissingColumns=True
            )
            batch_handler(
                with_neighbours(combined, ["mmsi"], previous=position_cols).filter(
                    "is_new"
                ),
                batch_id,
            )
            last_fixes.add(batch, batch_id)

    return output.for_each_batch(
        fixes.drop("event_time", "received_at", "msg_id"), name, process_batch
    )


def flag_jumps(
    feed: DataFrame, output: StreamOutput, jump_nm: float = JUMP_NM
) -> StreamJob:
    """Append every fix to ``judged_fixes`` with a jump flag and its distance from the previous fix by report time."""
    table = "judged_fixes"
    schema = f"{_POSITION_SCHEMA}, step_nm double, is_jump boolean"

    def write_flagged_fixes(fixes: DataFrame, batch_id: int) -> None:
        steps = fixes.select("mmsi", "ts", "lat", "lon", step_nm().alias("step_nm"))
        output.write_batch(
            steps.withColumn("is_jump", col("step_nm") > jump_nm), table, batch_id
        )

    query = _start_vessel_stream(
        deduplicate_feed_fixes(feed, through="lon"), output, table, write_flagged_fixes
    )
    return StreamJob(
        [query], lambda: output.read_batches(feed.sparkSession, table, schema)
    )


def _start_pair_stream(
    feed: DataFrame,
    output: StreamOutput,
    name: str,
    search: Search,
    within_nm: float,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``batch_handler`` on each batch's nearby vessel pairs, using only fixes that pass the search filters."""

    def process_pairs(fixes: DataFrame, batch_id: int) -> None:
        plausible_fixes = fixes.filter(step_nm() <= search.jump_nm)
        with cached(
            plausible_fixes.select("mmsi", "ts", "lat", "lon", "ship_name")
        ) as pings:
            batch_handler(pairs_within(pings, within_nm), batch_id)

    return _start_vessel_stream(
        transit_pings(deduplicate_feed_fixes(feed, through="ship_name"), search),
        output,
        name,
        process_pairs,
    )


def alert_on_contacts(
    feed: DataFrame,
    output: StreamOutput,
    search: Search = DEFAULT_SEARCH,
    within_nm: float = COLLISION_NM,
) -> StreamJob:
    """Append a row to ``alerts`` for each timestamp where two vessels matching the search are within ``within_nm``."""
    table = "alerts"
    schema = (
        "mmsi_a bigint, mmsi_b bigint, event_ts timestamp_ntz, lat_a double, lon_a double, "
        "lat_b double, lon_b double, name_a string, name_b string, distance_nm double"
    )

    def write_alerts(pairs: DataFrame, batch_id: int) -> None:
        output.write_batch(as_events(pairs), table, batch_id)

    query = _start_pair_stream(feed, output, table, search, within_nm, write_alerts)
    return StreamJob(
        [query], lambda: output.read_batches(feed.sparkSession, table, schema)
    )


def track_hourly_closest(
    feed: DataFrame,
    output: StreamOutput,
    search: Search = DEFAULT_SEARCH,
    within_nm: float = VICINITY_NM,
) -> StreamJob:
    """Maintain ``hourly_closest`` with each hour's count of pairs within ``within_nm`` and its closest pair."""
    name = "hourly_closest"
    hourly_table = HourlyAggregateTable(
        output.path(name),
        "pairs bigint, closest struct<distance_nm double, event_ts timestamp_ntz, mmsi_a bigint, mmsi_b bigint>",
        {"pairs": (F.sum, 1), "closest": (F.min, struct(*CLOSEST_PAIR_ORDER))},
    )
    query = _start_pair_stream(
        feed, output, name, search, within_nm, partial(hourly_table.add, "event_ts")
    )
    closest_cols = [
        f"closest.{field}" for field in ("mmsi_a", "mmsi_b", "event_ts", "distance_nm")
    ]
    return StreamJob(
        [query],
        lambda: hourly_table.read(feed.sparkSession).select(
            "hour_start", "pairs", *closest_cols
        ),
    )


def report_crossings(
    feed: DataFrame, output: StreamOutput, areas: DataFrame
) -> StreamJob:
    """Append a row to ``crossings`` whenever a vessel enters or leaves one of the areas."""
    table = "crossings"
    schema = "area_id bigint, mmsi bigint, ts timestamp_ntz, crossing string, lat double, lon double"
    area_index = index_areas(areas)

    def write_crossings(fixes: DataFrame, batch_id: int) -> None:
        output.write_batch(crossings(fixes, area_index), table, batch_id)

    query = _start_vessel_stream(
        deduplicate_feed_fixes(feed, through="lon"), output, table, write_crossings
    )
    return StreamJob(
        [query], lambda: output.read_batches(feed.sparkSession, table, schema)
    )


def alert_on_silence(
    feed: DataFrame,
    output: StreamOutput,
    silence_s: float = LEG_GAP_S,
    min_knots: float = TRANSIT_KNOTS,
) -> StreamJob:
    """Append a vessel's fix at transit speed to ``silences`` if no further fix follows within ``silence_s``.

    Timeouts use the latest report time across all vessels, so an alert fires even if the vessel never reports again.
    """
    table = "silences"
    schema = "mmsi bigint, last_ts timestamp_ntz, lat double, lon double, sog double"
    pending_fixes = BatchStateTable(
        output.path(f"handover/{table}"), f"{_POSITION_SCHEMA}, sog double"
    )
    columns = ["mmsi", "ts", "lat", "lon", "sog"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            max_ts_micros = batch.agg(epoch_micros("max(ts)")).first()[0]
            if max_ts_micros is None:
                return
            combined = batch.unionByName(
                pending_fixes.read(batch.sparkSession, batch_id)
            )
            with_next_ts = with_neighbours(
                combined, ["mmsi"], previous=[], following=["ts"]
            )
            in_transit = with_next_ts.filter(col("sog") >= min_knots)
            overdue = coalesce("next_ts", from_epoch_micros(max_ts_micros)) > expr(
                add_seconds_sql("ts", silence_s)
            )
            with cached(in_transit.filter(overdue | isnull("next_ts"))) as candidates:
                alerts = (
                    candidates.filter(overdue)
                    .select(*columns)
                    .withColumnRenamed("ts", "last_ts")
                )
                output.write_batch(alerts, table, batch_id)
                pending_fixes.write(
                    candidates.filter(~overdue).select(*columns), batch_id
                )

    query = output.for_each_batch(
        deduplicate_feed_fixes(feed, through="sog").select(*columns),
        table,
        process_batch,
    )
    return StreamJob(
        [query], lambda: output.read_batches(feed.sparkSession, table, schema)
    )
