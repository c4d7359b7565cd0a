"""Resumable backfill of a results table with the closest approach for each day."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, lit, struct

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.functions.clock import day_of
from keelwatch.operators.closest import closest_per_group, count_candidate_pairs
from keelwatch.operators.search import drop_jumps_and_duplicates, transit_pings
from keelwatch.sources.stored import PartitionedTable

log = logging.getLogger(__name__)

_COLUMNS = (
    "day",
    "pairs",
    "mmsi_a",
    "mmsi_b",
    "event_ts",
    "lat_a",
    "lon_a",
    "distance_nm",
)
_SCHEMA = (
    "pairs bigint, mmsi_a bigint, mmsi_b bigint, event_ts timestamp_ntz, "
    "lat_a double, lon_a double, distance_nm double, day date"
)


def backfill(
    pings: DataFrame,
    results_path: str,
    first_day: date,
    last_day: date,
    search: Search = DEFAULT_SEARCH,
    redo: bool = False,
    days_per_commit: int = 16,
) -> DataFrame:
    """Backfill the missing days in the date range from valid pings, and return all rows in the range.

    A day is complete once it has a row; days without candidate pairs also get one. With ``redo``,
    completed days are recomputed and overwritten.
    """
    table = PartitionedTable(pings.sparkSession, results_path, _SCHEMA, "day")
    in_range = col("day").between(first_day, last_day)
    completed_days = (
        [] if redo else table.read().filter(in_range).agg(collect_set("day")).first()[0]
    )
    requested_days = (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    pending_days = sorted(set(requested_days) - set(completed_days))
    if pending_days:
        search_pings = _get_search_pings_for_days(pings, pending_days, search)
        for batch_start in range(0, len(pending_days), days_per_commit):
            batch_days = pending_days[batch_start : batch_start + days_per_commit]
            table.replace(_compute_daily_results(search_pings, batch_days, search))
            log.info(
                "Finished %d day(s) from %s to %s",
                len(batch_days),
                batch_days[0],
                batch_days[-1],
            )
    return table.read().filter(in_range).select(*_COLUMNS)


def _get_search_pings_for_days(
    pings: DataFrame, days: Sequence[date], search: Search
) -> DataFrame:
    """Return the search pings needed to process ``days``.

    The jump filter looks back across day boundaries, but only needs each vessel's last ping from any other day.
    """
    day = day_of("ts")
    moving = transit_pings(pings.filter(day <= days[-1]), search).select(
        "mmsi", "ts", "lat", "lon"
    )
    if len(days) <= (days[-1] - search.period.start.date()).days:
        last_pings = (
            moving.filter(~day.isin(days))
            .groupBy("mmsi", day)
            .agg(F.max(struct("ts", "lat", "lon")).alias("ping"))
        )
        moving = moving.filter(day.isin(days)).unionByName(
            last_pings.select("mmsi", "ping.*")
        )
    return drop_jumps_and_duplicates(moving, search.jump_nm).withColumn("day", day)


def _compute_daily_results(
    search_pings: DataFrame, days: Sequence[date], search: Search
) -> DataFrame:
    pings = search_pings.filter(col("day").isin(days))
    return (
        search_pings.sparkSession.range(1)
        .select(explode(array(*map(lit, days))).alias("day"))
        .join(
            count_candidate_pairs(
                pings, day_of("event_ts").alias("day"), search.cell_deg
            ),
            "day",
            "left",
        )
        .join(
            closest_per_group(pings, ["day"], cell_deg=search.cell_deg), "day", "left"
        )
        .fillna(0, ["pairs"])
        .select(*_COLUMNS)
    )
