"""As-of lookups of vessel attributes from AIS static reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from keelwatch.functions import Operand, with_costly
from keelwatch.functions.geo import METRES_PER_NM
from keelwatch.functions.names import clean_name, has_keyword, null_if_empty
from keelwatch.functions.parsing import whole_number
from keelwatch.operators.cleaning import IS_MMSI
from keelwatch.operators.proximity import pairs_within
from keelwatch.operators.timeline import (
    join_as_of,
    aggregate_runs,
    with_neighbours,
    with_time_bucket,
)
from keelwatch.sources.scratch import materialize

# Hull lengths outside this range, in metres, are sentinel values for "unknown" or data entry errors.
LENGTH_RANGE_M = (1, 500)


def _valid_static_reports(static_reports: DataFrame) -> DataFrame:
    typed_reports = with_costly(static_reports, "mmsi", whole_number("mmsi"))
    return typed_reports.filter(f"{IS_MMSI} AND ts IS NOT NULL")


def deduplicate_names(names: DataFrame) -> DataFrame:
    """Keep one name per vessel and timestamp, choosing the one that sorts first if reports conflict."""
    return names.groupBy("mmsi", "ts").agg(F.min("ship_name").alias("ship_name"))


def declared_names(static_reports: DataFrame) -> DataFrame:
    """Return the cleaned ``ship_name`` reported per vessel and timestamp."""
    cleaned = _valid_static_reports(static_reports).withColumn(
        "ship_name", clean_name("ship_name")
    )
    return deduplicate_names(cleaned.filter(isnotnull("ship_name")))


def declared_lengths(static_reports: DataFrame) -> DataFrame:
    """Return the ``length_m`` reported per vessel and timestamp, taking the maximum if reports conflict."""
    valid_lengths = _valid_static_reports(static_reports).filter(
        col("length_m").between(*LENGTH_RANGE_M)
    )
    return valid_lengths.groupBy("mmsi", "ts").agg(F.max("length_m").alias("length_m"))


def backfill_names(fixes: DataFrame, static_reports: DataFrame) -> DataFrame:
    """Return the latest declared name as of each unnamed fix, and whether a search would block that name."""
    unnamed = materialize(
        fixes.filter(null_if_empty("ship_name").isNull()).select("mmsi", "ts")
    )
    return join_as_of(
        unnamed, declared_names(static_reports), "mmsi", "declared"
    ).select(
        "mmsi",
        "ts",
        col("declared.ship_name").alias("filled_name"),
        col("declared.ts").alias("name_ts"),
        has_keyword("declared.ship_name").alias("blocked"),
    )


def name_periods(
    names: DataFrame, by: Sequence[str] = (), reports: Operand = 1
) -> DataFrame:
    """Collapse :func:`declared_names` into validity periods, each ending when the name changes.

    Periods are computed separately for each ``by`` group. ``reports`` is the number of reports a row represents.
    """
    keys = ["mmsi", *by]
    adjacent = with_time_bucket(
        with_neighbours(
            names, keys, previous=["ship_name"], following=["ship_name", "ts"]
        )
    )
    aggregations = {
        "valid_to": (
            F.max,
            when(col("next_ship_name") != col("ship_name"), col("next_ts")),
        ),
        "ship_name": (F.min, "ship_name"),
        "reports": (F.sum, reports),
    }
    periods = aggregate_runs(
        adjacent, keys, col("prev_ship_name") == col("ship_name"), aggregations
    )
    return periods.select(*keys, col("start_ts").alias("valid_from"), *aggregations)


def clearance_breaches(pings: DataFrame, static_reports: DataFrame) -> DataFrame:
    """Return pairs of simultaneous search pings that are closer than the vessels' combined hull length."""
    enriched = join_as_of(pings, declared_lengths(static_reports), "mmsi", "declared")
    with_length = materialize(
        enriched.select("mmsi", "ts", "lat", "lon", "declared.length_m").dropna(
            subset="length_m"
        )
    )
    distance_m = col("distance_nm") * METRES_PER_NM
    combined_length_m = col("length_m_a") + col("length_m_b")
    return (
        pairs_within(with_length, 2 * LENGTH_RANGE_M[1] / METRES_PER_NM)
        .filter(distance_m < combined_length_m)
        .select(
            "mmsi_a",
            "mmsi_b",
            "event_ts",
            col("length_m_a").alias("length_a_m"),
            col("length_m_b").alias("length_b_m"),
            distance_m.alias("distance_m"),
            (distance_m / combined_length_m).alias("clearance"),
        )
    )
