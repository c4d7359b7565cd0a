"""Gridded traffic statistics: density, flows, and approximate aggregates that stay small for any input size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from keelwatch.config import TRANSIT_KNOTS, VICINITY_NM, VOYAGE_GAP_S
from keelwatch.functions.clock import day_of, seconds_between
from keelwatch.functions.geo import grid_cell
from keelwatch.functions.names import UNDEFINED_TYPE, default_if_empty
from keelwatch.operators.proximity import pairs_within
from keelwatch.operators.timeline import with_recent_previous
from keelwatch.operators.tracks import legs

CELL_KEYS = ("cell_lat", "cell_lon")

# A sketch has 2^14 registers, for a standard error of 0.8%; at low cardinality it uses a sparse representation.
_SKETCH_LOG_SIZE = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def density_grid(fixes: DataFrame) -> DataFrame:
    """Aggregate traffic per cell and ship type, per cell, and in total. ``level`` identifies the grouping set."""
    grouping_sets = {
        "cell_type": [*CELL_KEYS, "ship_type"],
        "cell": list(CELL_KEYS),
        "total": [],
    }
    per_vessel = (
        fixes.withColumns(
            grid_cell() | {"ship_type": default_if_empty("ship_type", UNDEFINED_TYPE)}
        )
        .groupBy(*CELL_KEYS, "ship_type", "mmsi")
        .agg(
            count("*").alias("fixes"),
            count_if(col("sog") >= TRANSIT_KNOTS).alias("transit_fixes"),
            F.sum("sog").alias("sog_sum"),
            count("sog").alias("sog_count"),
        )
    )
    # Grouping sets produce no grand total for empty input, so add a placeholder row with zero counts.
    placeholder = fixes.sparkSession.range(1).select(
        lit(0).alias("fixes"), lit(0).alias("transit_fixes")
    )
    level = get(
        lit(list(grouping_sets)),
        (grouping("ship_type") + grouping("cell_lat")).cast("int"),
    )
    return (
        per_vessel.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets(list(grouping_sets.values()), *grouping_sets["cell_type"])
        .agg(
            level.alias("level"),
            F.sum("fixes").alias("fixes"),
            count_distinct("mmsi").alias("vessels"),
            F.sum("transit_fixes").alias("transit_fixes"),
            try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
        )
        .filter((col("fixes") > 0) | (col("level") == "total"))
        .select(
            "level",
            *CELL_KEYS,
            "ship_type",
            "fixes",
            "vessels",
            "transit_fixes",
            "mean_sog",
        )
    )


def cell_flows(fixes: DataFrame) -> DataFrame:
    """Count legs and distinct vessels per origin-destination cell pair, along with legs in the opposite direction."""
    origin = col("origin")
    destination = col("destination")
    cell_pair_window = Window.partitionBy(
        least(origin, destination), greatest(origin, destination)
    )

    def to_cell_struct(lat: str, lon: str) -> Column:
        return struct(
            *(index.alias(name) for name, index in grid_cell(lat, lon).items())
        )

    return (
        legs(fixes)
        .select(
            "mmsi",
            to_cell_struct("prev_lat", "prev_lon").alias("origin"),
            to_cell_struct("lat", "lon").alias("destination"),
        )
        .filter(origin != destination)
        .groupBy(origin, destination)
        .agg(count("*").alias("legs"), count_distinct("mmsi").alias("vessels"))
        .select(
            *(origin[name].alias(f"from_{name}") for name in CELL_KEYS),
            *(destination[name].alias(f"to_{name}") for name in CELL_KEYS),
            "legs",
            "vessels",
            (F.sum("legs").over(cell_pair_window) - col("legs")).alias("opposite_legs"),
        )
    )


def vessel_sketches(pings: DataFrame) -> DataFrame:
    """Return the ping count and a HyperLogLog ``sketch`` of the vessels per cell and day."""
    return (
        pings.withColumns(grid_cell())
        .groupBy(*CELL_KEYS, day_of("ts").alias("day"), "mmsi")
        .count()
        .groupBy(*CELL_KEYS, "day")
        .agg(
            F.sum("count").alias("pings"),
            hll_sketch_agg("mmsi", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def vessel_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per cell for each day and, by merging :func:`vessel_sketches`, for period ``all``."""
    daily = sketches.select(
        *CELL_KEYS, col("day").cast("string").alias("period"), "pings", "sketch"
    )
    overall = sketches.groupBy(*CELL_KEYS).agg(
        lit("all").alias("period"),
        F.sum("pings").alias("pings"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        daily.unionByName(overall)
        .withColumn("vessels", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def _approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]


def passing_distances(pings: DataFrame, within_nm: float = VICINITY_NM) -> DataFrame:
    """Compute passing distance statistics per pair of ship types. Expects materialized search pings."""
    pings_with_type = pings.select(
        "mmsi",
        "ts",
        "lat",
        "lon",
        default_if_empty("ship_type", UNDEFINED_TYPE).alias("type"),
    )
    return (
        pairs_within(pings_with_type, within_nm)
        .groupBy(
            least("type_a", "type_b").alias("type_low"),
            greatest("type_a", "type_b").alias("type_high"),
        )
        .agg(
            count("*").alias("pairs"),
            F.min("distance_nm").alias("min_nm"),
            *_approx_quantiles(
                "distance_nm", {"p05_nm": 0.05, "p25_nm": 0.25, "p50_nm": 0.5}
            ),
        )
    )


def reporting_intervals(
    fixes: DataFrame, max_interval_s: float = VOYAGE_GAP_S
) -> DataFrame:
    """Compute reporting interval statistics per cell for vessels in transit, as a measure of receiver coverage."""
    return (
        with_recent_previous(
            fixes, ["mmsi"], ["ts", "lat", "lon", "sog"], max_interval_s
        )
        .filter(col("prev_sog") >= TRANSIT_KNOTS)
        .withColumns(
            grid_cell("prev_lat", "prev_lon")
            | {"interval_s": seconds_between("prev_ts", "ts")}
        )
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("intervals"),
            F.max("interval_s").alias("max_s"),
            *_approx_quantiles("interval_s", {"p50_s": 0.5, "p90_s": 0.9}),
        )
    )
