"""Per-vessel track operations: legs, voyages, stops, daily activity, and tracks around events.

Unless stated otherwise, functions take fixes: one valid ping per vessel and timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    max_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from keelwatch.config import (
    JUMP_NM,
    LEG_GAP_S,
    STILL_KNOTS,
    TRACK_WINDOW_S,
    TRANSIT_KNOTS,
    VOYAGE_GAP_S,
)
from keelwatch.functions import geojson
from keelwatch.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    day_of,
    micros_between,
    add_seconds_sql,
    slot_start,
    slots_spanned,
    time_slot,
)
from keelwatch.functions.geo import haversine_nm, wrap_longitude
from keelwatch.functions.names import default_if_empty
from keelwatch.operators.cleaning import first_per_instant
from keelwatch.operators.joins import TILE_KEYS, broadcast_if_small, tile_skewed_join
from keelwatch.operators.ranking import lower_medians
from keelwatch.operators.timeline import aggregate_runs, sessions, with_recent_previous
from keelwatch.sources.scratch import materialize

MIN_STOP_S = 900

_MEDIAN_BAND_DEG = 0.0001


def with_recent_step(
    fixes: DataFrame, within_s: float, carry: Sequence[str] = ()
) -> DataFrame:
    """Add the vessel's previous fix and the distance from it, ``step_nm``; null if the gap exceeds ``within_s``."""
    with_previous = with_recent_previous(
        fixes, ["mmsi"], ["ts", "lat", "lon", *carry], within_s
    )
    return with_previous.withColumn(
        "step_nm", haversine_nm("prev_lat", "prev_lon", "lat", "lon")
    )


def legs(fixes: DataFrame) -> DataFrame:
    """Return the fixes that end a leg: a step short enough in time and distance to treat as a straight line."""
    return with_recent_step(fixes, LEG_GAP_S).filter(col("step_nm") <= JUMP_NM)


def voyages(fixes: DataFrame, gap_s: float = VOYAGE_GAP_S) -> DataFrame:
    """Sessionize each vessel's fixes at gaps over ``gap_s``. Position jumps are counted but excluded from ``sailed_nm``."""
    step_nm = col("step_nm")
    aggregates = {
        "fixes": (F.sum, 1),
        "sailed_nm": (F.sum, when(step_nm <= JUMP_NM, step_nm).otherwise(0.0)),
        "jumps": (F.sum, when(step_nm > JUMP_NM, 1).otherwise(0)),
        "sog_sum": (F.sum, "sog"),
        "sog_count": (F.sum, isnotnull("sog").cast("int")),
        "max_sog": (F.max, "sog"),
    }
    mean_sog = try_divide("sog_sum", "sog_count").alias("mean_sog")
    return sessions(with_recent_step(fixes, gap_s), ["mmsi"], gap_s, aggregates).select(
        "mmsi", "start_ts", "end_ts", "fixes", "sailed_nm", "jumps", mean_sog, "max_sog"
    )


def stops(fixes: DataFrame, min_duration_s: float = MIN_STOP_S) -> DataFrame:
    """Return the periods in which a vessel was stationary, each at its median position for robustness to outliers.

    A fix with a null speed is not counted and does not end a stop.
    """
    with_speed = with_recent_previous(
        fixes.filter(isnotnull("sog")), ["mmsi"], ["sog"], VOYAGE_GAP_S
    )
    was_stationary = (col("prev_sog") < STILL_KNOTS).alias("was_still")
    stationary_fixes = materialize(
        with_speed.filter(col("sog") < STILL_KNOTS).select(
            "mmsi", "ts", "lat", "lon", "stretch", was_stationary
        )
    )
    periods = aggregate_runs(
        stationary_fixes, ["mmsi"], col("was_still"), {"fixes": (F.sum, 1)}
    )
    stop_periods = materialize(
        periods.filter(f"end_ts >= {add_seconds_sql('start_ts', min_duration_s)}")
    )
    positions = join_windows(stop_periods, stationary_fixes, "start_ts", "end_ts")
    return lower_medians(
        positions, stop_periods.columns, ["lat", "lon"], _MEDIAN_BAND_DEG
    )


def resample(fixes: DataFrame, interval_s: int = 60) -> DataFrame:
    """Resample vessel positions onto a shared time grid, keeping only the ticks that fall on a fix or on a leg."""
    tick = time_slot("ts", interval_s)
    first_tick = least(when(col("on_leg"), time_slot("prev_ts", interval_s) + 1), tick)
    return (
        with_recent_step(fixes, LEG_GAP_S)
        .withColumn("on_leg", col("step_nm") <= JUMP_NM)
        .withColumn("tick", explode(sequence(first_tick, tick)))
        .withColumn("tick_ts", slot_start("tick", interval_s))
        .filter("tick_ts = ts OR on_leg AND tick_ts > prev_ts")
        .withColumn(
            "share",
            micros_between("prev_ts", "tick_ts") / micros_between("prev_ts", "ts"),
        )
        .withColumn(
            "onward_lon", expr(f"prev_lon + {wrap_longitude('lon - prev_lon')} * share")
        )
        .selectExpr(
            "mmsi",
            "tick_ts",
            "IF(tick_ts = ts, lat, prev_lat + (lat - prev_lat) * share) AS lat",
            f"IF(tick_ts = ts, lon, {wrap_longitude('onward_lon')}) AS lon",
            "tick_ts <> ts AS interpolated",
        )
    )


def daily_activity(fixes: DataFrame) -> DataFrame:
    """Return the distance sailed and the seconds spent in each speed class, per vessel and day.

    Each leg is attributed entirely to the day and speed class of its starting fix.
    """
    speed = col("prev_sog")
    speed_classes = {
        "transit_s": speed >= TRANSIT_KNOTS,
        "slow_s": (speed >= STILL_KNOTS) & (speed < TRANSIT_KNOTS),
        "still_s": speed < STILL_KNOTS,
        "unknown_s": speed.isNull(),
    }
    fix_day = day_of("ts")
    leg_day = when(col("step_nm") <= JUMP_NM, day_of("prev_ts"))
    has_leg = col("day") == leg_day

    def sum_duration_s(speed_class: Column) -> Column:
        return (
            F.sum(when(has_leg & speed_class, col("_micros")).otherwise(0))
            / MICROS_PER_SECOND
        )

    return (
        with_recent_step(fixes, LEG_GAP_S, carry=["sog"])
        .withColumn("_micros", micros_between("prev_ts", "ts"))
        .withColumn(
            "day",
            explode(
                when(leg_day < fix_day, array(leg_day, fix_day)).otherwise(
                    array(fix_day)
                )
            ),
        )
        .groupBy("mmsi", "day")
        .agg(
            count_if(col("day") == fix_day).alias("fixes"),
            F.sum(when(has_leg, col("step_nm")).otherwise(0.0)).alias("sailed_nm"),
            *(
                sum_duration_s(speed_class).alias(name)
                for name, speed_class in speed_classes.items()
            ),
        )
    )


def daily_features(pings: DataFrame) -> DataFrame:
    """Return each vessel's daily track as a GeoJSON ``feature``, labelled with that day's latest name."""
    name = default_if_empty("name")
    return (
        pings.repartition("mmsi", day_of("ts"))
        .groupBy("mmsi", day_of("ts").alias("day"))
        .agg(
            count("*").alias("points"),
            max_by("ship_name", "ts").alias("name"),
            sort_array(collect_list(struct("ts", "lat", "lon"))).alias("track"),
        )
        .withColumn("name", name)
        .withColumn(
            "feature", geojson.feature(col("track"), struct("mmsi", "day", "name"))
        )
        .drop("track")
    )


def join_windows(
    windows: DataFrame,
    fixes: DataFrame,
    start_col: str = "from_ts",
    end_col: str = "to_ts",
) -> DataFrame:
    """Range-join ``windows`` to ``fixes`` on ``mmsi``, with ``ts`` from ``start_col`` to ``end_col`` inclusive.

    The hour is part of the join key to avoid comparing each fix with all of the vessel's windows.
    Both inputs are read twice.
    """
    hourly_windows = windows.withColumn(
        "_hour", explode(slots_spanned(start_col, end_col, HOUR_S))
    )
    hourly_windows, fixes, join_keys = tile_skewed_join(
        hourly_windows,
        fixes.withColumn("_hour", time_slot("ts", HOUR_S)),
        ["mmsi", "_hour"],
    )
    return (
        hourly_windows.join(fixes.hint("merge"), join_keys)
        .filter(f"ts BETWEEN {start_col} AND {end_col}")
        .drop("_hour", *TILE_KEYS)
    )


def windows_around(
    events: DataFrame, ts_col: str, margin_s: float = TRACK_WINDOW_S
) -> DataFrame:
    """Return two rows per event, one per ``side`` (A or B), with its ``mmsi`` and a window ``from_ts`` to ``to_ts``."""
    return events.selectExpr(
        "*", "stack(2, 'A', mmsi_a, 'B', mmsi_b) AS (side, mmsi)"
    ).withColumns(
        {
            "from_ts": expr(add_seconds_sql(ts_col, -margin_s)),
            "to_ts": expr(add_seconds_sql(ts_col, margin_s)),
        }
    )


def fixes_in_windows(windows: DataFrame, pings: DataFrame) -> DataFrame:
    """Deduplicate valid pings into fixes and apply :func:`join_windows`. ``windows`` is read several times.

    Events cover a small fraction of the archive, so the pings are filtered to the relevant vessels
    and hours before the deduplication shuffle.
    """
    return join_windows(
        windows, materialize(first_per_instant(in_hours_of(windows, pings)))
    )


def in_hours_of(windows: DataFrame, pings: DataFrame) -> DataFrame:
    """Filter pings to the vessels and clock hours that overlap any of the windows."""
    vessel_hours = windows.select(
        "mmsi", explode(slots_spanned("from_ts", "to_ts", HOUR_S)).alias("_hour")
    )
    matched_pings = pings.withColumn("_hour", time_slot("ts", HOUR_S)).join(
        broadcast_if_small(vessel_hours), vessel_hours.columns, "semi"
    )
    return matched_pings.drop("_hour")
