"""Detect and analyze encounters: time intervals during which two vessels were close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    sort_array,
    struct,
    when,
)

from keelwatch.config import COLLISION_NM, ENCOUNTER_NM, LEG_GAP_S, TRANSIT_KNOTS
from keelwatch.functions.clock import (
    DAY_S,
    HOUR_S,
    seconds_between,
    add_seconds_sql,
    slots_spanned,
    time_slot,
)
from keelwatch.functions.geo import grid_cell
from keelwatch.functions.motion import (
    course_difference,
    is_valid_course,
    offset,
    turn,
    velocity,
)
from keelwatch.operators.proximity import pairs_nearby, pairs_within
from keelwatch.operators.ranking import with_cumulative_weight
from keelwatch.operators.timeline import sessions
from keelwatch.operators.tracks import MIN_STOP_S, fixes_in_windows, windows_around
from keelwatch.sources.scratch import materialize

PAIR_KEYS = ("mmsi_a", "mmsi_b")

# Course difference thresholds, in degrees: same direction below the first, head-on above the second.
SAME_WAY_DEG = 45
HEAD_ON_DEG = 165

# Seconds to skip after an impact before a vessel's speed is meaningful.
_SETTLING_S = 120


def episodes(
    pings: DataFrame, within_nm: float = ENCOUNTER_NM, gap_s: float = LEG_GAP_S
) -> DataFrame:
    """Sessionize materialized search pings into encounters, each with its time range and closest approach."""
    pairs = pairs_within(pings, within_nm).withColumnRenamed("event_ts", "ts")
    closest = struct(
        col("distance_nm").alias("min_distance_nm"),
        col("ts").alias("closest_ts"),
        "lat_a",
        "lon_a",
    )
    encounters = sessions(
        pairs, PAIR_KEYS, gap_s, {"samples": (F.sum, 1), "closest": (F.min, closest)}
    )
    return encounters.select("*", "closest.*").drop("closest")


def near_misses(encounters: DataFrame, within_nm: float = COLLISION_NM) -> DataFrame:
    """Filter :func:`episodes` to those in which the vessels came within the collision distance."""
    return encounters.filter(col("min_distance_nm") <= within_nm)


def geometry(
    pings: DataFrame, within_nm: float = ENCOUNTER_NM, gap_s: float = LEG_GAP_S
) -> DataFrame:
    """Classify each encounter by the two initial courses, before either vessel gives way."""
    pairs = pairs_within(pings, within_nm).withColumnRenamed("event_ts", "ts")
    aggregations = {
        "opening": (F.min, struct("ts", "sog_a", "cog_a", "sog_b", "cog_b"))
    }
    has_valid_courses = is_valid_course("cog_a") & is_valid_course("cog_b")
    course_diff = col("course_diff")
    kind = (
        when(course_diff.isNull(), "unknown")
        .when(course_diff < SAME_WAY_DEG, "same_way")
        .when(course_diff > HEAD_ON_DEG, "head_on")
        .otherwise("crossing")
    )
    relative_knots = (
        velocity("sog_b", "cog_b").minus(velocity("sog_a", "cog_a")).length()
    )
    return (
        sessions(pairs, PAIR_KEYS, gap_s, aggregations)
        .select("*", "opening.*")
        .withColumn(
            "course_diff",
            when(has_valid_courses, F.round(course_difference("cog_a", "cog_b"), 3)),
        )
        .select(
            *PAIR_KEYS,
            "start_ts",
            course_diff,
            kind.alias("kind"),
            when(has_valid_courses, relative_knots).alias("relative_knots"),
        )
    )


def assess_give_way(
    pings: DataFrame, within_nm: float = ENCOUNTER_NM, gap_s: float = LEG_GAP_S
) -> DataFrame:
    """Identify the give-way vessel in each crossing encounter and both vessels' course changes at closest approach.

    The give-way vessel is the one that has the other on its starboard side at the start (COLREGs
    rule 15). If that holds for both or for neither, they were not converging and are excluded.
    """
    pairs = pairs_within(pings, within_nm).withColumnRenamed("event_ts", "ts")
    aggregations = {
        "opening": (
            F.min,
            struct("ts", "lat_a", "lon_a", "cog_a", "lat_b", "lon_b", "cog_b"),
        ),
        "closest": (F.min, struct("distance_nm", "ts", "cog_a", "cog_b")),
    }

    def has_other_to_starboard(own: str, other: str) -> Column:
        starboard_direction = velocity(1.0, f"cog_{own} + 90")
        return (
            offset(f"lat_{own}", f"lon_{own}", f"lat_{other}", f"lon_{other}").dot(
                starboard_direction
            )
            > 0
        )

    course_diff = course_difference("cog_a", "cog_b")
    return (
        sessions(pairs, PAIR_KEYS, gap_s, aggregations)
        .select("*", "opening.*")
        .filter(
            is_valid_course("cog_a")
            & is_valid_course("cog_b")
            & F.round(course_diff, 3).between(SAME_WAY_DEG, HEAD_ON_DEG)
        )
        .withColumn("a_gives_way", has_other_to_starboard("a", "b"))
        .filter(col("a_gives_way") != has_other_to_starboard("b", "a"))
        .withColumns(
            {
                f"turn_{side}": turn(f"cog_{side}", f"closest.cog_{side}")
                for side in "ab"
            }
        )
        .selectExpr(
            "IF(a_gives_way, mmsi_a, mmsi_b) AS give_way_mmsi",
            "IF(a_gives_way, mmsi_b, mmsi_a) AS stand_on_mmsi",
            "start_ts",
            "closest.distance_nm AS min_distance_nm",
            "IF(a_gives_way, turn_a, turn_b) AS give_way_turn_deg",
            "IF(a_gives_way, turn_b, turn_a) AS stand_on_turn_deg",
        )
    )


def _fixes_around_encounters(encounters: DataFrame, pings: DataFrame) -> DataFrame:
    closest_approaches = materialize(encounters.select(*PAIR_KEYS, "closest_ts"))
    return fixes_in_windows(windows_around(closest_approaches, "closest_ts"), pings)


def classify_aftermath(encounters: DataFrame, pings: DataFrame) -> DataFrame:
    """Classify from valid pings whether each vessel stopped reporting, slowed or continued after an encounter."""
    is_before = expr("ts <= closest_ts")
    is_after = expr(f"ts > {add_seconds_sql('closest_ts', _SETTLING_S)}")
    outcome = (
        when(col("fixes_after") == 0, "silent")
        .when(isnull("sog_before") | isnull("sog_after"), "unknown")
        .when(col("sog_after") < col("sog_before") / 2, "slowed")
        .otherwise("continued")
    )
    return (
        _fixes_around_encounters(encounters, pings)
        .groupBy(*PAIR_KEYS, "closest_ts", "mmsi")
        .agg(
            avg(when(is_before, col("sog"))).alias("sog_before"),
            count_if(is_after).alias("fixes_after"),
            avg(when(is_after, col("sog"))).alias("sog_after"),
        )
        .withColumn("outcome", outcome)
    )


def full_tracks(encounters: DataFrame, pings: DataFrame) -> DataFrame:
    """Collect each vessel's ``track`` around an encounter's closest approach, from valid pings of any speed."""
    return (
        _fixes_around_encounters(encounters, pings)
        .groupBy(*PAIR_KEYS, "closest_ts", "mmsi")
        .agg(
            count("*").cast("int").alias("points"),
            sort_array(collect_list(struct("ts", "lat", "lon"))).alias("track"),
        )
    )


def rank_vessels(encounters: DataFrame) -> DataFrame:
    """Rank vessels by near-miss count and then by encounter count; ties share a rank."""
    vessel_stats = materialize(
        encounters.selectExpr(
            "min_distance_nm",
            "stack(2, mmsi_a, mmsi_b, mmsi_b, mmsi_a) AS (mmsi, partner)",
        )
        .groupBy("mmsi")
        .agg(
            count("*").alias("episodes"),
            count_if(col("min_distance_nm") <= COLLISION_NM).alias("near_misses"),
            count_distinct("partner").alias("partners"),
            F.min(struct("min_distance_nm", "partner")).alias("closest"),
        )
    )
    score_counts = vessel_stats.groupBy("near_misses", "episodes").count()
    ranks = with_cumulative_weight(
        score_counts, [], -col("near_misses"), [desc("episodes")], col("count")
    )
    return vessel_stats.join(ranks, ["near_misses", "episodes"]).select(
        "mmsi",
        "episodes",
        "near_misses",
        "partners",
        col("closest.min_distance_nm").alias("closest_nm"),
        col("closest.partner").alias("closest_partner"),
        (col("weight_before") + 1).alias("rank"),
    )


def find_pairs_in_company(
    fixes: DataFrame, within_nm: float = ENCOUNTER_NM, min_duration_s: float = 1200
) -> DataFrame:
    """Find vessel pairs sailing together: close and at transit speed for at least ``min_duration_s``."""
    transit_fixes = materialize(
        fixes.filter(col("sog") >= TRANSIT_KNOTS).select("mmsi", "ts", "lat", "lon")
    )
    pairs = pairs_within(transit_fixes, within_nm).withColumnRenamed("event_ts", "ts")
    aggregations = {
        "samples": (F.sum, 1),
        "sum_nm": (F.sum, "distance_nm"),
        "min_distance_nm": (F.min, "distance_nm"),
    }
    mean_nm = (col("sum_nm") / col("samples")).alias("mean_distance_nm")
    return (
        sessions(pairs, PAIR_KEYS, LEG_GAP_S, aggregations)
        .filter(f"end_ts >= {add_seconds_sql('start_ts', min_duration_s)}")
        .select(*PAIR_KEYS, "start_ts", "end_ts", "samples", mean_nm, "min_distance_nm")
    )


def find_alongside_stops(
    stops: DataFrame, within_nm: float = COLLISION_NM, min_overlap_s: float = MIN_STOP_S
) -> DataFrame:
    """Find pairs of nearby stops that overlap in time.

    Stops are exploded to one row per day. To avoid duplicates, a pair is kept only on the day its overlap begins.
    """
    stops_by_day = materialize(stops).withColumn(
        "_day", explode(slots_spanned("start_ts", "end_ts", DAY_S))
    )
    overlap_bounds = {
        "overlap_start": greatest("start_ts_a", "start_ts_b"),
        "overlap_end": least("end_ts_a", "end_ts_b"),
    }
    return (
        pairs_nearby(stops_by_day, within_nm, on=["_day"])
        .withColumns(overlap_bounds)
        .withColumn("overlap_s", seconds_between(*overlap_bounds))
        .filter(
            (time_slot("overlap_start", DAY_S) == col("_day"))
            & (col("overlap_s") >= min_overlap_s)
        )
        .selectExpr(
            *PAIR_KEYS,
            "start_ts_a AS start_a",
            "start_ts_b AS start_b",
            *overlap_bounds,
            "overlap_s",
            "distance_nm",
        )
    )


def near_miss_rates(pings: DataFrame) -> DataFrame:
    """Compute near misses per 1000 vessel-hours for each grid cell, from materialized search pings."""
    cell_keys = ["cell_lat", "cell_lon"]
    traffic = (
        pings.withColumns(grid_cell())
        .groupBy(*cell_keys)
        .agg(count_distinct("mmsi", time_slot("ts", HOUR_S)).alias("vessel_hours"))
    )
    near_miss_counts = (
        near_misses(episodes(pings))
        .withColumns(grid_cell("lat_a", "lon_a"))
        .groupBy(*cell_keys)
        .agg(count("*").alias("near_misses"))
    )
    cell_stats = traffic.join(near_miss_counts, cell_keys, "left").fillna(
        0, ["near_misses"]
    )
    return cell_stats.withColumn(
        "rate_per_1000_hours", col("near_misses") * 1000 / col("vessel_hours")
    )
