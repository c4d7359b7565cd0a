"""Reconcile reported incidents with recorded transponder data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    lit,
    nullif,
    struct,
    when,
)

from keelwatch.config import COLLISION_NM, DEFAULT_SEARCH, TRACK_WINDOW_S, Search
from keelwatch.functions.clock import (
    HOUR_S,
    seconds_between,
    add_seconds_sql,
    slots_spanned,
    time_slot,
)
from keelwatch.functions.geo import haversine_nm, is_valid_position
from keelwatch.functions.names import has_keyword
from keelwatch.functions.parsing import whole_number
from keelwatch.operators.cleaning import first_per_instant
from keelwatch.operators.joins import Join, lookup_join, prefilter_by_keys, tiled_join
from keelwatch.operators.proximity import join_nearby, join_nearby_in_time
from keelwatch.operators.search import STAGES, stages_passed
from keelwatch.operators.tracks import (
    fixes_in_windows,
    in_hours_of,
    join_windows,
    windows_around,
)
from keelwatch.sources.scratch import materialize


def parse_incidents(incidents: DataFrame) -> DataFrame:
    """Parse both MMSIs as numbers, nulling ``mmsi_b`` if they are equal. The other functions expect this output."""
    parsed = incidents.withColumns(
        {name: whole_number(name) for name in ("mmsi_a", "mmsi_b")}
    )
    return parsed.withColumn("mmsi_b", nullif("mmsi_b", "mmsi_a"))


def incident_tracks(
    incidents: DataFrame, pings: DataFrame, half_window_s: float = TRACK_WINDOW_S
) -> DataFrame:
    """Return the fixes of each incident's two vessels, ``side`` A and B, around the reported time."""
    windows = windows_around(incidents, "reported_ts", half_window_s)
    tracks = fixes_in_windows(
        windows.select(
            "incident_id", "reported_ts", "side", "mmsi", "from_ts", "to_ts"
        ),
        pings,
    )
    return tracks.drop("from_ts", "to_ts")


def compute_separations(tracks: DataFrame) -> DataFrame:
    """Pivot :func:`incident_tracks` to both positions per incident and timestamp, with their distance if both exist."""
    position_columns = (
        F.max(when(col("side") == side.upper(), col(axis))).alias(f"{axis}_{side}")
        for side in "ab"
        for axis in ("lat", "lon")
    )
    paired_positions = tracks.groupBy("incident_id", "ts").agg(*position_columns)
    return paired_positions.withColumn(
        "distance_nm", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b")
    )


def reconstruct_incidents(incidents: DataFrame, tracks: DataFrame) -> DataFrame:
    """Summarize each incident with both vessels' fix counts and the time and distance of their closest approach."""
    closest = F.min(when(isnotnull("distance_nm"), struct("distance_nm", "ts")))
    track_stats = (
        compute_separations(tracks)
        .groupBy("incident_id")
        .agg(
            count("lat_a").alias("points_a"),
            count("lat_b").alias("points_b"),
            closest["ts"].alias("closest_ts"),
            closest["distance_nm"].alias("distance_nm"),
        )
    )
    return (
        incidents.select("incident_id")
        .join(track_stats, "incident_id", "left")
        .fillna(0, ["points_a", "points_b"])
    )


def _nearby_vessel_fixes(
    incidents: DataFrame,
    pings: DataFrame,
    predicate: Column,
    within_nm: float,
    before_s: float,
    after_s: float,
    join: Join,
) -> DataFrame:
    """Return fixes matching ``predicate`` near each incident with a time and position, excluding the vessels involved.

    Pings are prefiltered to the hours around incidents before deduplication. That keeps or drops all pings with the
    same timestamp together, so pings are scanned once and joined once, however many of them are near an incident.
    """
    located_incidents = incidents.filter(
        isnotnull("reported_ts") & is_valid_position("lat", "lon")
    ).select(
        "incident_id",
        col("reported_ts").alias("ts"),
        "lat",
        "lon",
        array("mmsi_a", "mmsi_b").alias("involved"),
    )
    hours = explode(
        slots_spanned(
            add_seconds_sql("ts", -before_s), add_seconds_sql("ts", after_s), HOUR_S
        )
    )
    candidate_pings = prefilter_by_keys(
        pings.withColumn("_hour", time_slot("ts", HOUR_S)),
        located_incidents.select(hours.alias("_hour")),
    )
    positions = materialize(
        first_per_instant(candidate_pings)
        .filter(predicate)
        .select("mmsi", "ts", "lat", "lon")
    )
    return (
        join_nearby_in_time(
            located_incidents, positions, within_nm, before_s, after_s, join=join
        )
        .filter(~coalesce(array_contains("involved_a", col("mmsi_b")), lit(False)))
        .withColumnsRenamed(
            {
                "incident_id_a": "incident_id",
                "ts_a": "reported_ts",
                "mmsi_b": "mmsi",
                "ts_b": "ts",
            }
        )
    )


def witnesses(
    incidents: DataFrame,
    pings: DataFrame,
    within_nm: float = 2.0,
    within_s: float = TRACK_WINDOW_S,
) -> DataFrame:
    """Find the other vessels that were near each incident when it happened, using their valid pings.

    The join partitions fixes by time and location, so each witness's fixes are partially aggregated in the join task.
    A broadcast join would leave them spread across partitions, and each would be shuffled once per incident.
    """
    return (
        _nearby_vessel_fixes(
            incidents, pings, lit(True), within_nm, within_s, within_s, tiled_join
        )
        .groupBy("incident_id", "mmsi")
        .agg(
            count("*").alias("fixes"),
            F.min(struct("distance_nm", "ts")).alias("nearest"),
        )
        .selectExpr(
            "incident_id",
            "mmsi",
            "fixes",
            "nearest.distance_nm",
            "nearest.ts AS nearest_ts",
        )
    )


def responders(
    incidents: DataFrame,
    pings: DataFrame,
    within_nm: float = 1.0,
    within_s: float = 2 * HOUR_S,
) -> DataFrame:
    """Find the first rescue, patrol, pilot or tug vessel to reach each incident, if any, using its valid pings."""
    first_arrival = F.min(struct("ts", "mmsi"))
    is_service_vessel = has_keyword("ship_name", whole_words=True)
    candidate_pings = prefilter_by_keys(
        pings, pings.filter(is_service_vessel).select("mmsi")
    )
    arrivals = (
        _nearby_vessel_fixes(
            incidents,
            candidate_pings,
            is_service_vessel,
            within_nm,
            0,
            within_s,
            lookup_join,
        )
        .filter(col("ts") > col("reported_ts"))
        .groupBy("incident_id")
        .agg(
            first_arrival["mmsi"].alias("responder_mmsi"),
            first_arrival["ts"].alias("arrival_ts"),
        )
    )
    response_min = (seconds_between("reported_ts", "arrival_ts") / 60).alias(
        "response_min"
    )
    return incidents.join(arrivals, "incident_id", "left").select(
        *arrivals.columns, response_min
    )


def find_unreported_collisions(
    aftermath: DataFrame, incidents: DataFrame, within_s: float = HOUR_S / 2
) -> DataFrame:
    """Find vessels that slowed or stopped reporting after a near miss but appear in no incident within ``within_s``.

    ``aftermath`` comes from :func:`keelwatch.operators.encounters.classify_aftermath`.
    """
    suspected_collisions = materialize(
        aftermath.filter("outcome IN ('slowed', 'silent')")
    )
    incident_windows = (
        windows_around(incidents, "reported_ts", within_s)
        .select("mmsi", "from_ts", "to_ts")
        .distinct()
    )
    reported = join_windows(
        incident_windows,
        suspected_collisions.selectExpr("mmsi", "closest_ts AS ts").distinct(),
    )
    reported_keys = reported.selectExpr("mmsi", "ts AS closest_ts")
    return suspected_collisions.join(
        reported_keys, reported_keys.columns, "anti"
    ).select(*aftermath.columns)


def audit_search(
    incidents: DataFrame,
    pings: DataFrame,
    search: Search = DEFAULT_SEARCH,
    within_nm: float = COLLISION_NM,
    half_window_s: float = TRACK_WINDOW_S,
) -> DataFrame:
    """Report whether the search detects a contact between each incident's two vessels, and if not, why.

    A contact is a timestamp around the reported time at which both have pings at most ``within_nm`` apart. Contacts are
    counted among valid pings and among search pings. The ``outcome`` is the first that applies: ``unusable`` without
    a time and two different vessels, ``unheard`` if one of them has no valid ping around that time, ``no_contact``,
    the name of the first search stage after which no contact remains, or ``found``.
    """
    is_usable = isnotnull("reported_ts") & isnotnull("mmsi_a") & isnotnull("mmsi_b")
    windows = windows_around(
        incidents.filter(is_usable), "reported_ts", half_window_s
    ).selectExpr(
        "incident_id",
        "mmsi",
        "IF(side = 'A', mmsi_b, mmsi_a) AS partner",
        "from_ts",
        "to_ts",
    )
    positions = _positions_with_stages_passed(windows, pings, search)
    smaller_windows = _select_smaller_windows(windows, positions, 2 * half_window_s)
    tracked_incidents = smaller_windows.select(
        "incident_id", lit(True).alias("both_heard")
    )
    probes = join_windows(smaller_windows, positions).selectExpr(
        "incident_id", "partner AS mmsi", "ts", "lat", "lon", "passed"
    )
    # A pair passes a stage only if both pings do; a contact passes if any of its pairs does.
    contacts = (
        join_nearby(materialize(probes), positions, within_nm, on=["mmsi", "ts"])
        .groupBy(col("incident_id_a").alias("incident_id"), "ts")
        .agg(F.max(least("passed_a", "passed_b")).alias("passed"))
        .groupBy("incident_id")
        .agg(
            count("*").alias("valid_contacts"),
            count_if(col("passed") == len(STAGES)).alias("search_contacts"),
            F.max("passed").alias("passed"),
        )
    )
    outcome = (
        when(~is_usable, "unusable")
        .when(~col("both_heard"), "unheard")
        .when(col("valid_contacts") == 0, "no_contact")
        .otherwise(get(lit([*STAGES, "found"]), col("passed")))
    )
    return (
        incidents.join(tracked_incidents, "incident_id", "left")
        .join(contacts, "incident_id", "left")
        .fillna({"both_heard": False, "valid_contacts": 0, "search_contacts": 0})
        .select(
            "incident_id",
            "verdict",
            "valid_contacts",
            "search_contacts",
            outcome.alias("outcome"),
        )
    )


def _positions_with_stages_passed(
    windows: DataFrame, pings: DataFrame, search: Search
) -> DataFrame:
    """Return the distinct positions for the windows' vessels and hours, each with the number of stages ``passed``.

    Jump detection compares against a previous ping that may be arbitrarily old, so the stages are evaluated over
    these vessels' full history. Other vessels do not affect the result.
    """
    return materialize(
        in_hours_of(
            windows,
            stages_passed(prefilter_by_keys(pings, windows.select("mmsi")), search),
        )
    )


def _select_smaller_windows(
    windows: DataFrame, positions: DataFrame, window_length_s: float
) -> DataFrame:
    """Select the window with the lower estimated position count for each incident where both windows are non-empty.

    Only that window has to be joined to its positions, so the rows of an MMSI shared by many hulls are not
    replicated for every incident that references it. A time slot is no longer than a window, so a non-empty
    window always contains the first or last position of some slot.
    """
    slot = time_slot("ts", window_length_s) if window_length_s > 0 else col("ts")
    slot_endpoints = (
        positions.groupBy("mmsi", slot.alias("_slot"))
        .agg(
            count("*").alias("positions"), array(F.min("ts"), F.max("ts")).alias("ends")
        )
        .select("mmsi", "positions", explode("ends").alias("ts"))
    )
    return materialize(
        join_windows(windows, materialize(slot_endpoints))
        .groupBy(*windows.columns)
        .agg(F.sum("positions").alias("positions"))
        .groupBy("incident_id")
        .agg(
            count("*").alias("sides"),
            F.min(struct("positions", *windows.columns)).alias("quieter"),
        )
        .filter("sides = 2")
        .select("quieter.*")
        .drop("positions")
    )
