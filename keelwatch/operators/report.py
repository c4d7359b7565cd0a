"""Build text summaries and map data for one event, a row of :func:`keelwatch.operators.closest.closest_approach`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    lit,
    lower,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from keelwatch.config import TRACK_WINDOW_S
from keelwatch.functions import ColumnLike, to_column, geojson
from keelwatch.functions.clock import time_text, truncate_to_second
from keelwatch.functions.geo import METRES_PER_NM, midpoint
from keelwatch.functions.names import default_if_empty
from keelwatch.operators.tracks import windows_around

EVENT_COLUMNS = (
    "mmsi_a",
    "mmsi_b",
    "event_ts",
    "lat_a",
    "lon_a",
    "lat_b",
    "lon_b",
    "name_a",
    "name_b",
    "distance_nm",
)

_LABEL_WIDTH = 14
_EVENT_LABEL = "Closest approach"


def as_events(pairs: DataFrame, *leading_cols: str) -> DataFrame:
    """Project pairs of named pings to ``leading_cols`` followed by :data:`EVENT_COLUMNS`."""
    return pairs.withColumnsRenamed(
        {"ship_name_a": "name_a", "ship_name_b": "name_b"}
    ).select(*leading_cols, *EVENT_COLUMNS)


def _format_decimal(number: ColumnLike, decimals: int) -> Column:
    """Format a number to ``decimals`` places. Java's ``%f`` would round twice, first to the double's shortest form."""
    return call_function("format_number", to_column(number), lit(f"{0:.{decimals}f}"))


def _format_distance() -> Column:
    return format_string(
        "%s nm (%s m)",
        _format_decimal("distance_nm", 4),
        _format_decimal(col("distance_nm") * METRES_PER_NM, 0),
    )


def summary_lines(event: DataFrame) -> DataFrame:
    """Return eight numbered lines summarizing the event's vessels, time, position and distance."""
    values = {
        "Vessel A MMSI": col("mmsi_a").cast("string"),
        "Vessel A Name": default_if_empty("name_a"),
        "Vessel B MMSI": col("mmsi_b").cast("string"),
        "Vessel B Name": default_if_empty("name_b"),
        "Timestamp": time_text("event_ts"),
        "Latitude": _format_decimal("lat_a", 6),
        "Longitude": _format_decimal("lon_a", 6),
        "Distance": _format_distance(),
    }
    lines = array(
        *(
            concat(lit(f"{label:<{_LABEL_WIDTH}}: "), value)
            for label, value in values.items()
        )
    )
    return event.select(posexplode(lines)).select(
        (col("pos") + 1).alias("line_no"), col("col").alias("line")
    )


def map_texts(event: DataFrame) -> DataFrame:
    """Return numbered plain-text lines for each ``element`` of the map page: ``marker`` and ``legend``."""
    title = lit(_EVENT_LABEL)
    time = concat(lit("Time: "), time_text("event_ts"))
    elements = {
        "marker": [
            title,
            format_string("Distance: %s nm", _format_decimal("distance_nm", 4)),
            time,
        ],
        "legend": [
            *(
                format_string(
                    "MMSI %d — %s", f"mmsi_{side}", default_if_empty(f"name_{side}")
                )
                for side in "ab"
            ),
            title,
            time,
            format_string("Distance: %s", _format_distance()),
            format_string(
                "Lat: %s Lon: %s",
                _format_decimal("lat_a", 5),
                _format_decimal("lon_a", 5),
            ),
        ],
    }
    rows = (
        struct(
            lit(element).alias("element"),
            lit(line_no).alias("line_no"),
            line.alias("line"),
        )
        for element, lines in elements.items()
        for line_no, line in enumerate(lines, start=1)
    )
    return event.select(inline(array(*rows)))


def event_windows(event: DataFrame, half_window_s: float = TRACK_WINDOW_S) -> DataFrame:
    """Return the time window around the event for each of its two vessels, truncated to whole seconds."""
    windows = windows_around(event.limit(1), "event_ts", half_window_s)
    return windows.select(
        "side",
        "mmsi",
        *(truncate_to_second(bound).alias(bound) for bound in ("from_ts", "to_ts")),
    )


def event_tracks(
    event: DataFrame, pings: DataFrame, half_window_s: float = TRACK_WINDOW_S
) -> DataFrame:
    """Return both vessels' positions around the event, numbered in time order.

    With search pings, a track ends when its vessel stops passing the search filters. With valid pings,
    it also covers a vessel that slows down or drifts afterwards.
    """
    vessel_pings = pings.join(broadcast(event_windows(event, half_window_s)), "mmsi")
    return (
        vessel_pings.filter(col("ts").between(col("from_ts"), col("to_ts")))
        .groupBy("side", "mmsi", "ts")
        .agg(F.min(struct("lat", "lon")).alias("position"))
        .withColumn(
            "seq", row_number().over(Window.partitionBy("side", "mmsi").orderBy("ts"))
        )
        .select("side", "mmsi", "seq", "ts", "position.*")
    )


def map_layers(event: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build the map layers: each vessel's track, start and end, the event marker and the map centre."""

    def build_layer(
        name: Column, mmsi: Column, label: Column, points: Column
    ) -> Column:
        return struct(
            name.alias("layer"),
            mmsi.alias("mmsi"),
            label.alias("label"),
            points.alias("points"),
        )

    def build_vessel_layer(kind: str, label: Column, points: Column) -> Column:
        return build_layer(
            concat(lit(f"{kind}_"), lower("side")), col("mmsi"), label, points
        )

    def build_event_layer(
        name: str, label: str | None, lat: Column, lon: Column
    ) -> Column:
        point = array(struct(lat.alias("lat"), lon.alias("lon")))
        return build_layer(
            lit(name), lit(None).cast("bigint"), lit(label).cast("string"), point
        )

    sorted_points = sort_array(
        collect_list(struct("ts", struct("lat", "lon").alias("point")))
    )["point"]
    vessel_name = when(col("side") == "A", col("name_a")).otherwise(col("name_b"))
    names = windows_around(event.limit(1), "event_ts").select(
        "side",
        default_if_empty(vessel_name, concat(lit("Vessel "), "side")).alias("name"),
    )
    vessel_layers = array(
        build_vessel_layer(
            "track", format_string("%s (MMSI %d)", "name", "mmsi"), col("points")
        ),
        build_vessel_layer(
            "start", format_string("%s — start", "name"), F.slice("points", 1, 1)
        ),
        build_vessel_layer(
            "end", format_string("%s — end", "name"), F.slice("points", -1, 1)
        ),
    )
    event_layers = array(
        build_event_layer("event", _EVENT_LABEL, col("lat_a"), col("lon_a")),
        build_event_layer(
            "centre", None, *midpoint("lat_a", "lon_a", "lat_b", "lon_b")
        ),
    )
    polylines = (
        tracks.groupBy("side", "mmsi")
        .agg(sorted_points.alias("points"))
        .join(broadcast(names), "side")
    )
    return polylines.select(inline(vessel_layers)).unionByName(
        event.select(inline(event_layers))
    )


def map_features(event: DataFrame, layers: DataFrame) -> DataFrame:
    """Convert each map layer to a GeoJSON ``feature``, adding the event details to the event layer's properties."""
    event_details = event.limit(1).select(
        lit("event").alias("layer"),
        time_text("event_ts").alias("time"),
        "distance_nm",
        (col("distance_nm") * METRES_PER_NM).alias("distance_m"),
        "mmsi_a",
        default_if_empty("name_a").alias("name_a"),
        "mmsi_b",
        default_if_empty("name_b").alias("name_b"),
    )
    enriched = layers.join(broadcast(event_details), "layer", "left")
    properties = struct(*enriched.drop("points").columns)
    return enriched.select(
        "layer", geojson.feature(col("points"), properties).alias("feature")
    )
