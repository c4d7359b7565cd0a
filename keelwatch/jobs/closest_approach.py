"""Main job: find the closest approach between two moving vessels and write the investigation outputs."""

from __future__ import annotations

import html
import logging
from collections import Counter
from importlib import resources
from string import Template
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.functions.names import default_if_empty
from keelwatch.operators import report
from keelwatch.operators.closest import guaranteed_radius_nm, closest_approach
from keelwatch.operators.search import materialize_search_pings
from keelwatch.sources import files
from keelwatch.sources.stored import replace_partitions

log = logging.getLogger(__name__)

# Layout of results.txt: the heading, and the line numbers that are preceded by a blank line.
_SUMMARY_HEADING = ("AIS COLLISION DETECTION RESULTS", "=" * 50)
_PARAGRAPH_STARTS = (1, 3, 5)


class SearchResult(NamedTuple):
    """The closest-approach event (zero or one row) and the filtered pings that were searched."""

    event: DataFrame
    searched: DataFrame


def find_closest_approach(
    pings: DataFrame, search: Search = DEFAULT_SEARCH
) -> SearchResult:
    """Find the closest approach among valid pings.

    The input is scanned once; downstream steps read the much smaller materialized search pings.
    """
    search_pings = materialize_search_pings(pings, search, "ship_name")
    event = report.as_events(closest_approach(search_pings, search.cell_deg))
    event_table = event.toArrow()
    if event_table.num_rows and event_table["distance_nm"][
        0
    ].as_py() > guaranteed_radius_nm(search):
        log.warning(
            "No pair is within %.2f nm; larger cells may reveal a closer one than this",
            guaranteed_radius_nm(search),
        )
    return SearchResult(
        pings.sparkSession.createDataFrame(event_table, event.schema), search_pings
    )


def write_summary(lines: DataFrame, output_dir: str) -> None:
    """Write the summary lines to ``results.txt`` and to the log. If there is no event, log an error instead."""
    output_lines = list(_SUMMARY_HEADING)
    path = f"{output_dir}/results.txt"
    numbered_lines = sorted(lines.collect())
    if not numbered_lines:
        log.error(
            "No two vessels of the search reported at the same instant from neighbouring cells"
        )
        if files.exists(lines.sparkSession, path):
            log.error(
                "%s, and any tracks and map beside it, are from an earlier run", path
            )
        return
    for line_no, line in numbered_lines:
        output_lines += ["", line] if line_no in _PARAGRAPH_STARTS else [line]
        log.info("%s", line)
    files.write_text(lines.sparkSession, path, "\n".join(output_lines) + "\n")


def write_map(event: DataFrame, layers: DataFrame, output_dir: str) -> None:
    """Write the event's eight layers to ``collision_map.geojson``, and as a web page to ``collision_map.html``."""
    features = [
        row.feature for row in sorted(report.map_features(event, layers).collect())
    ]
    if not features:
        return
    geojson = (
        '{"type":"FeatureCollection","features":[\n' + ",\n".join(features) + "\n]}\n"
    )
    files.write_text(event.sparkSession, f"{output_dir}/collision_map.geojson", geojson)
    files.write_text(
        event.sparkSession,
        f"{output_dir}/collision_map.html",
        _render_map_page(event, geojson),
    )


def _render_map_page(event: DataFrame, geojson: str) -> str:
    """Render the HTML template in a single pass.

    Vessel names are untrusted input and must not be interpreted as markup or template placeholders.
    """
    substitutions = {
        "layers": geojson.replace("<", r"\u003c"),
        "marker": "",
        "legend": "",
    }
    for element, _, line in sorted(report.map_texts(event.limit(1)).collect()):
        substitutions[element] += f"<p>{html.escape(line)}</p>"
    return Template(
        resources.files(__package__).joinpath("collision_map.html").read_text("utf-8")
    ).substitute(substitutions)


def run(
    pings: DataFrame,
    output_dir: str,
    search: Search = DEFAULT_SEARCH,
    full_tracks: bool = False,
) -> DataFrame:
    """Search valid pings and write the summary, the ``tracks`` table and the map.

    Returns the event with the point count of each track. If there is no event, the result is empty and
    nothing is written. With ``full_tracks``, the tracks also include pings that the search filtered out.
    """
    event, search_pings = find_closest_approach(pings, search)
    tracks = report.event_tracks(event, pings if full_tracks else search_pings)
    # Collect once and reuse for every output: this is only twenty minutes of two vessels, and the map needs all of it.
    tracks_table = tracks.toArrow()
    write_summary(report.summary_lines(event), output_dir)
    if tracks_table.num_rows:
        tracks = pings.sparkSession.createDataFrame(
            tracks_table, tracks.schema
        ).coalesce(1)
        replace_partitions(tracks, f"{output_dir}/tracks", "side")
        write_map(event, report.map_layers(event, tracks), output_dir)

    point_counts = Counter(side.lower() for side in tracks_table["side"].to_pylist())
    name_columns = {f"name_{side}": default_if_empty(f"name_{side}") for side in "ab"}
    return event.withColumns(
        name_columns
        | {
            f"points_{side}": lit(point_counts.get(side)).cast("bigint")
            for side in "ab"
        }
    )
