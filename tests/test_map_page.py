"""Tests for the closest-approach map page and its marker and legend text."""

from __future__ import annotations

import html
import json
import re

import pytest

from keelwatch.plans.closest import closest_approach_map_page
from tests.support import (
    DEGREES_PER_NM,
    as_report,
    assert_rows_equal,
    ts_at,
    ping,
    write_tables,
)

# Synthetic vessel name containing markup, quotes and the page template's placeholders.
HOSTILE_NAME = """ </script><!-- "Å" & 'B' $legend ${layers} \\1 %s"""


def extract_paragraphs(page, element_id):
    content = re.search(f'<div id="{element_id}">(.*?)</div>', page)[1]
    return [html.unescape(line) for line in re.findall("<p>([^<]*)</p>", content)]


@pytest.mark.parametrize(("seconds", "fraction"), [(0, ""), (0.25, ".250000")])
def test_page_renders_returned_lines_verbatim(spark, tmp_path, seconds, fraction):
    # As a double, this latitude is just below the rounding midpoint at five decimal places.
    ping_a = ping(1, seconds, 55.265395, 14.200006, ship_name=HOSTILE_NAME)
    ping_b = ping(
        2, seconds, ping_a["lat"] + 0.05 * DEGREES_PER_NM, ping_a["lon"], ship_name=""
    )
    data_dir = write_tables(
        tmp_path / "data", ais_reports=map(as_report, [ping_a, ping_b])
    )
    time_line = f"Time: {ts_at(0):%Y-%m-%d %H:%M:%S}{fraction}"
    expected = {
        "marker": ["Closest approach", "Distance: 0.0500 nm", time_line],
        "legend": [
            f"MMSI 200000001 — {HOSTILE_NAME}",
            "MMSI 200000002 — Unknown",
            "Closest approach",
            time_line,
            "Distance: 0.0500 nm (93 m)",
            "Lat: 55.26539 Lon: 14.20001",
        ],
    }

    actual = closest_approach_map_page(spark, data_dir, output_dir=str(tmp_path))
    assert_rows_equal(
        actual,
        [
            (element, *line)
            for element, lines in expected.items()
            for line in enumerate(lines, 1)
        ],
    )
    page = (tmp_path / "collision_map.html").read_text("utf-8")
    assert {
        element: extract_paragraphs(page, element) for element in expected
    } == expected
    features = json.loads(
        page.split('type="application/json">')[1].split("</script>")[0]
    )["features"]
    assert f"{HOSTILE_NAME} (MMSI 200000001)" in [
        feature["properties"].get("label") for feature in features
    ]


def test_page_is_not_written_when_no_event_is_found(spark, empty_dir, tmp_path):
    assert closest_approach_map_page(
        spark, empty_dir, output_dir=str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.iterdir())
