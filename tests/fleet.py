"""A small fleet covering edge cases: ties, exact thresholds, date and coordinate boundaries, and malformed data.

All vessels, incidents and corrupted values here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime

from tests.support import (
    LAT,
    LON,
    DEGREES_PER_NM,
    T0,
    as_message,
    as_report,
    ts_at,
    ping,
    make_track,
    make_mmsi,
)

MIDNIGHT = 22 * 3600
MONTH_END = (datetime(2021, 12, 31, 23, 59, 59) - T0).total_seconds()

_NAMES = (
    None,
    "",
    "Caesar",
    "kbv 002",
    "TUG-7",
    "sjömanshuset 3",
    "PILOTÅ",
    'O"NEIL, II',
    "STRAßE",
    "@@ PAD ",
    "😀",
)


def _make_encounter(
    vessel_id: int,
    lat: float,
    lon: float,
    time_s: float,
    distance_nm: float,
    course: float,
) -> list[dict]:
    """Build tracks for two vessels that pass each other and report at the same timestamps."""
    times = [time_s + offset for offset in range(-660, 661, 60)]
    track = make_track(vessel_id, times, lat, lon, time_s)
    return track + make_track(
        vessel_id + 1,
        times,
        lat - distance_nm * DEGREES_PER_NM,
        lon,
        time_s,
        sog=12.0,
        cog=course,
    )


def _make_encounters() -> list[dict]:
    pings = _make_encounter(1, LAT, LON, 0.5, 0.011, 270.0) + _make_encounter(
        3, 55.35, 14.25, MIDNIGHT, 0.03, 45.0
    )
    pings += _make_encounter(2, 55.21, 14.31, 1500, 0.09, 255.0) + _make_encounter(
        5, 55.0, 14.0, MONTH_END, 0.3, 100.0
    )
    for i, (lat, lon) in enumerate(
        [(10.0, 180.0), (89.9995, 30.0), (0.0001, 0.0), (-70.0, -179.9999)]
    ):
        pings += _make_encounter(10 + 2 * i, lat, lon, 3600, 0.04 + i / 100, 300.0)
    # A hotspot with five near misses in its core and one on its border.
    for i, north_nm in enumerate([0.0, 0.0, 0.2, 0.4, 0.6, 1.5]):
        pings += _make_encounter(
            20 + 2 * i,
            54.9 + north_nm * DEGREES_PER_NM,
            14.6,
            9000 * i,
            0.02 + i / 90,
            200.0,
        )
    escort_times = range(0, 1201, 100)
    return (
        pings
        + make_track(40, escort_times, 55.5, 13.9)
        + make_track(41, escort_times, 55.503, 13.9, sog=10.1, nav_status="Moored")
    )


def _make_collision() -> list[dict]:
    """Build a collision where one vessel turns too late and stops reporting, and the other stops moving."""
    approach_times = range(6400, 7000, 30)
    struck_pings = [
        *make_track(44, approach_times, 55.8, 14.2, 7000, cog=350.0),
        ping(44, 7000, 55.8, 14.2, cog=20.0),
    ]
    stopped_pings = [
        ping(45, seconds, 55.8003, 14.2, sog=1.0)
        for seconds in (7120, 7121, 7600, 7601)
    ]
    return (
        struck_pings
        + make_track(45, [*approach_times, 7000], 55.8003, 14.2, 7000, cog=260.0)
        + stopped_pings
    )


def _make_stationary_pings() -> list[dict]:
    """Build pings for nearby vessels anchored across midnight, a stop one second too short, and a passing vessel."""
    anchored = [
        ping(
            50 + i,
            MIDNIGHT + seconds,
            55.6049 + i * 0.0002 - seconds / 3e6,
            14.5,
            sog=0.1,
        )
        for i in range(3)
        for seconds in range(-900, 2701, 300)
    ]
    short_stop = [ping(54, seconds, sog=0.29) for seconds in (0, 899)] + [
        ping(54, 900, sog=0.3)
    ]
    threshold_stop = [
        ping(55, 0, sog=0.0),
        ping(55, 400, sog=None),
        ping(55, 900, sog=0.0),
        ping(55, 2700, sog=0.0),
    ]
    passing = make_track(
        56, range(MIDNIGHT, MIDNIGHT + 400, 20), 55.6049, 14.5, MIDNIGHT + 180
    )
    return (
        anchored + short_stop + threshold_stop + [ping(55, 4500.001, sog=0.0)] + passing
    )


def _make_anomalous_pings() -> list[dict]:
    """Build position outliers, conflicting duplicates, borderline reporting gaps and three vessels sharing an MMSI."""
    outliers = [
        ping(60, 30, 55.7),
        ping(60, 90, 55.7),
        ping(60, 90, 55.7),
        ping(60, 120, 54.8),
        ping(60, 3600, 55.7),
    ]
    duplicates = [
        ping(61, 0, 55.1, ship_name=name, cog=cog)
        for name in ("B", "a", None)
        for cog in (None, 360.0)
    ]
    gaps = make_track(
        62, [0, 600, 1200.000001, 3000.000001, 4800.1, 3 * 86_400], 55.05, 13.5, sog=5.0
    )
    shared_mmsi = [
        row
        for i in range(3)
        for row in make_track(63, range(i * 7, 900, 60), 54.7 + i / 5, 14.9)
    ]
    speeds = [
        ping(64, second, 55.3, sog=sog)
        for second, sog in enumerate([0.3, 2.0, 4.99, 5.0, 50.0, 50.01, -1.0])
    ]
    # Timestamps in New York's daylight saving gap, before the Unix epoch, and exactly on the epoch.
    timestamps = (
        datetime(2021, 3, 14, 2, 30),
        datetime(1969, 12, 31, 22, 59, 59, 5),
        datetime(1970, 1, 1),
    )
    ts_edge_cases = [ping(65) | {"ts": ts} for ts in timestamps]
    named = [
        ping(70 + i, 700, LAT + i**2 * 0.013 * DEGREES_PER_NM, ship_name=n)
        for i, n in enumerate(_NAMES)
    ]
    return (
        make_track(60, range(0, 4000, 60), 55.15)
        + outliers
        + duplicates
        + gaps
        + shared_mmsi
        + speeds
        + ts_edge_cases
        + named
    )


def _make_malformed_reports() -> list[dict]:
    values_by_column = {
        "mmsi": [
            None,
            "",
            "12345",
            " +0200000090 ",
            "1000000000",
            "2e8",
            "200000090.0",
            "9" * 30,
            "\t200000090",
        ],
        "time_text": [
            None,
            "31/11/2021 00:00:00",
            "2021-12-13",
            "2021-12-13T03:00:00+01:00",
            "1/12/2021 02:00:00",
        ],
        "lat": [None, "91", "55,2", "NaN", " 5.52e1 ", "-90", "1e999"],
        "lon": ["", "181", "east", "-180", "14.3d"],
        "sog": [None, "102.3", "fast", "Infinity"],
    }
    return [
        as_report(ping(90, 0, 55.4)) | {name: value}
        for name, values in values_by_column.items()
        for value in values
    ]


def _make_feed_messages(pings: list[dict], rng: random.Random) -> list[dict]:
    delays = [0, 1, 2, 3, 5, 8, 200, 3599, 3600] * 4 + [3600.001, 200_000, -1]
    live = [row for row in pings if row["ts"].year < 2021 or rng.random() < 0.9]
    corrected = [
        row | {"lat": row["lat"] - 0.0001, "ship_name": None}
        for row in rng.sample(live, 30)
    ]
    nan_pings = [
        ping(91, i) | {name: math.nan} for i, name in enumerate(["lat", "sog", "cog"])
    ]
    messages = [
        as_message(row, i, rng.choice(delays))
        for i, row in enumerate(live + corrected + nan_pings)
    ]
    return [
        *messages,
        *rng.sample(messages, 20),
        as_message(ping(91), -1) | {"ts": None},
    ]


def _make_static_reports(rng: random.Random) -> list[tuple]:
    mmsis = [
        str(make_mmsi(vessel_id)) for vessel_id in (1, 2, 3, 4, 20, 21, 61, 70, 71)
    ] + [None, "junk"]
    times = [
        None,
        *(
            ts_at(seconds)
            for seconds in (-40 * 86_400, -3601, -60, 0.5, 700, 701, MIDNIGHT)
        ),
    ]
    names = [None, "@@@", " alpha@", "ALPHA", "straße", "Tugela"]
    lengths = [None, 0, 1, 90, 200, 500, 1022]
    return [
        (*map(rng.choice, (mmsis, times, names)), "Cargo", rng.choice(lengths))
        for _ in range(200)
    ]


def _make_incidents() -> list[tuple]:
    mmsi_a = str(make_mmsi(1))
    mmsi_b = str(make_mmsi(2))
    incidents = [
        (ts_at(60.5), mmsi_a, mmsi_b, LAT, LON),
        (ts_at(60.5), f" {mmsi_b}", mmsi_a, LAT, LON),
        (ts_at(700), mmsi_a, mmsi_a, LAT, LON),
        (None, mmsi_a, mmsi_b, LAT, LON),
        (ts_at(100), None, "junk", LAT, LON),
        (ts_at(100), mmsi_a, str(make_mmsi(999)), 91.0, LON),
        (ts_at(100), mmsi_a, mmsi_b, math.nan, None),
        (ts_at(3600), str(make_mmsi(10)), str(make_mmsi(12)), 10.0, -179.999),
        (ts_at(8800), None, str(make_mmsi(45)), 55.8, 14.2),
    ]
    return [
        (i, *incident, ("collision", "routine", None)[i % 3], "")
        for i, incident in enumerate(incidents)
    ]


def _make_watch_areas() -> list[tuple]:
    month_range = (datetime(2021, 12, 1), datetime(2021, 12, 31, 23, 59, 59))
    circles = [
        (55.225, 14.245, 50.0),
        (10.0, -180.0, 1.1),
        (90.0, 0.0, 1.3),
        (0.0, 0.0, 12_000.0),
        (30.0, 30.0, 9.0),
    ]
    invalid = [
        (math.nan, LON, 9.0),
        (LAT, LON, math.nan),
        (LAT, LON + 360, 9.0),
        (LAT, LON, -1.0),
    ]
    areas = [(*circle, *month_range) for circle in circles + invalid] + [
        (LAT, LON, 0.9, ts_at(-59.5), ts_at(120.5))
    ]
    return [(area_id, None, *area) for area_id, area in enumerate(areas)]


def _make_csv_lines(reports: list[dict]) -> list[tuple]:
    position_fields = {
        "MMSI": "mmsi",
        "Timestamp": "time_text",
        "lat": "lat",
        "lon": "lon",
    }
    layouts = {
        "full.csv": {
            "# Timestamp": "time_text",
            **position_fields,
            "SOG": "sog",
            "COG": "cog",
            "Name": "ship_name",
        },
        "no name + 100%.csv": {
            "Speed": "sog",
            **dict(reversed(position_fields.items())),
            "NAME": "ship_name",
        },
        "_no_speed[1].csv": {
            "VesselName": "ship_name",
            "name": "nav_status",
            **position_fields,
            "Status": "nav_status",
        },
    }
    files = {
        "header only.csv": ["MMSI,Timestamp,lat,lon"],
        "no_longitude.csv": [
            'mmsi,timestamp,"LAT",LAT',
            f"{make_mmsi(1)},2021-12-13,55.2,1",
            '"a,b",,""',
        ],
        "unfinished.csv.tmp": ["MMSI", "1"],
    }
    for i, (name, layout) in enumerate(layouts.items()):
        # Parsing of quotes inside a field is unspecified, so those rows are excluded.
        rows = [
            [row[field] for field in layout.values()]
            for row in reports[i :: len(layouts)]
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [layout, *(row for row in rows if '"' not in str(row)), layout]
        )
        files[name] = [
            *buffer.getvalue().splitlines(),
            "",
            "  ",
            "junk",
            "1,2,3,4,5,6,7,8,9,10,11",
        ]
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return [(i, *line) for i, line in enumerate(lines)][::-1]


def tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(1)
    pings = (
        _make_encounters()
        + _make_collision()
        + _make_stationary_pings()
        + _make_anomalous_pings()
    )
    reports = [
        as_report(row) for row in pings + rng.sample(pings, 40)
    ] + _make_malformed_reports()
    rng.shuffle(reports)
    return {
        "ais_reports": reports,
        "ais_feed": _make_feed_messages(pings, rng),
        "csv_lines": _make_csv_lines(reports),
        "static_reports": _make_static_reports(rng),
        "incidents": _make_incidents(),
        "watch_areas": _make_watch_areas(),
    }
