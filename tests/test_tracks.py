"""Test track operators with no SQL equivalent using Python reference implementations or round trips."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from keelwatch.operators import hulls, interpolation, last_good, simplify
from keelwatch.plans import pings as ping_plans
from keelwatch.plans import tracks as plans
from tests.support import (
    LAT,
    LON,
    DEGREES_PER_NM,
    assert_rows_equal,
    ts_at,
    make_df,
    great_circle_nm,
    ping_distance_nm,
    ping,
    interpolate_position,
    to_records,
    run_sql,
    make_track,
    group_tracks,
    destination_point,
    make_mmsi,
)


def seconds_apart(earlier, later):
    return (later["ts"] - earlier["ts"]).total_seconds()


def reference_jump_filter(fixes):
    for mmsi, (reference, *remaining_fixes) in group_tracks(fixes).items():
        yield mmsi, reference["ts"], True, None, None
        for fix in remaining_fixes:
            step_nm = ping_distance_nm(reference, fix)
            accepted = step_nm <= 5 or seconds_apart(reference, fix) > 600
            yield mmsi, fix["ts"], accepted, reference["ts"], step_nm
            reference = fix if accepted else reference


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_jump_filter_matches_sequential_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fixes = to_records(run_sql(ping_plans.VESSEL_FIXES_SQL, data_dir))
    assert_rows_equal(
        plans.last_good_jump_filter(spark, data_dir), reference_jump_filter(fixes)
    )


@pytest.mark.parametrize("stretch_s", [200, 3600])
def test_reference_fix_propagates_across_time_buckets(spark, stretch_s):
    rng, fixes = random.Random(0), []
    for vessel_id, intervals_s in enumerate(
        [(10, 20), (10, 100, 300, 600), (50, 601, 9000)]
    ):
        seconds = 0
        for _ in range(1500):
            seconds += rng.choice(intervals_s)
            fixes.append(
                ping(vessel_id, seconds, LAT + rng.choice([0.0, 0.06, 0.12, 1.0]))
            )
    assert_rows_equal(
        last_good.flag_accepted_fixes(make_df(spark, fixes), stretch_s=stretch_s),
        reference_jump_filter(fixes),
    )


def test_next_accepted_scales_linearly_on_scattered_fixes(monkeypatch):
    batch_sizes = []
    distance_nm = last_good.distance_nm
    monkeypatch.setattr(
        last_good,
        "distance_nm",
        lambda *coords: batch_sizes.append(len(coords[0])) or distance_nm(*coords),
    )
    size, rng = 20_000, np.random.default_rng(0)
    rows = {
        "micros": np.arange(size) * 30_000,
        "lat": rng.uniform(40, 60, size),
        "lon": rng.uniform(0, 40, size),
    }
    rows |= dict.fromkeys(["stretch", "own_stretch"], np.zeros(size))
    next_indices = last_good._next_accepted(rows, np.arange(size) == 0, 5, 600e6)
    assert sum(batch_sizes) < 10 * size
    for origin in range(0, size, 97):
        distances_nm = distance_nm(
            rows["lat"][origin], rows["lon"][origin], rows["lat"], rows["lon"]
        )
        assert next_indices[origin] == next(
            (i for i in np.flatnonzero(distances_nm <= 5) if i > origin), origin
        )


def split_voyages(fixes):
    for track in group_tracks(fixes).values():
        boundaries = [
            0,
            *(
                i + 1
                for i, leg in enumerate(pairwise(track))
                if seconds_apart(*leg) > 1800
            ),
            len(track),
        ]
        yield from (track[start:end] for start, end in pairwise(boundaries))


def interpolation_error_nm(fix, before, after):
    return great_circle_nm(
        fix["lat"], fix["lon"], *interpolate_position(before, after, fix["ts"])
    )


def kept_by_splitting_at_the_worst(voyage):
    retained_count = min(len(voyage), 2)
    segments = [(0, len(voyage) - 1)]
    while segments:
        first, last = segments.pop()
        errors = (
            (interpolation_error_nm(voyage[i], voyage[first], voyage[last]), i)
            for i in range(first + 1, last)
        )
        max_error_nm, split_index = max(errors, default=(0, None))
        if max_error_nm > 0.05:
            retained_count += 1
            segments += [(first, split_index), (split_index, last)]
    return retained_count


def assert_recoverable(fixes, simplified):
    retained_keys = {
        (row["mmsi"], row["ts"], row["lat"], row["lon"]) for row in simplified
    }
    matched_count = 0
    for voyage in split_voyages(fixes):
        retained_indices = [
            i
            for i, fix in enumerate(voyage)
            if (fix["mmsi"], fix["ts"], fix["lat"], fix["lon"]) in retained_keys
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(voyage) - 1)
        for first, last in pairwise(retained_indices):
            assert all(
                interpolation_error_nm(fix, voyage[first], voyage[last]) <= 0.05
                for fix in voyage[first + 1 : last]
            )
        matched_count += len(retained_indices)
    assert matched_count == len(simplified)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_simplified_tracks_are_compact_and_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fixes = to_records(run_sql(ping_plans.VESSEL_FIXES_SQL, data_dir))
    simplified = to_records(plans.simplified_tracks(spark, data_dir))
    assert_recoverable(fixes, simplified)
    assert len(simplified) <= 1.1 * sum(
        map(kept_by_splitting_at_the_worst, split_voyages(fixes))
    )


def test_long_voyage_is_simplified_in_chunks_spanning_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    circular_track = [
        ping(1, 30 * step, *destination_point(0.0, 180.0, step / 2, 10.0))
        for step in range(3000)
    ]
    simplified = to_records(
        simplify.simplify(make_df(session, circular_track), task_fixes=500)
    )
    assert_recoverable(circular_track, simplified)
    assert len(simplified) <= 2 * kept_by_splitting_at_the_worst(circular_track)


@pytest.mark.parametrize(
    ("crossings", "task_fixes"), [(600, simplify.MAX_FIXES_PER_TASK), (60, 1000)]
)
def test_ferry_track_simplifies_to_about_one_fix_per_turn(spark, crossings, task_fixes):
    turns = [
        0 if turn % 2 == 0 else 1 + 2 * turn / crossings
        for turn in range(crossings + 1)
    ]
    north_offsets_nm = np.interp(
        np.arange(60 * crossings + 1) / 60, range(len(turns)), turns
    )
    ferry_track = [
        ping(1, 10 * step, LAT + float(nm) * DEGREES_PER_NM)
        for step, nm in enumerate(north_offsets_nm)
    ]
    simplified = to_records(
        simplify.simplify(make_df(spark, ferry_track), task_fixes=task_fixes)
    )
    assert_recoverable(ferry_track, simplified)
    assert len(simplified) <= 1.1 * len(turns)


def test_long_moored_track_simplifies_to_two_fixes(spark):
    ts_expr = "TIMESTAMP_NTZ '2021-12-01' + INTERVAL 10 SECONDS * id AS ts"
    moored_df = spark.range(250_000).selectExpr(
        "1L AS mmsi", ts_expr, "55 + sin(id) / 1e4 AS lat", "14D AS lon"
    )
    assert simplify.simplify(moored_df).count() == 2


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_geojson_export_round_trips_daily_tracks(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    exported = to_records(
        plans.track_geojson_export(spark, data_dir, output_dir=str(tmp_path))
    )
    parsed = []
    for row in exported:
        feature = json.loads(row["feature"])
        geometry_type = feature["geometry"]["type"]
        coordinates = feature["geometry"]["coordinates"]
        assert feature["properties"] == {
            "mmsi": row["mmsi"],
            "day": str(row["day"]),
            "name": row["name"],
        }
        assert (feature["type"], geometry_type) == (
            "Feature",
            "Point" if row["points"] == 1 else "LineString",
        )
        line = [coordinates] if geometry_type == "Point" else coordinates
        parsed.append((row["mmsi"], row["day"], row["points"], row["name"], line))
    assert_rows_equal(parsed, run_sql(plans.DAILY_TRACKS_SQL, data_dir))

    files = tmp_path.glob("daily_tracks/day=*/part-*")
    written = [
        (file.parent.name, line.decode())
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert_rows_equal(
        written, [(f"day={row['day']}", row["feature"]) for row in exported]
    )


def build_legs(pings):
    legs = (leg for track in group_tracks(pings).values() for leg in pairwise(track))
    return [
        leg
        for leg in legs
        if seconds_apart(*leg) <= 600 and ping_distance_nm(*leg) <= 5
    ]


def leg_separation_nm(leg_a, leg_b, ts):
    return great_circle_nm(
        *interpolate_position(*leg_a, ts), *interpolate_position(*leg_b, ts)
    )


def min_distances_by_pair(legs):
    """Return the minimum distance per vessel pair, using ternary search on legs that overlap in time."""
    min_distances, active_legs = defaultdict(lambda: math.inf), []
    for leg in sorted(legs, key=lambda leg: leg[0]["ts"]):
        active_legs = [other for other in active_legs if other[1]["ts"] >= leg[0]["ts"]]
        for other in active_legs:
            if (
                other[0]["mmsi"] != leg[0]["mmsi"]
                and ping_distance_nm(leg[0], other[0]) < 11
            ):
                start_ts = leg[0]["ts"]
                end_ts = min(leg[1]["ts"], other[1]["ts"])
                while (third := (end_ts - start_ts) / 3) > timedelta(milliseconds=1):
                    if leg_separation_nm(
                        leg, other, start_ts + third
                    ) < leg_separation_nm(leg, other, end_ts - third):
                        end_ts -= third
                    else:
                        start_ts += third
                pair = tuple(sorted([leg[0]["mmsi"], other[0]["mmsi"]]))
                min_distances[pair] = min(
                    min_distances[pair], leg_separation_nm(leg, other, start_ts)
                )
        active_legs.append(leg)
    return min_distances


def assert_closest_approaches(approaches, pings):
    legs = build_legs(pings)
    min_nm = min_distances_by_pair(legs)
    pairs = {(row["mmsi_a"], row["mmsi_b"]) for row in approaches}
    assert len(pairs) == len(approaches)
    assert (
        {pair for pair in min_nm if min_nm[pair] <= 0.099}
        <= pairs
        <= {pair for pair in min_nm if min_nm[pair] <= 0.101}
    )
    for *pair, ts, distance_nm in (row.values() for row in approaches):
        active_leg_by_mmsi = {
            leg[0]["mmsi"]: leg for leg in legs if leg[0]["ts"] <= ts <= leg[1]["ts"]
        }
        assert distance_nm == pytest.approx(min_nm[tuple(pair)], abs=0.001)
        assert distance_nm == pytest.approx(
            leg_separation_nm(*map(active_leg_by_mmsi.get, pair), ts), abs=1e-6
        )


@pytest.mark.parametrize("centre", [(LAT, LON), (-30.0, 180.0)])
def test_interpolated_approaches_handle_unaligned_timestamps(spark, centre):
    rng, pings = random.Random(1), []
    for vessel_id in range(14):
        times = sorted(rng.sample(range(1500), 4 if vessel_id < 3 else 12))
        position = destination_point(*centre, rng.uniform(0, 360), 0.2 * rng.random())
        pings += make_track(
            vessel_id,
            times,
            *position,
            there_at=720,
            sog=rng.uniform(5, 14),
            cog=rng.uniform(0, 360),
        )
    approaches = to_records(
        interpolation.interpolated_approaches(make_df(spark, pings))
    )
    assert len(approaches) > 10
    assert_closest_approaches(approaches, pings)


def test_interpolated_approaches_include_parallel_legs_and_shared_endpoints(spark):
    parallel = [
        ping(vessel_id, seconds, LAT + vessel_id / 1200)
        for vessel_id in (1, 2)
        for seconds in (0, 50)
    ]
    shared_endpoint = [ping(3, 5000), ping(3, 5040), ping(4, 5040), ping(4, 5100)]
    reporting_gap = [ping(5, 9000), ping(5, 9601), ping(6, 9300), ping(6, 9310)]
    result_df = interpolation.interpolated_approaches(
        make_df(spark, parallel + shared_endpoint + reporting_gap)
    )
    abeam_nm = ping_distance_nm(parallel[0], parallel[2])
    assert_rows_equal(
        result_df,
        [
            (make_mmsi(1), make_mmsi(2), ts_at(0), abeam_nm),
            (make_mmsi(3), make_mmsi(4), ts_at(5040), 0),
        ],
    )


def test_split_separates_crossing_hulls_with_shared_mmsi(spark):
    hull_tracks = [
        make_track(1, range(0, 3000, 30), there_at=1500, cog=90.0, ship_name=None),
        make_track(
            1, range(7, 3000, 20), there_at=1600, cog=200.0, sog=15.0, ship_name=None
        ),
        make_track(
            1,
            [*range(0, 900, 180), *range(1500, 3000, 180)],
            LAT + 1,
            cog=10.0,
            ship_name=None,
        ),
        [ping(1, 1234, LAT - 2)],
    ]
    hull_by_ping = {
        (row["ts"], row["lat"]): hull
        for hull, track in enumerate(hull_tracks)
        for row in track
    }
    split_rows = to_records(
        hulls.split_tracks(
            make_df(
                spark,
                [row for track in hull_tracks for row in track] + hull_tracks[0][:5],
            )
        )
    )
    assignments = Counter(
        (hull_by_ping[row["ts"], row["lat"]], row["hull_no"], row["hull_pings"])
        for row in split_rows
    )
    sizes = list(map(len, hull_tracks))
    expected_hulls = {
        (hull, hull_no, sizes[hull]): sizes[hull]
        for hull, hull_no in enumerate([1, 3, 2])
    }
    assert assignments == expected_hulls | {(3, None, None): 1}


def test_split_keeps_one_track_per_hull_with_simultaneous_pings_or_gaps(spark):
    continuous_times = range(0, 3600, 30)
    short_gap_times = [*range(0, 1200, 30), *range(2220, 3600, 30)]
    long_gap_times = [*range(0, 3600, 60), *range(200_000, 203_600, 60)]
    tracks_by_id = {
        1: [
            make_track(1, continuous_times, ship_name=None),
            make_track(1, continuous_times, LAT + 0.6, ship_name=None),
        ],
        2: [
            make_track(2, short_gap_times, ship_name="ANNA"),
            make_track(2, [s + 7 for s in short_gap_times], LAT + 0.6, ship_name="BO"),
        ],
        3: [
            make_track(3, long_gap_times, ship_name="ANNA"),
            make_track(3, long_gap_times, LAT + 0.6, cog=200.0, ship_name="BO"),
        ],
    }
    pings = [
        row
        for hull_tracks in tracks_by_id.values()
        for track in hull_tracks
        for row in track
    ] + make_track(4, continuous_times)
    counts_df = (
        hulls.split_shared_tracks(make_df(spark, pings))
        .groupBy("mmsi", "hull_no", "hull_name")
        .count()
    )
    expected = [
        (make_mmsi(vessel_id), hull_no, track[0]["ship_name"], len(track))
        for vessel_id, hull_tracks in tracks_by_id.items()
        for hull_no, track in enumerate(hull_tracks, start=1)
    ]
    assert_rows_equal(counts_df, expected)


def test_only_shared_mmsis_are_split(spark, awkward_dir):
    counts_df = (
        plans.shared_mmsi_track_split(spark, awkward_dir)
        .groupBy("mmsi", "hull_no", "hull_name")
        .count()
    )
    assert_rows_equal(
        counts_df, [(make_mmsi(63), hull_no, "SHIP 63", 15) for hull_no in (1, 2, 3)]
    )


def test_split_sample_tracks_are_long_and_have_no_position_jumps(spark, sample_dir):
    tracks = defaultdict(list)
    for row in sorted(
        to_records(plans.shared_mmsi_track_split(spark, sample_dir)),
        key=lambda row: row["ts"],
    ):
        tracks[
            row["mmsi"], row["hull_no"] or (row["ts"], row["lat"], row["lon"])
        ].append(row)
    for track in tracks.values():
        for before, after in pairwise(track):
            assert ping_distance_nm(before, after) <= 0.15 + 50 * (
                (after["ts"] - before["ts"]) / timedelta(hours=1)
            )
    lengths = list(map(len, tracks.values()))
    assert sum(length for length in lengths if length >= 10) > 0.9 * sum(lengths) > 0
