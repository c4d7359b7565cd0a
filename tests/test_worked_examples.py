"""Test queries on small scenarios with hand-calculated expected results."""

from __future__ import annotations

import math

import pytest

from keelwatch.jobs import closest_approach as job
from keelwatch.plans import encounters, incidents, pings
from tests.support import (
    LAT,
    LON,
    DEGREES_PER_NM,
    as_report,
    assert_rows_equal,
    ts_at,
    make_df,
    ping,
    make_mmsi,
    write_tables,
)


def place(north_nm=0.0, east_nm=0.0):
    return LAT + north_nm * DEGREES_PER_NM, LON + east_nm * DEGREES_PER_NM / math.cos(
        math.radians(LAT)
    )


def write_scenario(data_dir, rows, **tables):
    return write_tables(data_dir, ais_reports=map(as_report, rows), **tables)


def make_incident(incident_id, seconds, vessel_a, vessel_b):
    return (
        incident_id,
        ts_at(seconds),
        str(make_mmsi(vessel_a)),
        str(make_mmsi(vessel_b)),
        LAT,
        LON,
        None,
        None,
    )


@pytest.fixture(scope="module")
def two_near_misses(tmp_path_factory):
    """Write near misses for vessels 1 and 2, then 3 and 4 a day later. Only vessel 3 has an incident within the time window."""
    first_pair_pings = [
        ping(1, -60, *place(1), sog=12.0),
        ping(1, 0),
        ping(1, 120, sog=4.0),
        ping(1, 300, sog=1.0),
    ]
    first_pair_pings += [
        ping(2, 0, *place(0.05)),
        ping(2, 600, *place(2), sog=5.0),
        ping(2, 601, *place(2), sog=0.0),
    ]
    second_pair_pings = [
        ping(3, 86_400),
        ping(4, 86_400, *place(0.05)),
        ping(4, 86_700, sog=None),
    ]
    incident_rows = [
        make_incident(1, 1801, 1, 2),
        make_incident(2, 86_400 - 1800, 3, 9),
    ]
    return write_scenario(
        tmp_path_factory.mktemp("near_misses"),
        first_pair_pings + second_pair_pings,
        incidents=incident_rows,
    )


def test_encounter_aftermath_classifies_vessel_outcomes(spark, two_near_misses):
    first_encounter = (make_mmsi(1), make_mmsi(2), ts_at(0))
    second_encounter = (make_mmsi(3), make_mmsi(4), ts_at(86_400))
    expected = [
        (*first_encounter, make_mmsi(1), 11.0, 1, 1.0, "slowed"),
        (*first_encounter, make_mmsi(2), 10.0, 1, 5.0, "continued"),
        (*second_encounter, make_mmsi(3), 10.0, 0, None, "silent"),
        (*second_encounter, make_mmsi(4), 10.0, 1, None, "unknown"),
    ]
    assert_rows_equal(encounters.encounter_aftermath(spark, two_near_misses), expected)


def test_unreported_collisions_exclude_vessels_with_incident_in_time_window(
    spark, two_near_misses
):
    result_df = incidents.unreported_collisions(spark, two_near_misses)
    assert_rows_equal(result_df.select("mmsi", "outcome"), [(make_mmsi(1), "slowed")])


def test_vessel_with_other_to_starboard_gives_way(spark, tmp_path):
    northbound = [
        ping(2, 0, *place(-0.3), cog=350.0),
        ping(2, 60, *place(-0.2), cog=30.0),
    ]
    westbound = [ping(1, 0, *place(0, 0.3), cog=270.0), ping(1, 60, cog=265.0)]
    result_df = encounters.give_way_conduct(
        spark, write_scenario(tmp_path, northbound + westbound)
    )
    assert_rows_equal(
        result_df, [(make_mmsi(2), make_mmsi(1), ts_at(0), 0.2, 40.0, -5.0)]
    )


def test_witnesses_are_uninvolved_vessels_within_radius_and_time_window(
    spark, tmp_path
):
    rows = [
        ping(1),
        ping(3, -600, *place(1.5)),
        ping(3, 60, *place(0.5)),
        ping(3, 601),
        ping(4, 0, *place(2.1)),
    ]
    # Deduplication keeps the southernmost position per vessel and timestamp, which here is out of range.
    rows += [ping(5, 0), ping(5, 0, *place(-30))]
    result_df = incidents.incident_witnesses(
        spark, write_scenario(tmp_path, rows, incidents=[make_incident(7, 0, 1, 2)])
    )
    assert_rows_equal(result_df, [(7, make_mmsi(3), 2, 0.5, ts_at(60))])


def test_responder_is_first_service_vessel_within_one_nm(spark, tmp_path):
    rows = [
        ping(1, 30, ship_name="TUG ONE"),
        ping(3, 60, ship_name="CAESAR"),
        ping(4, 0, ship_name="PILOT"),
    ]
    rows += [
        ping(5, 300, *place(1.2), ship_name="RESCUE 5"),
        ping(5, 900, *place(0.9), ship_name="RESCUE 5"),
    ]
    rows += [
        ping(6, 90, ship_name="TUG"),
        ping(6, 90, ship_name="ANNA"),
        ping(7, 1200, ship_name="TUG"),
    ]
    data_dir = write_scenario(
        tmp_path,
        rows,
        incidents=[make_incident(7, 0, 1, 2), make_incident(8, 9000, 1, 2)],
    )
    assert_rows_equal(
        incidents.incident_responders(spark, data_dir),
        [(7, make_mmsi(5), ts_at(900), 15.0), (8, None, None, None)],
    )


def test_each_funnel_filter_drops_one_row(spark, tmp_path):
    early_rejects = [
        ping(1, lat=None),
        ping(2, lat=91.0),
        ping(3, ship_name="PILOT"),
        ping(4, 30 * 86_400),
        ping(5, 0, *place(100)),
        ping(6, 0, *place(45, 40)),
        ping(7, sog=4.9),
    ]
    result_df = pings.stage_funnel(
        spark,
        write_scenario(
            tmp_path, [*early_rejects, ping(8), ping(8), ping(8, 60, *place(6))]
        ),
    )
    stages = [
        "raw",
        "essentials",
        "ranges",
        "names",
        "month",
        "box",
        "circle",
        "speed",
        "jumps",
        "repeats",
    ]
    expected = [
        (n + 1, stage, 10 - n, min(n, 1), max(8 - n, 1))
        for n, stage in enumerate(stages)
    ]
    assert_rows_equal(result_df, expected)


def test_rerun_on_clean_source_clears_quarantine(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    assert (
        pings.rejected_reports(
            spark, write_scenario(tmp_path, [ping(1), ping(2, lat=91.0)]), output_dir
        ).count()
        == 1
    )
    assert pings.rejected_reports(
        spark, write_scenario(tmp_path, [ping(1), ping(2)]), output_dir
    ).isEmpty()
    assert spark.read.parquet(f"{output_dir}/quarantine").isEmpty()


def test_run_without_vessel_pair_warns_about_stale_summary(spark, tmp_path, caplog):
    job.run(make_df(spark, [ping(1), ping(2)]), str(tmp_path))
    assert job.run(make_df(spark, [ping(1)]), str(tmp_path)).isEmpty()
    assert "from an earlier run" in caplog.text
