"""Tests for auditing the search against reported incidents, with one synthetic encounter per outcome."""

from __future__ import annotations

from keelwatch.plans.incidents import missed_incident_audit
from keelwatch.sources import scratch
from tests.support import (
    LAT,
    DEGREES_PER_NM,
    as_report,
    assert_rows_equal,
    ts_at,
    ping,
    make_mmsi,
    write_tables,
)

YEAR_S = 365 * 86_400


def make_encounter(vessel_id, seconds=0, lat=LAT, **overrides):
    """Build simultaneous pings for vessels ``vessel_id`` and ``vessel_id + 1``, 0.05 nm apart."""
    return [
        ping(vessel_id, seconds, lat, **overrides),
        ping(vessel_id + 1, seconds, lat + 0.05 * DEGREES_PER_NM, **overrides),
    ]


def make_incident(vessel_id, seconds=0, **overrides):
    """Build an incident record involving vessels ``vessel_id`` and ``vessel_id + 1``."""
    vessels = {
        "mmsi_a": str(make_mmsi(vessel_id)),
        "mmsi_b": str(make_mmsi(vessel_id + 1)),
    }
    return (
        {"incident_id": vessel_id, "reported_ts": ts_at(seconds), "verdict": None}
        | vessels
        | overrides
    )


def assert_audit(spark, base_dir, cases):
    """Check the audit against cases of (incident, pings, valid contact count, search contact count, outcome)."""
    reports = [as_report(row) for _, pings, *_ in cases for row in pings]
    data_dir = write_tables(
        base_dir, ais_reports=reports, incidents=[incident for incident, *_ in cases]
    )
    expected = [
        (incident["incident_id"], incident["verdict"], *result)
        for incident, _, *result in cases
    ]
    assert_rows_equal(missed_incident_audit(spark, data_dir), expected)


def test_outcome_is_first_stage_that_filters_out_all_contacts(spark, tmp_path):
    cases = [
        (
            make_incident(10),
            make_encounter(10, ship_name="PILOT 1", sog=1.0),
            1,
            0,
            "names",
        ),
        (make_incident(20, YEAR_S), make_encounter(20, YEAR_S), 1, 0, "month"),
        (make_incident(30), make_encounter(30, lat=57.0), 1, 0, "box"),
        (make_incident(40), make_encounter(40, lat=56.0, lon=15.6), 1, 0, "circle"),
        (
            make_incident(50),
            make_encounter(50, sog=None) + make_encounter(50, 60, ship_name=None),
            2,
            0,
            "speed",
        ),
        (
            make_incident(60),
            [ping(60, -86_400, LAT + 6 * DEGREES_PER_NM), *make_encounter(60)],
            1,
            0,
            "jumps",
        ),
        (
            make_incident(70),
            [ping(70, 0, LAT - DEGREES_PER_NM), *make_encounter(70)],
            1,
            0,
            "repeats",
        ),
        (
            make_incident(80, verdict="collision"),
            make_encounter(80) + make_encounter(80, 60, sog=0.0),
            2,
            1,
            "found",
        ),
        # A duplicated position jump passes the jump filter because the second copy is compared with the first.
        (
            make_incident(90),
            [ping(90, -86_400, LAT + 6 * DEGREES_PER_NM), *make_encounter(90) * 2],
            1,
            1,
            "found",
        ),
    ]
    assert_audit(spark, tmp_path, cases)


def test_each_incident_is_audited_within_its_own_time_window(spark, tmp_path):
    boundary_pings = [
        row for seconds in (-601, -600, 600, 601) for row in make_encounter(10, seconds)
    ]
    cases = [
        (make_incident(10), boundary_pings, 2, 2, "found"),
        (
            make_incident(11, mmsi_a=f" {make_mmsi(11)} ", mmsi_b=str(make_mmsi(10))),
            [],
            2,
            2,
            "found",
        ),
        (make_incident(20, reported_ts=None), make_encounter(20), 0, 0, "unusable"),
        (make_incident(30, mmsi_a="unknown"), make_encounter(30), 0, 0, "unusable"),
        (
            make_incident(40, mmsi_b=f"0{make_mmsi(40)}"),
            make_encounter(40),
            0,
            0,
            "unusable",
        ),
        (
            make_incident(50),
            [ping(50), ping(51, 601), ping(51, sog=99.0)],
            0,
            0,
            "unheard",
        ),
        (make_incident(60), [], 0, 0, "unheard"),
        (
            make_incident(70),
            [ping(70), ping(71, 1), ping(71, 0, LAT + 0.11 * DEGREES_PER_NM)],
            0,
            0,
            "no_contact",
        ),
    ]
    assert_audit(spark, tmp_path, cases)


def test_skewed_mmsi_does_not_fan_out_per_incident(spark, tmp_path, monkeypatch):
    stored_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: stored_dfs.append(original_store(df, path)) or stored_dfs[-1],
    )
    hot_key_pings = [ping(1, seconds) for seconds in range(-250, 250)]
    cases = [(make_incident(1), hot_key_pings, 0, 0, "unheard")]
    for vessel_id in range(10, 50):
        incident = (
            make_incident(vessel_id, mmsi_b=str(make_mmsi(1)))
            if vessel_id % 2
            else make_incident(vessel_id - 1, mmsi_a=str(make_mmsi(1)))
        )
        cases.append(
            (
                incident | {"incident_id": vessel_id},
                [ping(vessel_id, vessel_id)],
                1,
                1,
                "found",
            )
        )
    assert_audit(spark, tmp_path, cases)
    assert max(df.count() for df in stored_dfs) < 2 * len(hot_key_pings)
