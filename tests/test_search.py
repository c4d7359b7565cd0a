"""Tests for the validation, filtering and deduplication rules that turn raw reports into search pings."""

from __future__ import annotations

import random
from datetime import datetime

from keelwatch import Area, Period, Search
from keelwatch.operators import cleaning, search
from keelwatch.sources.tables import SCHEMAS
from tests.support import (
    LAT,
    as_report,
    assert_rows_equal,
    ts_at,
    make_df,
    ping,
    to_sorted_tuples,
    make_mmsi,
)

DISTANT_LAT = LAT + 0.4


def run_search_filter(spark, pings, *columns, settings=Search()):
    return to_sorted_tuples(
        search.search_pings(make_df(spark, pings), settings).select(*columns)
    )


def test_report_is_rejected_with_first_matching_reason(spark):
    overrides_by_reason = {
        "mmsi_unreadable": {"mmsi": "ABC", "time_text": None},
        "time_unreadable": {"time_text": "soon", "lat": None},
        "position_unreadable": {"lon": "", "mmsi": "12345"},
        "mmsi_range": {"mmsi": "99999999", "lat": "91"},
        "lat_range": {"lat": "91", "lon": "181"},
        "lon_range": {"lon": "181", "sog": "102.3"},
        "sog_range": {"sog": "50.01"},
    }
    valid = as_report(ping(1))
    reports_df = make_df(
        spark,
        [valid | fields for fields in [*overrides_by_reason.values(), {"sog": "?"}]],
        SCHEMAS["ais_reports"],
    )
    expected = [
        (*map((valid | fields).get, cleaning.REPORT_COLUMNS), reason)
        for reason, fields in overrides_by_reason.items()
    ]
    assert_rows_equal(cleaning.rejected_reports(reports_df), expected)
    assert_rows_equal(cleaning.valid_pings(reports_df), [ping(1, sog=None)])


def test_speed_filter_includes_bounds_and_excludes_nulls(spark):
    pings = [
        ping(1, second, sog=sog)
        for second, sog in enumerate([4.99, 5.0, 50.0, 50.01, None])
    ]
    assert run_search_filter(spark, pings, "sog") == [(5.0,), (50.0,)]


def test_period_ends_at_last_whole_second(spark):
    start_ts = datetime(2021, 12, 1)
    end_ts = datetime(2021, 12, 31, 23, 59, 59)
    timestamps = [
        datetime(2021, 11, 30, 23, 59, 59, 999_999),
        start_ts,
        end_ts,
        end_ts.replace(microsecond=500_000),
    ]
    assert run_search_filter(
        spark, [ping(1) | {"ts": ts} for ts in timestamps], "ts"
    ) == [(start_ts,), (end_ts,)]


def test_position_outlier_and_next_ping_are_dropped_regardless_of_time_gap(spark):
    daily_pings = [
        ping(1, day * 86_400, lat)
        for day, lat in enumerate([LAT, DISTANT_LAT, LAT, LAT])
    ]
    assert run_search_filter(spark, daily_pings, "ts") == [
        (ts_at(0),),
        (ts_at(3 * 86_400),),
    ]


def test_duplicate_of_position_outlier_is_kept(spark):
    pings = [
        ping(1, 0),
        ping(1, 10, DISTANT_LAT),
        ping(1, 10, DISTANT_LAT),
        ping(1, 20),
    ]
    assert run_search_filter(spark, pings, "ts", "lat") == [
        (ts_at(0), LAT),
        (ts_at(10), DISTANT_LAT),
    ]


def test_jump_detection_ignores_pings_filtered_by_other_rules(spark):
    pings = [
        ping(1, 0),
        ping(1, 10, DISTANT_LAT, sog=1.0),
        ping(1, 20, DISTANT_LAT, ship_name=None),
        ping(1, 30),
    ]
    assert run_search_filter(spark, pings, "ts") == [(ts_at(0),), (ts_at(30),)]


def test_deduplication_is_independent_of_input_order(spark):
    expected = ping(1, sog=9.0, ship_name="Z")
    duplicates = [
        expected,
        expected | {"ship_name": "a"},
        expected | {"cog": None},
        ping(1, sog=None),
        ping(1, 0, LAT + 1, sog=1.0),
    ]
    for seed in range(3):
        random.Random(seed).shuffle(duplicates)
        assert_rows_equal(
            cleaning.first_per_instant(make_df(spark, duplicates)), [expected]
        )


def test_search_supports_antimeridian_area_and_custom_period(spark):
    settings = Search(
        Area(-17.0, 180.0, 10.0), Period(ts_at(0), ts_at(60)), min_knots=0.3
    )
    inside = [ping(1, 0, -17.0, 179.99, sog=0.3), ping(1, 60, -17.0, -179.99)]
    outside = [ping(2, 0, -17.0, 179.0), ping(3, 61, -17.0, 180.0), ping(4)]
    assert run_search_filter(
        spark, inside + outside, "mmsi", "lon", settings=settings
    ) == [
        (make_mmsi(1), -179.99),
        (make_mmsi(1), 179.99),
    ]


def test_with_steps_preserves_all_rows_of_heavily_duplicated_ping(spark):
    duplicates_df = (
        make_df(spark, [ping(1, 10, DISTANT_LAT)])
        .selectExpr("*", "explode(sequence(1, 250000))")
        .drop("col")
    )
    steps_df = search.with_steps(duplicates_df.union(make_df(spark, [ping(1, 0)])))
    assert_rows_equal(
        steps_df.groupBy("prev_lat").count(),
        [(None, 1), (LAT, 1), (DISTANT_LAT, 249_999)],
    )
