"""Tests comparing sketches and approximate quantiles with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from keelwatch.operators import traffic
from keelwatch.plans import traffic as plans
from tests.support import make_df, ping, to_records, run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, probability, sorted_values):
    assert (
        bisect_left(sorted_values, estimate - 1e-9) / len(sorted_values)
        <= probability + 0.01
    )
    assert (
        bisect_right(sorted_values, estimate + 1e-9) / len(sorted_values)
        >= probability - 0.01
    )


def test_approx_vessels_per_cell_within_tolerance(spark, data_dir):
    exact = to_sorted_tuples(run_sql(plans.EXACT_VESSELS_PER_CELL_SQL, data_dir))
    estimated = to_sorted_tuples(plans.approx_vessels_per_cell(spark, data_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03, abs=1
    )


def test_high_cardinality_daily_sketches_merge_without_double_counting(spark):
    seed_df = make_df(spark, [ping(0, 0), ping(30_000, 86_400)])
    pings = seed_df.selectExpr(
        "explode(sequence(mmsi, mmsi + 59999)) AS mmsi", "ts", "lat", "lon"
    )
    estimates = traffic.vessel_estimates(traffic.vessel_sketches(pings.union(pings)))
    expected = {"2021-12-13": 60_000, "2021-12-14": 60_000, "all": 90_000}
    assert dict(
        to_sorted_tuples(estimates.select("period", "vessels"))
    ) == pytest.approx(expected, rel=0.03)


def test_approx_passing_distances_within_tolerance(spark, data_dir):
    exact = dict(to_sorted_tuples(run_sql(plans.ALL_PASSING_DISTANCES_SQL, data_dir)))
    for row in to_records(plans.approx_passing_distances(spark, data_dir)):
        distances = exact.pop((row["type_low"], row["type_high"]))
        assert (row["pairs"], row["min_nm"]) == (
            len(distances),
            pytest.approx(distances[0]),
        )
        for column, probability in {
            "p05_nm": 0.05,
            "p25_nm": 0.25,
            "p50_nm": 0.5,
        }.items():
            assert_quantile(row[column], probability, distances)
    assert not exact


def test_approx_reporting_intervals_within_tolerance(spark, data_dir):
    exact = dict(to_sorted_tuples(run_sql(plans.ALL_REPORTING_INTERVALS_SQL, data_dir)))
    for row in to_records(plans.approx_reporting_intervals(spark, data_dir)):
        intervals = exact.pop((row["cell_lat"], row["cell_lon"]))
        assert (row["intervals"], row["max_s"]) == (len(intervals), intervals[-1])
        assert_quantile(row["p50_s"], 0.5, intervals)
        assert_quantile(row["p90_s"], 0.9, intervals)
    assert not exact
