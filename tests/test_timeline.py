"""Time-ordered operations must give the same results regardless of how a key's history is split into time buckets."""

from __future__ import annotations

import random
from itertools import groupby, pairwise
from operator import itemgetter
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keelwatch.operators import ranking, timeline
from tests.support import assert_rows_equal, ts_at, make_df, group_tracks

SCHEMA = "mmsi bigint, ts timestamp_ntz, value bigint"
GAP_S = 600


def make_time_series(seed):
    """Generate weeks of rows for three keys, with many on hour boundaries and many gaps of exactly :data:`GAP_S`."""
    rng, rows = random.Random(seed), []
    for key in range(3):
        seconds = 0
        for _ in range(400):
            seconds += rng.choice([300, 300, 600, 600, 600, 600, 900, 40_500])
            rows.append(
                {
                    "mmsi": key,
                    "ts": ts_at(seconds),
                    "value": rng.choice([1, 1, 1, 1, 2]),
                }
            )
    return rows


def is_within_gap(earlier, later):
    return (later["ts"] - earlier["ts"]).total_seconds() <= GAP_S


@pytest.fixture(scope="module")
def rows():
    return make_time_series(0)


def test_with_neighbours_handles_long_gaps_and_tied_timestamps(spark, rows):
    rows_with_ties = rows + [
        row | {"value": row["value"] + offset}
        for row in rows[::3]
        for offset in (0, 10, 20, 20)
    ]
    expected = []
    for track in group_tracks(sorted(rows_with_ties, key=itemgetter("value"))).values():
        values = [None, *(row["value"] for row in track), None]
        expected += [
            (*row.values(), lag, lead)
            for row, lag, lead in zip(track, values, values[2:])
        ]
    result_df = timeline.with_neighbours(
        make_df(spark, rows_with_ties, SCHEMA),
        ["mmsi"],
        ["value"],
        ["value"],
        [col("value")],
    )
    assert_rows_equal(result_df.drop("stretch"), expected)


def test_previous_value_is_null_beyond_max_gap(spark, rows):
    expected = [
        (*row.values(), prev["value"] if prev and is_within_gap(prev, row) else None)
        for track in group_tracks(rows).values()
        for prev, row in pairwise([None, *track])
    ]
    result_df = timeline.with_recent_previous(
        make_df(spark, rows, SCHEMA), ["mmsi"], ["value"], GAP_S
    )
    assert_rows_equal(result_df.drop("stretch"), expected)


def test_sessions_split_only_when_gap_exceeds_threshold(spark, rows):
    sessions = []
    for track in group_tracks(rows).values():
        for prev, row in pairwise([None, *track]):
            if not (prev and is_within_gap(prev, row)):
                sessions.append([])
            sessions[-1].append(row)
    expected = [
        (
            session[0]["mmsi"],
            session[0]["ts"],
            session[-1]["ts"],
            sum(row["value"] for row in session),
        )
        for session in sessions
    ]
    assert_rows_equal(
        timeline.sessions(
            make_df(spark, rows, SCHEMA), ["mmsi"], GAP_S, {"total": (F.sum, "value")}
        ),
        expected,
    )


def test_runs_are_merged_across_time_buckets(spark, rows):
    runs = [
        list(run)
        for track in group_tracks(rows).values()
        for _, run in groupby(track, itemgetter("value"))
    ]
    bucketed_df = timeline.with_time_bucket(
        timeline.with_neighbours(make_df(spark, rows, SCHEMA), ["mmsi"], ["value"])
    )
    result_df = timeline.aggregate_runs(
        bucketed_df, ["mmsi"], expr("prev_value = value"), {"rows": (F.sum, 1)}
    )
    assert_rows_equal(
        result_df,
        [(run[0]["mmsi"], run[0]["ts"], run[-1]["ts"], len(run)) for run in runs],
    )


def test_as_of_join_matches_latest_fact_at_or_before_row(spark, rows):
    facts = [
        row
        for row in random.Random(1).sample(make_time_series(1), 120)
        if row["mmsi"] > 0
    ]
    facts_by_mmsi = group_tracks(facts)
    expected = [
        (
            *row.values(),
            max(
                (
                    (f["ts"], f["value"])
                    for f in facts_by_mmsi[row["mmsi"]]
                    if f["ts"] <= row["ts"]
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_rows_equal(
        timeline.join_as_of(
            make_df(spark, rows, SCHEMA), make_df(spark, facts, SCHEMA), "mmsi", "fact"
        ),
        expected,
    )


def test_medians_are_exact_regardless_of_value_binning(spark):
    rng = random.Random(2)
    groups = {
        size: [(rng.gauss(0, 1), float(rng.randrange(3))) for _ in range(size)]
        for size in (1, 2, 7, 300)
    }
    df = make_df(
        spark,
        [(size, *row) for size, group in groups.items() for row in group],
        "size int, x double, y double",
    )
    expected = [(size, *map(median_low, zip(*group))) for size, group in groups.items()]
    assert_rows_equal(
        ranking.lower_medians(df, ["size"], ["x", "y"], band_width=0.25), expected
    )
