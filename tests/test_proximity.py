"""Tests comparing distance joins and closest pairs with brute force, including coordinate boundaries and skew."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import partial
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from keelwatch.operators import closest, joins, nearest, proximity
from tests.support import (
    LAT,
    LON,
    assert_rows_equal,
    ts_at,
    make_df,
    ping_distance_nm,
    ping,
    get_physical_plan,
    group_tracks,
    destination_point,
    make_mmsi,
)

PLACES = {
    "baltic": (LAT, LON),
    "null island": (0.0, 0.0),
    "180th meridian": (-40.0, 180.0),
    "pole": (89.999, 0.0),
}
PAIR_COLUMNS = ("distance_nm", "event_ts", "mmsi_a", "mmsi_b")


def make_random_pings(centre, radius_nm, num_vessels, instants=(0,)):
    rng = random.Random(num_vessels)
    return [
        ping(
            vessel_id,
            seconds,
            *destination_point(
                *centre, rng.uniform(0, 360), radius_nm * math.sqrt(rng.random())
            ),
        )
        for vessel_id, seconds in product(range(num_vessels), instants)
    ]


def brute_force_pairs(pings, predicate=lambda a, b: True):
    """Return same-timestamp vessel pairs matching ``predicate`` as :data:`PAIR_COLUMNS` tuples, closest first."""
    return sorted(
        (ping_distance_nm(a, b), ts, *sorted([a["mmsi"], b["mmsi"]]))
        for ts, pings_at_ts in group_tracks(pings, key="ts").items()
        for a, b in combinations(pings_at_ts, 2)
        if predicate(a, b)
    )


def in_adjacent_cells(a, b):
    row_offset, col_offset = (
        math.floor(a[axis] / 0.15) - math.floor(b[axis] / 0.15)
        for axis in ("lat", "lon")
    )
    return abs(row_offset) <= 1 and abs(col_offset) in (0, 1, 2399)


def closest_per_vessel_pair(pairs):
    return sorted({pair[2:]: pair for pair in reversed(pairs)}.values())


@pytest.mark.parametrize("place", PLACES.values(), ids=PLACES)
def test_each_pair_within_radius_is_returned_once(spark, place):
    pings = make_random_pings(place, 1.0, 150, instants=(0, 0.5))
    expected = [pair for pair in brute_force_pairs(pings) if pair[0] <= 0.1]
    assert len(expected) > 100
    assert_rows_equal(
        proximity.pairs_within(make_df(spark, pings), 0.1).select(*PAIR_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(
    "join",
    [joins.lookup_join, partial(joins.lookup_join, max_rows=0)],
    ids=["small", "large"],
)
def test_time_range_join_bounds_are_inclusive(spark, join):
    pings = make_random_pings(
        PLACES["180th meridian"], 0.3, 8, instants=range(0, 200, 5)
    )
    expected = [
        (a["mmsi"], a["ts"], b["mmsi"], b["ts"])
        for a, b in product(pings, pings)
        if -5 <= (b["ts"] - a["ts"]).total_seconds() <= 10
        and ping_distance_nm(a, b) <= 0.1
    ]
    df = make_df(spark, pings)
    joined = proximity.join_nearby_in_time(
        df, df, 0.1, before_s=5, after_s=10, join=join
    )
    assert_rows_equal(joined.select("mmsi_a", "ts_a", "mmsi_b", "ts_b"), expected)


def test_pings_within_time_window_are_paired_once(spark):
    pings = make_random_pings(PLACES["pole"], 0.3, 8, instants=range(0, 200, 5))
    expected = [
        (a["mmsi"], a["ts"], b["mmsi"], b["ts"])
        for a, b in combinations(pings, 2)
        if a["mmsi"] < b["mmsi"]
        and abs(b["ts"] - a["ts"]).total_seconds() <= 10
        and ping_distance_nm(a, b) <= 0.1
    ]
    pairs = proximity.pairs_nearby_in_time(make_df(spark, pings), 0.1, within_s=10)
    assert_rows_equal(pairs.select("mmsi_a", "ts_a", "mmsi_b", "ts_b"), expected)


@pytest.mark.parametrize("with_itself", [True, False])
def test_tiled_join_is_exact_and_spreads_skewed_key_across_partitions(
    spark, with_itself
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left = session.range(1500).selectExpr("IF(id < 1000, 0, id) AS key", "id")
    joined = joins.tiled_join(
        left, left if with_itself else left.filter("id >= 0"), ["key"], tile_rows=128
    )
    assert joined.count() == joined.distinct().count() == 1000 * 1000 + 500
    max_partition_rows = (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 1000 * 1000 / 3


def test_broadcast_if_small_respects_row_threshold(spark):
    large_df = spark.range(1000)
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(joins.broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(joins.broadcast_if_small(lookup_df, max_rows=9), "id")
    )


@pytest.mark.parametrize("place", ["baltic", "null island", "180th meridian"])
def test_candidates_are_pairs_in_adjacent_cells(spark, place):
    pings = make_random_pings(PLACES[place], 50.0, 100, instants=(0, 60))
    expected = brute_force_pairs(pings, in_adjacent_cells)
    df = make_df(spark, pings)
    assert_rows_equal(closest.candidate_pairs(df).select(*PAIR_COLUMNS), expected)
    assert_rows_equal(
        closest.count_candidate_pairs(df, col("event_ts")),
        Counter(pair[1] for pair in expected).items(),
    )


@pytest.mark.parametrize("vessels", [12, 300])
def test_closest_pairs_match_brute_force(spark, vessels):
    pings = make_random_pings(PLACES["baltic"], 20.0, vessels, instants=(0, 60, 120))
    expected = closest_per_vessel_pair(brute_force_pairs(pings, in_adjacent_cells))
    df = make_df(spark, pings)
    assert_rows_equal(closest.closest_approach(df).select(*PAIR_COLUMNS), expected[:1])
    ranked = [(rank, *pair) for rank, pair in enumerate(expected[:20], start=1)]
    assert_rows_equal(
        closest.top_closest_pairs(df, 20).select("rank", *PAIR_COLUMNS), ranked
    )


def test_returns_closest_pair_per_group(spark):
    groups = [
        make_random_pings(PLACES["pole"], 3.0, 200),
        make_random_pings(PLACES["baltic"], 2.0, 2),
        [ping(n) for n in range(99)],
    ]
    out_of_range_pair = [ping(1), ping(2, lat=LAT + 0.09)]
    rows = [
        row | {"area": area_id}
        for area_id, pings in enumerate([*groups, out_of_range_pair])
        for row in pings
    ]
    schema = "area int, mmsi bigint, ts timestamp_ntz, lat double, lon double"
    actual = closest.closest_per_group(
        make_df(spark, rows, schema), ["area"], within_nm=5.0
    )
    assert_rows_equal(
        actual.select("area", *PAIR_COLUMNS),
        [
            (area_id, *brute_force_pairs(pings)[0])
            for area_id, pings in enumerate(groups)
        ],
    )


def test_candidates_are_selected_by_cell_adjacency_not_distance(spark):
    diagonal_pair = [ping(1, 0, 55.06, 14.11), ping(2, 0, 55.34, 14.39)]
    closer_non_adjacent_pair = [ping(3, 9, 55.1, 14.249), ping(4, 9, 55.1, 14.401)]
    actual = closest.closest_approach(
        make_df(spark, diagonal_pair + closer_non_adjacent_pair)
    )
    assert_rows_equal(actual.select(*PAIR_COLUMNS), brute_force_pairs(diagonal_pair))
    assert closest.closest_approach(make_df(spark, closer_non_adjacent_pair)).isEmpty()


def test_colocated_vessels_use_tie_breaking_without_enumerating_all_pairs(spark):
    colocated_df = make_df(spark, [ping(0, 60), ping(0, 0)]).selectExpr(
        "explode(sequence(mmsi, mmsi + 99999)) AS mmsi", "ts", "lat", "lon"
    )
    assert_rows_equal(
        closest.closest_approach(colocated_df).select(*PAIR_COLUMNS),
        [(0.0, ts_at(0), make_mmsi(0), make_mmsi(1))],
    )
    neighbour_counts = (
        nearest.nearest_vessels(colocated_df).groupBy("other_mmsi").count()
    )
    assert_rows_equal(
        neighbour_counts,
        [
            *((make_mmsi(vessel_id), 2 * 99_999) for vessel_id in range(3)),
            (make_mmsi(3), 2 * 3),
        ],
    )


def test_nearest_vessels_match_brute_force_in_dense_and_sparse_areas(spark):
    dense_pings = make_random_pings(PLACES["baltic"], 0.5, 700)
    pings = dense_pings + [
        row | {"mmsi": row["mmsi"] + 1000}
        for row in make_random_pings(PLACES["baltic"], 25.0, 60)
    ]
    expected = []
    for query_ping in pings:
        neighbours = sorted(
            (ping_distance_nm(query_ping, other), other["mmsi"])
            for other in pings
            if other is not query_ping
        )
        expected += [
            (query_ping["mmsi"], ts_at(0), rank, mmsi, nm)
            for rank, (nm, mmsi) in enumerate(neighbours[:3], 1)
            if nm <= 5
        ]
    assert_rows_equal(nearest.nearest_vessels(make_df(spark, pings)), expected)
