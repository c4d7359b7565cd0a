"""Connected components and DBSCAN clusters match pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import collect_list, sort_array

from keelwatch.operators.clustering import hotspots
from keelwatch.operators.components import connected_components
from tests.support import (
    LAT,
    LON,
    assert_rows_equal,
    make_df,
    ping_distance_nm,
    ping,
    destination_point,
)


def find_components(edges):
    """Return each connected component as a sorted list of nodes, ordered by minimum node."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    while neighbours:
        visited, frontier = set(), {min(neighbours)}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - visited
        components.append(sorted(visited))
    return components


@pytest.mark.parametrize("task_edges", [40, 1_000_000], ids=["contracted", "small"])
def test_components_of_chain_star_and_random_graphs(spark, task_edges):
    rng = random.Random(0)
    chain_edges = list(pairwise(range(500)))
    star_edges = [(-1, -leaf) for leaf in range(2, 300)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(150)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges + [(2**62, 2**62)]
    labels_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), task_edges
    )
    result_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(result_df, zip(find_components(edges)))


@pytest.mark.parametrize("centre", [(LAT, LON), (70.0, 180.0)])
def test_hotspots_match_reference_dbscan(spark, centre):
    rng = random.Random(3)

    def sample_position(origin, radius_nm):
        return destination_point(
            *origin, rng.uniform(0, 360), radius_nm * rng.random() ** 0.5
        )

    cluster_centres = [sample_position(centre, 7.0) for _ in range(40)]
    positions = [
        sample_position(origin, 0.2)
        for origin in cluster_centres
        for _ in range(rng.randrange(1, 12))
    ]
    positions += [sample_position(centre, 10.0) for _ in range(60)] + [
        cluster_centres[0]
    ] * 30
    points = [
        ping(i, i * 500, *position)
        for i, position in enumerate(rng.sample(positions, len(positions)))
    ]

    neighbours = [
        {i for i, other in enumerate(points) if ping_distance_nm(point, other) <= 1}
        for point in points
    ]
    cores = {i for i, neighbourhood in enumerate(neighbours) if len(neighbourhood) >= 4}
    clusters = find_components(
        (core, other) for core in cores for other in neighbours[core] & cores
    )
    cluster_id_by_core = {
        core: cluster_id
        for cluster_id, cluster in enumerate(clusters, start=1)
        for core in cluster
    }
    expected = []
    for i, point in enumerate(points):
        cluster_id = min(
            (cluster_id_by_core[core] for core in neighbours[i] & cores), default=None
        )
        expected.append(
            (
                point["mmsi"],
                "core" if i in cores else "border" if cluster_id else "noise",
                cluster_id,
            )
        )

    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_rows_equal(
        hotspots(make_df(spark, points), ties=["mmsi"]).select(
            "mmsi", "role", "hotspot"
        ),
        expected,
    )
