"""Cluster vessels by contact, adjacent grid cells into anchorages, and points into hotspots by density."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from keelwatch.config import STILL_KNOTS
from keelwatch.functions.clock import HOUR_S, time_slot
from keelwatch.functions.geo import EARTH_RADIUS_NM, grid_cell, haversine_nm
from keelwatch.operators.components import connected_components
from keelwatch.operators.joins import prepare_aggregate_for_join, tiled_join
from keelwatch.operators.proximity import CUBE_KEYS, with_cube, join_nearby
from keelwatch.operators.ranking import with_cumulative_weight
from keelwatch.sources.scratch import materialize

_NODES_PER_CELL_ROW = 2**32


def contact_groups(contacts: DataFrame) -> DataFrame:
    """Group vessels by connected component of the contact graph, using the lowest ``mmsi`` as the group ID."""
    edges = materialize(contacts.select("mmsi_a", "mmsi_b").distinct())
    members = connected_components(edges).withColumnRenamed("node", "mmsi")
    groups = members.groupBy("component").agg(
        F.min("mmsi").alias("group_id"), count("*").alias("group_size")
    )
    partner_counts = (
        edges.select(explode(array("mmsi_a", "mmsi_b")).alias("mmsi"))
        .groupBy("mmsi")
        .count()
    )
    grouped = members.join(prepare_aggregate_for_join(groups), "component").join(
        partner_counts, "mmsi"
    )
    return grouped.select(
        "mmsi", "group_id", "group_size", col("count").alias("partners")
    )


def anchorages(
    fixes: DataFrame, cell_deg: float = 0.005, min_vessels: int = 2
) -> DataFrame:
    """Return cells with at least ``min_vessels`` stationary vessels, each with its cluster's lowest cell and size."""
    cells = materialize(
        fixes.filter(col("sog") < STILL_KNOTS)
        .withColumns(grid_cell(cell_deg=cell_deg))
        .groupBy("cell_lat", "cell_lon")
        .agg(count_distinct("mmsi").alias("vessels"))
        .filter(col("vessels") >= min_vessels)
        .withColumn("node", col("cell_lat") * _NODES_PER_CELL_ROW + col("cell_lon"))
    )
    # Node ID offsets for the cell itself, its eastern neighbour and its three northern neighbours.
    offsets = [
        0,
        1,
        _NODES_PER_CELL_ROW - 1,
        _NODES_PER_CELL_ROW,
        _NODES_PER_CELL_ROW + 1,
    ]
    neighbour = explode(array(*(col("node") + offset for offset in offsets)))
    edges = cells.select(col("node").alias("origin"), neighbour.alias("node")).join(
        cells, "node", "semi"
    )
    labelled = cells.join(connected_components(edges), "node")
    root = F.min(struct("cell_lat", "cell_lon"))
    clusters = labelled.groupBy("component").agg(
        root["cell_lat"].alias("root_cell_lat"),
        root["cell_lon"].alias("root_cell_lon"),
        count("*").alias("anchorage_cells"),
    )
    return labelled.join(prepare_aggregate_for_join(clusters), "component").drop(
        "node", "component"
    )


def hotspots(
    points: DataFrame, ties: Sequence[str], radius_nm: float = 1.0, min_points: int = 4
) -> DataFrame:
    """Cluster points (``ts``, ``lat``, ``lon``) with DBSCAN, adding ``role`` and ``hotspot`` columns.

    Hotspots are numbered by their first core point, ordered by ``ts`` and ``ties``. A border point
    is assigned to the lowest-numbered hotspot with a core point within ``radius_nm``.

    Pairs within a dense cube are never enumerated. All points in a small enough cube are neighbours, so
    a cube with at least ``min_points`` contains only core points and collapses to one node, with one
    representative point for the neighbour search (Gan and Tao, "DBSCAN Revisited", 2015). Every other
    point is its own node.
    """
    nodes = materialize(_assign_graph_nodes(points, radius_nm, min_points))
    positions = nodes.select("_point", "node", "_dense", "lat", "lon")
    representatives = positions.filter(col("_point") == col("node"))
    pairs = materialize(
        join_nearby(representatives, positions, 2 * radius_nm).drop(
            "lat_a", "lon_a", "_point_a", "_point_b"
        )
    )
    neighbours = (
        pairs.filter(col("distance_nm") <= radius_nm)
        .groupBy("node_a", "node_b")
        .count()
    )

    neighbour_counts = neighbours.groupBy("node_a").agg(F.sum("count").alias("points"))
    core_nodes = neighbour_counts.filter(col("points") >= min_points).select("node_a")
    core_edges = neighbours.join(core_nodes, "node_a", "semi").join(
        core_nodes.toDF("node_b"), "node_b", "semi"
    )
    clusters = connected_components(core_edges.drop("count"))
    missing_edges = materialize(_link_dense_cubes(pairs, clusters, radius_nm))
    if not missing_edges.isEmpty():
        clusters = connected_components(clusters.union(missing_edges))

    first_cores = (
        nodes.join(clusters, "node")
        .groupBy("component")
        .agg(F.min(struct("ts", *ties)).alias("first"))
    )
    cluster_ranks = with_cumulative_weight(
        first_cores, [], time_slot("first.ts", HOUR_S), ["first"], lit(1)
    )
    ranked_cores = clusters.join(cluster_ranks, "component").select(
        col("node").alias("node_b"), "weight_before"
    )
    assignments = (
        neighbours.join(ranked_cores, "node_b")
        .groupBy(col("node_a").alias("node"))
        .agg(
            when(bool_or(col("node_a") == col("node_b")), "core")
            .otherwise("border")
            .alias("role"),
            (F.min("weight_before") + 1).alias("hotspot"),
        )
    )
    labelled = nodes.join(
        prepare_aggregate_for_join(assignments), "node", "left"
    ).fillna("noise", ["role"])
    return labelled.select(*points.columns, "role", "hotspot")


def _assign_graph_nodes(
    points: DataFrame, radius_nm: float, min_points: int
) -> DataFrame:
    chord_nm = 2 * EARTH_RADIUS_NM * math.sin(radius_nm / (2 * EARTH_RADIUS_NM))
    side_nm = chord_nm / math.sqrt(3) * (1 - 1e-6)
    indexed = materialize(
        with_cube(points, side_nm).withColumn("_point", monotonically_increasing_id())
    )
    cubes = indexed.groupBy(*CUBE_KEYS).agg(
        F.min("_point").alias("_scout"), (count("*") >= min_points).alias("_dense")
    )
    node = when(col("_dense"), col("_scout")).otherwise(col("_point"))
    joined = indexed.join(prepare_aggregate_for_join(cubes), list(CUBE_KEYS))
    return joined.select(*points.columns, "_point", "_dense", node.alias("node"))


def _link_dense_cubes(
    nearby_pairs: DataFrame, clusters: DataFrame, radius_nm: float
) -> DataFrame:
    """Find edges the representatives missed by comparing the points of nearby dense cubes in different clusters."""
    candidates = (
        nearby_pairs.filter(col("_dense_a") & col("_dense_b"))
        .join(clusters.toDF("node_a", "cluster_a"), "node_a")
        .join(clusters.toDF("node_b", "cluster_b"), "node_b")
        .filter(col("cluster_a") != col("cluster_b"))
        .selectExpr("node_b AS node", "node_a AS faces", "lat_b AS lat", "lon_b AS lon")
        .distinct()
    )
    candidates = materialize(candidates)
    left = candidates.filter("node < faces")
    right = candidates.filter("node > faces").toDF("faces", "node", "lat", "lon")
    point_pairs = tiled_join(left, right, ["node", "faces"])
    close_pairs = point_pairs.filter(
        haversine_nm("lat_a", "lon_a", "lat_b", "lon_b") <= radius_nm
    )
    return close_pairs.select("node", "faces").distinct()
