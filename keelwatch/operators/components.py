"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from keelwatch.operators.batches import Arrays, find_chain_roots, map_groups
from keelwatch.sources.scratch import materialize, stored_result

MAX_EDGES_PER_TASK = 1_000_000


@stored_result
def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its connected ``component``.

    A component is identified by one of its node IDs. A node with only a self-loop forms its own
    component.

    Each iteration merges every node into its neighbour with the lowest random priority. That removes at
    least a quarter of the connected nodes on average, regardless of path length (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). High-degree nodes are
    safe, because an iteration only aggregates and joins to unique keys. Iteration stops once the
    contracted graph has at most ``task_edges`` edges, and a single task labels the remaining nodes.
    """
    edges = _deduplicate_edges(edges.toDF("one", "other"))
    node_mappings: list[DataFrame] = []
    while not node_mappings or edges.count() > task_edges:
        node_mappings.append(
            materialize(_min_priority_neighbours(edges, seed=len(node_mappings)))
        )
        edges = _contract_edges(edges, node_mappings[-1])

    remaining_edges = edges.withColumn("graph", lit(0))
    labels = map_groups(
        remaining_edges, ["graph"], [], _label_nodes, "node bigint, component bigint"
    )
    for node_mapping in reversed(node_mappings):
        parent_labels = (
            labels if node_mapping is node_mappings[-1] else materialize(labels)
        )
        propagated = node_mapping.join(
            parent_labels.toDF("_into", "component"), "_into", "left"
        )
        labels = propagated.selectExpr(
            "node", "coalesce(component, _into) AS component"
        )
    return labels


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their merged nodes, dropping self-loops and duplicates."""
    for endpoint in ("one", "other"):
        edges = (
            edges.join(node_mapping.toDF(endpoint, "_into"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("_into", endpoint)
        )
    return _deduplicate_edges(edges.filter("one <> other"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize(undirected.distinct())


def _min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node among itself and its neighbours."""
    first_is_min = xxhash64("one", lit(seed)) <= xxhash64("other", lit(seed))
    min_endpoint = when(first_is_min, col("one")).otherwise(col("other"))
    return (
        edges.select(
            explode(array("one", "other")).alias("node"), min_endpoint.alias("_into")
        )
        .groupBy("node")
        .agg(min_by("_into", xxhash64("_into", lit(seed))).alias("_into"))
    )


def _label_nodes(edges: Arrays, _: np.ndarray) -> Arrays:
    nodes, endpoints = np.unique(
        np.concatenate([edges["one"], edges["other"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        roots = find_chain_roots(roots)
        endpoints = roots[endpoints]
    return {"node": nodes, "component": nodes[roots]}
