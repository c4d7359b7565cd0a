"""Find each vessel's nearest neighbours while avoiding quadratic cost in dense traffic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from keelwatch.config import VICINITY_NM
from keelwatch.operators.closest import limit_vessels_per_position
from keelwatch.operators.proximity import (
    CUBE_KEYS,
    RADII_PER_CUBE,
    with_cube,
    join_nearby,
)
from keelwatch.sources.scratch import materialize

_DENSE_CUBE_THRESHOLD = 256
_RADIUS_GROWTH_FACTOR = 4
_SMALLEST_RADIUS_NM = 1e-6


def nearest_vessels(
    pings: DataFrame, k: int = 3, within_nm: float = VICINITY_NM
) -> DataFrame:
    """Return the ``k`` nearest other vessels within the radius at the timestamp of each materialized search ping.

    In dense traffic the search starts with a smaller radius, and only pings with fewer than ``k``
    neighbours are retried with the next larger one. Those pings are locally isolated, so few of
    them occur in dense areas.
    """
    pending = pings.select("mmsi", "ts", "lat", "lon")
    targets, radii = pending, [within_nm]
    if _is_too_dense(pending, within_nm, k):
        targets = materialize(limit_vessels_per_position(pending, k + 1))
        while radii[0] > _SMALLEST_RADIUS_NM and _is_too_dense(targets, radii[0], k):
            radii.insert(0, radii[0] / _RADIUS_GROWTH_FACTOR)

    results = []
    for radius_nm in radii[:-1]:
        neighbours = materialize(_nearest_within(pending, targets, k, radius_nm))
        completed_keys = neighbours.filter(f"rank = {k}").select("ts", "mmsi")
        results.append(neighbours.join(completed_keys, ["ts", "mmsi"], "semi"))
        pending = materialize(pending.join(completed_keys, ["ts", "mmsi"], "anti"))
    return reduce(
        DataFrame.unionByName, results, _nearest_within(pending, targets, k, within_nm)
    )


def _is_too_dense(pings: DataFrame, radius_nm: float, k: int) -> bool:
    """Return whether a join at this radius would produce too many candidates per ping on average."""
    cube_counts = (
        with_cube(pings, radius_nm * RADII_PER_CUBE).groupBy("ts", *CUBE_KEYS).count()
    )
    avg_candidates = cube_counts.selectExpr(
        "try_divide(sum(pow(count, 2)), sum(count))"
    ).first()[0]
    return (avg_candidates or 0) > max(_DENSE_CUBE_THRESHOLD, k + 1)


def _nearest_within(
    pings: DataFrame, targets: DataFrame, k: int, radius_nm: float
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("ts", "mmsi_a").orderBy("distance_nm", "mmsi_b")
    )
    return (
        join_nearby(pings, targets, radius_nm, on=["ts"])
        .filter("mmsi_a <> mmsi_b")
        .withColumn("rank", rank)
        .filter(f"rank <= {k}")
        .selectExpr(
            "mmsi_a AS mmsi", "ts", "rank", "mmsi_b AS other_mmsi", "distance_nm"
        )
    )
