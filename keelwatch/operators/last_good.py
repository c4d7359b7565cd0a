"""A jump filter that compares each fix with the last accepted one, so the fix after an outlier is kept.

Each result depends on the previous one, but a vessel's full history is never processed in a single task. The
only state carried into a time bucket (``stretch``) is the last fix accepted before it, and that fix matters
only if it falls in the last minutes before the bucket. The filter therefore runs in three steps:

1. For each vessel and bucket, compute the state transitions from each possible incoming fix to the outgoing fix.
2. Propagate the state across buckets using these transitions, usually one per bucket.
3. Flag the fixes in each bucket, starting from its actual incoming fix.
"""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from keelwatch.config import JUMP_NM, LEG_GAP_S
from keelwatch.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    add_seconds_sql,
    slots_spanned,
    time_slot,
)
from keelwatch.functions.geo import EARTH_RADIUS_NM
from keelwatch.operators.batches import (
    Arrays,
    find_chain_roots,
    distance_nm,
    group_end_indices,
    map_groups,
)
from keelwatch.sources.scratch import materialize

_FIX_SCHEMA = "micros bigint, lat double, lon double"


def flag_accepted_fixes(
    fixes: DataFrame,
    jump_nm: float = JUMP_NM,
    reference_ttl_s: float = LEG_GAP_S,
    stretch_s: int = 4 * HOUR_S,
) -> DataFrame:
    """Mark each fix ``accepted`` unless it is over ``jump_nm`` from its reference, the last accepted fix.

    A reference expires after ``reference_ttl_s``, so a bad first fix cannot cause all later fixes to be rejected.
    """
    thresholds = {
        "jump_nm": jump_nm,
        "forget_micros": reference_ttl_s * MICROS_PER_SECOND,
    }
    bucket_keys = ["mmsi", "stretch"]
    fixes = materialize(fixes.select("mmsi", "ts", "lat", "lon")).withColumns(
        {"micros": epoch_micros("ts"), "own_stretch": time_slot("ts", stretch_s)}
    )

    affected_buckets = slots_spanned(
        "ts", add_seconds_sql("ts", reference_ttl_s), stretch_s
    )
    transitions = map_groups(
        fixes.withColumn("stretch", explode(affected_buckets)).drop("ts"),
        bucket_keys,
        ["micros"],
        partial(_compute_state_transitions, **thresholds),
        f"mmsi bigint, stretch bigint, inherited bigint, {_FIX_SCHEMA}",
    )
    incoming_fixes = map_groups(
        transitions,
        ["mmsi"],
        ["stretch", "inherited"],
        _propagate_state,
        f"mmsi bigint, stretch bigint, {_FIX_SCHEMA}",
    )
    bucketed_fixes = fixes.withColumn("stretch", col("own_stretch")).drop("ts")
    flagged_fixes = map_groups(
        bucketed_fixes.unionByName(
            incoming_fixes.withColumn("own_stretch", col("stretch") - 1)
        ),
        bucket_keys,
        ["micros"],
        partial(_mark_accepted_chain, **thresholds),
        "mmsi bigint, micros bigint, accepted boolean, reference bigint, step_nm double",
    )
    return flagged_fixes.select(
        "mmsi",
        from_epoch_micros("micros").alias("ts"),
        "accepted",
        from_epoch_micros("reference").alias("reference_ts"),
        "step_nm",
    )


def _next_accepted(
    rows: Arrays, opens_group: np.ndarray, jump_nm: float, forget_micros: float
) -> np.ndarray:
    """With each row as the reference, return the index of the bucket's next accepted fix, or its own if none."""
    micros = rows["micros"]
    lat = rows["lat"]
    lon = rows["lon"]
    row_idx = np.arange(len(micros))
    group_end = group_end_indices(opens_group)
    in_bucket_idx = np.append(
        np.flatnonzero(rows["stretch"] == rows["own_stretch"]), len(micros)
    )
    next_idx = in_bucket_idx[np.searchsorted(in_bucket_idx, row_idx, side="right")]

    expiry_micros = int(forget_micros) + 1
    elapsed = np.cumsum(
        np.where(
            opens_group,
            expiry_micros,
            np.minimum(np.diff(micros, prepend=0), expiry_micros),
        )
    )
    expiry_idx = np.searchsorted(elapsed, elapsed + expiry_micros)
    active_idx = row_idx[next_idx < expiry_idx]
    candidate_idx = next_idx[active_idx]
    jump_idx = active_idx[
        distance_nm(
            lat[active_idx], lon[active_idx], lat[candidate_idx], lon[candidate_idx]
        )
        > jump_nm
    ]
    if jump_idx.size:
        next_idx[jump_idx] = _first_nearby(
            lat, lon, jump_idx, next_idx[jump_idx], expiry_idx[jump_idx], jump_nm
        )
    return np.where(next_idx < group_end, next_idx, row_idx)


def _first_nearby(
    lat: np.ndarray,
    lon: np.ndarray,
    origins: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    within_nm: float,
) -> np.ndarray:
    """For each origin, return the first row index in ``[start, stop)`` within ``within_nm``, or ``stop`` if none.

    Only rows in the eight cubes around an origin are candidates. Unmatched origins are all far from each
    other, so few of them check the same row, and the cost is linear however scattered the rows are.
    """
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    unit_xyz = np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
    grid_coords = unit_xyz * EARTH_RADIUS_NM / (2 * within_nm + 0.01)
    axis_strides = 1 << np.array([0, 21, 42])
    cubes, cube_idx = np.unique(
        np.floor(grid_coords).astype(np.int64) @ axis_strides, return_inverse=True
    )
    spatial_index = np.append(
        np.sort(cube_idx * len(lat) + np.arange(len(lat))), np.iinfo(np.int64).max
    )

    first_match = stops.copy()
    min_cubes = np.floor(grid_coords[origins] - 0.5).astype(np.int64) @ axis_strides
    nearby_cubes = (
        min_cubes[:, None] + np.array(list(product((0, 1), repeat=3))) @ axis_strides
    ).ravel()
    occupied = np.flatnonzero(np.isin(nearby_cubes, cubes))
    query_idx = occupied // 8
    cube_offset = np.searchsorted(cubes, nearby_cubes[occupied]) * len(lat)
    cursor = np.searchsorted(spatial_index, cube_offset + starts[query_idx])
    while (
        is_active := spatial_index[cursor] - cube_offset < first_match[query_idx]
    ).any():
        query_idx = query_idx[is_active]
        cube_offset = cube_offset[is_active]
        cursor = cursor[is_active]
        origin_idx = origins[query_idx]
        candidate_idx = spatial_index[cursor] - cube_offset
        is_nearby = (
            distance_nm(
                lat[origin_idx], lon[origin_idx], lat[candidate_idx], lon[candidate_idx]
            )
            <= within_nm
        )
        np.minimum.at(first_match, query_idx[is_nearby], candidate_idx[is_nearby])
        cursor += 1
    return first_match


def _compute_state_transitions(
    rows: Arrays, opens_group: np.ndarray, jump_nm: float, forget_micros: float
) -> Arrays:
    """Return each bucket's default outgoing fix (first fix accepted) and overrides for incoming fixes that change it."""
    outgoing_idx = find_chain_roots(
        _next_accepted(rows, opens_group, jump_nm, forget_micros)
    )
    in_bucket = rows["stretch"] == rows["own_stretch"]
    is_first_in_bucket = in_bucket & (opens_group | ~np.roll(in_bucket, 1))
    group = np.cumsum(opens_group) - 1
    default_idx = np.full(group[-1] + 1, -1)
    default_idx[group[is_first_in_bucket]] = outgoing_idx[is_first_in_bucket]
    selected = is_first_in_bucket | (
        ~in_bucket & (default_idx[group] >= 0) & (outgoing_idx != default_idx[group])
    )
    keys = {
        "mmsi": rows["mmsi"][selected],
        "stretch": rows["stretch"][selected],
        "inherited": rows["micros"][selected],
    }
    return keys | {
        name: rows[name][outgoing_idx[selected]] for name in ("micros", "lat", "lon")
    }


def _propagate_state(rows: Arrays, opens_vessel: np.ndarray) -> Arrays:
    """Return the incoming fix for each bucket after a vessel's first. A bucket's default transition sorts last."""
    starts = np.flatnonzero(
        opens_vessel | (rows["stretch"] != np.roll(rows["stretch"], 1))
    )
    selected_idx = np.append(starts[1:], len(opens_vessel)) - 1
    later_buckets = np.flatnonzero(~opens_vessel[starts])
    for bucket in later_buckets[selected_idx[later_buckets] > starts[later_buckets]]:
        incoming_micros = rows["inherited"][starts[bucket] : selected_idx[bucket]]
        for match in np.flatnonzero(
            incoming_micros == rows["micros"][selected_idx[bucket - 1]]
        ):
            selected_idx[bucket] = starts[bucket] + match
    bucket_keys = {
        name: rows[name][starts[later_buckets]] for name in ("mmsi", "stretch")
    }
    return bucket_keys | {
        name: rows[name][selected_idx[later_buckets - 1]]
        for name in ("micros", "lat", "lon")
    }


def _mark_accepted_chain(
    rows: Arrays, opens_group: np.ndarray, jump_nm: float, forget_micros: float
) -> Arrays:
    """Mark the chain of accepted fixes starting at each group's first row, using pointer doubling."""
    successor_idx = _next_accepted(rows, opens_group, jump_nm, forget_micros)
    accepted = opens_group.copy()
    while not accepted[reached_idx := successor_idx[accepted]].all():
        accepted[reached_idx] = True
        successor_idx = successor_idx[successor_idx]

    fix_idx = np.flatnonzero(rows["stretch"] == rows["own_stretch"])
    last_accepted = np.maximum.accumulate(
        np.where(accepted, np.arange(len(accepted)), 0)
    )
    ref_idx = last_accepted[fix_idx - 1]
    is_first = opens_group[fix_idx]
    step_nm = distance_nm(
        rows["lat"][ref_idx],
        rows["lon"][ref_idx],
        rows["lat"][fix_idx],
        rows["lon"][fix_idx],
    )
    return {
        "mmsi": rows["mmsi"][fix_idx],
        "micros": rows["micros"][fix_idx],
        "accepted": accepted[fix_idx],
        "reference": np.ma.array(rows["micros"][ref_idx], mask=is_first),
        "step_nm": np.ma.array(step_nm, mask=is_first),
    }
