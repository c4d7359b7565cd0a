"""Simplify tracks so that interpolating in time recovers every dropped position within a tolerance.

This is Douglas-Peucker with the time-synchronised distance (Meratnia and de By, "Spatiotemporal
Compression Techniques for Moving Point Objects", 2004).
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, struct, when

from keelwatch.config import VOYAGE_GAP_S
from keelwatch.functions.clock import (
    epoch_micros,
    from_epoch_micros,
    add_seconds_sql,
    time_slot,
)
from keelwatch.functions.geo import haversine_nm, wrap_longitude
from keelwatch.operators.batches import Arrays, distance_nm, map_groups
from keelwatch.operators.joins import broadcast_if_small, prepare_aggregate_for_join
from keelwatch.sources.scratch import materialize

MAX_FIXES_PER_TASK = 100_000

# A span covers the fixes from one retained fix to the next. It is keyed by the timestamp of its first fix.
_SPAN_KEYS = ["mmsi", "span"]
_FIX_COLUMNS = ["micros", "lat", "lon"]


def simplify(
    fixes: DataFrame,
    tolerance_nm: float = 0.05,
    gap_s: float = VOYAGE_GAP_S,
    task_fixes: int = MAX_FIXES_PER_TASK,
) -> DataFrame:
    """Return each voyage's endpoints and the fixes needed to keep the interpolation error within tolerance.

    Spans with more than ``task_fixes`` fixes are split in Spark; each shorter span is simplified in a single task.
    """
    tolerance_nm *= 1 - 1e-9
    fixes = materialize(fixes.select("mmsi", "ts", "lat", "lon")).withColumn(
        "_slot", time_slot("ts", gap_s)
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("_slot")
    continues_voyage = lag("last_ts").over(vessel_window) >= expr(
        add_seconds_sql("first_ts", -gap_s)
    )
    slots = materialize(
        fixes.groupBy("mmsi", "_slot")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("fixes"),
        )
        .withColumn(
            "span", when(continues_voyage, None).otherwise(epoch_micros("first_ts"))
        )
        .withColumn("span", F.max("span").over(vessel_window))
        .select(
            *_SPAN_KEYS,
            "_slot",
            (F.sum("fixes").over(Window.partitionBy(*_SPAN_KEYS)) > task_fixes).alias(
                "is_long"
            ),
        )
    )
    rows = fixes.join(broadcast_if_small(slots), ["mmsi", "_slot"]).withColumn(
        "micros", epoch_micros("ts")
    )

    short_span_dfs = [rows.filter("NOT is_long")]
    has_long_spans = not slots.filter("is_long").isEmpty()
    while has_long_spans:
        rows = materialize(
            _split_spans(
                rows.filter("is_long").select(*_SPAN_KEYS, *_FIX_COLUMNS),
                tolerance_nm,
                task_fixes,
            )
        )
        short_span_dfs.append(rows.filter("NOT is_long"))
        has_long_spans = not rows.filter("is_long").isEmpty()

    simplified = map_groups(
        reduce(
            DataFrame.union,
            (df.select(*_SPAN_KEYS, *_FIX_COLUMNS) for df in short_span_dfs),
        ),
        _SPAN_KEYS,
        ["micros"],
        partial(_simplify_batch, tolerance_nm=tolerance_nm),
        "mmsi bigint, micros bigint, lat double, lon double",
    ).select("mmsi", from_epoch_micros("micros").alias("ts"), "lat", "lon")
    return simplified.distinct() if len(short_span_dfs) > 1 else simplified


def _split_spans(rows: DataFrame, tolerance_nm: float, task_fixes: int) -> DataFrame:
    """Split spans once using aggregations. Spans within tolerance keep only their endpoints; split points go to both sides.

    The maximum-error fix may be next to an endpoint in every iteration. If it is in an outer quarter, also split at the
    out-of-tolerance fix nearest the midpoint. This keeps the depth logarithmic for at most one extra fix per split.
    """
    fix = struct(*_FIX_COLUMNS)
    endpoints = rows.groupBy(*_SPAN_KEYS).agg(
        F.min(fix).alias("a"), F.max(fix).alias("b")
    )
    lat_sql = "a.lat + (b.lat - a.lat) * share"
    lon_sql = f"a.lon + {wrap_longitude('b.lon - a.lon')} * share"
    with_errors = (
        rows.join(prepare_aggregate_for_join(endpoints), _SPAN_KEYS)
        .withColumn("share", expr("(micros - a.micros) / (b.micros - a.micros)"))
        .withColumns(
            {
                "miss": haversine_nm("lat", "lon", lat_sql, lon_sql),
                "off_centre": expr("abs(share - 0.5)"),
            }
        )
    )
    split_points = (
        with_errors.filter(col("miss") > tolerance_nm)
        .groupBy(*_SPAN_KEYS)
        .agg(
            expr("min((-miss, off_centre, micros)) AS worst"),
            expr("min((off_centre, micros)) AS central"),
        )
        .selectExpr(
            *_SPAN_KEYS,
            "worst.micros AS one",
            "IF(worst.off_centre > 0.25, central.micros, one) AS other",
        )
        .selectExpr(
            *_SPAN_KEYS, "least(one, other) AS early", "greatest(one, other) AS late"
        )
    )
    subspan_exprs = (
        "IF(micros <= early OR early IS NULL AND micros IN (a.micros, b.micros), span, NULL)",
        "IF(micros BETWEEN early AND late AND early < late, early, NULL)",
        "IF(micros >= late, late, NULL)",
    )
    subspan_fixes = with_errors.join(
        prepare_aggregate_for_join(split_points), _SPAN_KEYS, "left"
    ).selectExpr(
        "mmsi",
        f"explode(array_compact(array({', '.join(subspan_exprs)}))) AS span",
        *_FIX_COLUMNS,
    )
    size_flags = subspan_fixes.groupBy(*_SPAN_KEYS).agg(
        (count("*") > max(task_fixes, 2)).alias("is_long")
    )
    return subspan_fixes.join(prepare_aggregate_for_join(size_flags), _SPAN_KEYS)


def _interpolation_error_nm(
    rows: Arrays, idx: np.ndarray, prev_idx: np.ndarray, next_idx: np.ndarray
) -> np.ndarray:
    """Return the distance from each fix in ``idx`` to its position interpolated between ``prev_idx`` and ``next_idx``."""
    micros = rows["micros"]
    lat = rows["lat"]
    lon = rows["lon"]
    fraction = (micros[idx] - micros[prev_idx]) / (micros[next_idx] - micros[prev_idx])
    delta_lon = (lon[next_idx] - lon[prev_idx] + 180) % 360 - 180
    delta_lat = lat[next_idx] - lat[prev_idx]
    return distance_nm(
        lat[idx],
        lon[idx],
        lat[prev_idx] + delta_lat * fraction,
        lon[prev_idx] + delta_lon * fraction,
    )


def _simplify_batch(
    rows: Arrays, opens_span: np.ndarray, tolerance_nm: float
) -> Arrays:
    """Simplify a batch by repeatedly splitting each out-of-tolerance span at its maximum-error fix."""
    keep_mask = opens_span | np.roll(opens_span, -1)
    # No segment can approximate a fix whose error against its own neighbours exceeds twice the tolerance.
    # Retaining those up front avoids one iteration per fix when an MMSI alternates between vessels.
    interior_idx = np.flatnonzero(~keep_mask)
    keep_mask[interior_idx] = (
        _interpolation_error_nm(rows, interior_idx, interior_idx - 1, interior_idx + 1)
        > 2 * tolerance_nm
    )

    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        retained_idx = np.flatnonzero(keep_mask)
        next_pos = np.searchsorted(retained_idx, pending_idx)
        error_nm = _interpolation_error_nm(
            rows, pending_idx, retained_idx[next_pos - 1], retained_idx[next_pos]
        )
        is_span_start = np.diff(next_pos, prepend=-1) > 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_error_nm = np.maximum.reduceat(error_nm, span_starts)
        max_error_pos = np.flatnonzero(error_nm == max_error_nm[span_ids])
        split_pos = max_error_pos[np.searchsorted(max_error_pos, span_starts)]
        keep_mask[pending_idx[split_pos[max_error_nm > tolerance_nm]]] = True
        pending_idx = pending_idx[
            (max_error_nm[span_ids] > tolerance_nm) & ~keep_mask[pending_idx]
        ]
    return {name: rows[name][keep_mask] for name in ("mmsi", *_FIX_COLUMNS)}
