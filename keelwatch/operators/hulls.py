"""Split the pings of an MMSI that several hulls use concurrently into one track per hull.

Each track segment, initially a single ping, is linked to the earlier segment whose motion it best matches.
Linking runs in three passes: over pings in the same hour and region, over segments in the same day, and over
an MMSI's daily segments, which may also be linked across reporting gaps. The wider passes therefore only
process the two endpoints of each segment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, struct, when

from keelwatch.config import JUMP_NM, LEG_GAP_S, MAX_KNOTS
from keelwatch.functions.clock import (
    DAY_S,
    HOUR_S,
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    time_slot,
)
from keelwatch.functions.geo import NM_PER_DEGREE, grid_cell, haversine_nm
from keelwatch.functions.motion import is_valid_course, velocity
from keelwatch.functions.names import clean_name
from keelwatch.operators.batches import distance_nm, map_sorted_groups
from keelwatch.operators.cleaning import first_per_instant, prune_ping_columns
from keelwatch.operators.joins import prepare_aggregate_for_join
from keelwatch.operators.timeline import with_recent_previous
from keelwatch.sources.scratch import materialize

MIN_FLIPS = 10

_REGION_DEG = 2.0
_HORIZON_H = 0.25
_MICROS_PER_HOUR = HOUR_S * MICROS_PER_SECOND

# Maximum difference between two reports of the same position, in nautical miles.
_NOISE_NM = 0.05

# Allowed deviation from dead reckoning: this fraction of the distance travelled, plus this drift in knots.
_MANOEUVRE_FRACTION = 0.6
_DRIFT_KNOTS = 2.0

# Elapsed-time penalty in the link cost, so that a link does not skip a ping from the same hull.
_WAITING_KNOTS = 10.0

_UNNAMED = -1

# Cost of appending a segment to each candidate track, given the track ends, the segment start and a mask of
# matching names; infinite for implausible links. An endpoint is (micros, lat, lon, knots east, knots north).
_LinkCost = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def split_shared_tracks(pings: DataFrame) -> DataFrame:
    """Apply :func:`split_tracks` to the valid pings of every MMSI that is shared on at least one day."""
    pings = prune_ping_columns(pings, "ship_name")
    return split_tracks(
        pings.join(
            prepare_aggregate_for_join(find_shared_identifiers(pings)), "mmsi", "semi"
        )
    )


def find_shared_identifiers(pings: DataFrame, min_flips: int = MIN_FLIPS) -> DataFrame:
    """Find MMSIs with at least ``min_flips`` position jumps in a day, between simultaneous or consecutive pings."""
    position = struct("lat", "lon")
    position_bounds = pings.groupBy("ts", "mmsi").agg(
        F.min(position).alias("south"), F.max(position).alias("north")
    )
    distances_nm = (
        haversine_nm("south.lat", "south.lon", f"{column}.lat", f"{column}.lon")
        for column in ("north", "prev_south")
    )
    return (
        with_recent_previous(position_bounds, ["mmsi"], ["south"], LEG_GAP_S)
        .filter(greatest(*distances_nm) > JUMP_NM)
        .groupBy("mmsi", day_of("ts"))
        .count()
        .filter(col("count") >= min_flips)
        .select("mmsi")
        .distinct()
    )


def split_tracks(pings: DataFrame) -> DataFrame:
    """Assign a ``hull_no``, in order of first appearance, to each distinct position and timestamp of an MMSI.

    All named pings of a hull share its ``hull_name``. After a reporting gap, a hull is reacquired by name if it
    could have covered the distance, or without a name if it could have done so at roughly its reported speed.
    Outlier positions link to no track and get a null ``hull_no``.
    """
    velocity_components = velocity("sog", "cog").columns("knots")
    velocity_columns = (
        when(is_valid_course("cog"), value).alias(axis)
        for axis, value in velocity_components.items()
    )
    endpoint = struct(
        epoch_micros("ts").alias("micros"), "lat", "lon", *velocity_columns
    )
    ping_segments = first_per_instant(
        pings, keys=["ts", "mmsi", "lat", "lon"]
    ).withColumns(
        {
            "first": endpoint,
            "last": endpoint,
            "name": clean_name("ship_name"),
            "hour": time_slot("ts", HOUR_S),
        }
        | grid_cell(cell_deg=_REGION_DEG)
    )
    chained_pings = materialize(
        _chain_segments(ping_segments, ["mmsi", "hour", "cell_lat", "cell_lon"]).drop(
            "first", "last"
        )
    )

    day = floor(col("first.micros") / (DAY_S * MICROS_PER_SECOND))
    hourly_segments = _merge_chained_segments(
        chained_pings.withColumns({"last": endpoint, "pings": lit(1)})
    ).withColumn("day", day)
    hourly_segments = materialize(_chain_segments(hourly_segments, ["mmsi", "day"]))
    hulls = materialize(
        _assign_hull_numbers(
            _merge_chained_segments(hourly_segments).filter("pings > 1")
        )
    )

    hull_lookup = (
        hourly_segments.select("mmsi", "first", "head")
        .join(hulls, ["mmsi", "head"])
        .drop("head")
    )
    return chained_pings.join(
        hull_lookup.withColumnRenamed("first", "head"), ["mmsi", "head"], "left"
    ).select(
        "mmsi",
        "hull_no",
        "ts",
        "lat",
        "lon",
        "sog",
        "cog",
        "ship_name",
        "hull_name",
        "hull_pings",
    )


def _merge_chained_segments(segments: DataFrame) -> DataFrame:
    """Aggregate each chain of segments into a single segment."""
    aggregations = (
        F.max("last").alias("last"),
        F.max("name").alias("name"),
        F.sum("pings").alias("pings"),
    )
    return segments.groupBy("mmsi", col("head").alias("first")).agg(*aggregations)


def _chain_segments(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link segments within each key group and add ``head``, the ``first`` endpoint of each segment's chain."""

    def add_heads(batch: pa.RecordBatch, is_group_start: np.ndarray) -> pa.RecordBatch:
        heads = _TrackLinker(batch, is_group_start).link(
            _dead_reckoning_cost, _HORIZON_H
        )
        return batch.append_column("head", batch["first"].take(heads))

    schema = pieces.withColumn("head", col("first")).schema
    return map_sorted_groups(pieces, keys, ["first"], add_heads, schema)


def _assign_hull_numbers(pieces: DataFrame) -> DataFrame:
    """Map each segment's ``head`` to a hull of its MMSI. The input has about one segment per hull and day."""

    def number_hulls(
        batch: pa.RecordBatch, is_mmsi_start: np.ndarray
    ) -> pa.RecordBatch:
        linker = _TrackLinker(batch, is_mmsi_start)
        linker.link(_dead_reckoning_cost, _HORIZON_H)
        heads = linker.link(_reacquisition_cost, np.inf)
        running_hull_count = np.cumsum(heads == np.arange(len(heads)))
        return pa.record_batch(
            {
                "mmsi": batch["mmsi"],
                "head": batch["first"],
                "hull_no": running_hull_count[heads]
                - np.maximum.accumulate(running_hull_count * is_mmsi_start)
                + 1,
                "hull_name": linker.names_of(heads),
                "hull_pings": np.bincount(heads, batch["pings"]).astype(np.int64)[
                    heads
                ],
            }
        )

    schema_exprs = (
        "mmsi",
        "first AS head",
        "0L AS hull_no",
        "name AS hull_name",
        "pings AS hull_pings",
    )
    return map_sorted_groups(
        pieces,
        ["mmsi"],
        ["first"],
        number_hulls,
        pieces.selectExpr(*schema_exprs).schema,
    )


class _TrackLinker:
    """Link groups of segments, each sorted by start time, into tracks identified by their first segment (head)."""

    def __init__(self, pieces: pa.RecordBatch, is_group_start: np.ndarray) -> None:
        as_floats = partial(np.asarray, dtype=float)
        self._first, self._last = (
            np.array(list(map(as_floats, pieces[endpoint].flatten())))
            for endpoint in ("first", "last")
        )
        encoded_names = pieces["name"].dictionary_encode()
        self._spellings = encoded_names.dictionary
        self._names = encoded_names.indices.fill_null(_UNNAMED).to_numpy().copy()
        self._opens_group = is_group_start
        self._heads = np.arange(len(pieces))

    def link(self, cost_fn: _LinkCost, horizon_h: float) -> np.ndarray:
        """Append each track to its lowest-cost predecessor within the horizon and return each segment's head index."""
        first = self._first
        last = self._last
        names = self._names
        active_tracks = np.empty(0, dtype=int)
        for segment in np.flatnonzero(self._heads == np.arange(len(names))):
            start, name = first[:, segment], names[segment]
            is_recent = (
                last[0, active_tracks] >= start[0] - horizon_h * _MICROS_PER_HOUR
            )
            active_tracks = active_tracks[is_recent & ~self._opens_group[segment]]
            is_name_compatible = (
                (names[active_tracks] == name)
                | (names[active_tracks] == _UNNAMED)
                | (name == _UNNAMED)
            )
            candidates = active_tracks[
                is_name_compatible & (last[0, active_tracks] <= start[0])
            ]
            costs = cost_fn(
                last[:, candidates],
                start,
                (names[candidates] == name) & (name != _UNNAMED),
            )
            if costs.min(initial=np.inf) == np.inf:
                active_tracks = np.append(active_tracks, segment)
                continue
            best_track = self._heads[segment] = candidates[costs.argmin()]
            last[:, best_track], names[best_track] = last[:, segment], max(
                names[best_track], name
            )
        self._heads = self._heads[self._heads]
        return self._heads

    def names_of(self, heads: np.ndarray) -> pa.Array:
        """Return the name of each given track, or null if it is unnamed."""
        return self._spellings.take(
            pa.array(self._names[heads], mask=self._names[heads] == _UNNAMED)
        )


def _elapsed_hours_and_distance(
    ends: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (start[0] - ends[0]) / _MICROS_PER_HOUR, distance_nm(
        ends[1], ends[2], start[1], start[2]
    )


def _dead_reckoning_cost(
    ends: np.ndarray, start: np.ndarray, _: np.ndarray
) -> np.ndarray:
    """Score links by dead-reckoning error, using the mean of the known velocities, plus an elapsed-time penalty."""
    hours, gap_nm = _elapsed_hours_and_distance(ends, start)
    end_velocity = ends[3] + 1j * ends[4]
    start_velocity = complex(start[3], start[4])
    mean_velocity = (
        end_velocity
        if np.isnan(start_velocity)
        else np.where(
            np.isnan(end_velocity), start_velocity, (end_velocity + start_velocity) / 2
        )
    )
    east_offset_deg = ((start[2] - ends[2] + 180) % 360 - 180) * np.cos(
        np.radians((start[1] + ends[1]) / 2)
    )
    error_nm = np.abs(
        (east_offset_deg + 1j * (start[1] - ends[1])) * NM_PER_DEGREE
        - mean_velocity * hours
    )

    exceeds_max_speed = gap_nm > MAX_KNOTS * hours + _NOISE_NM
    exceeds_tolerance = (
        error_nm
        > (np.abs(mean_velocity) * _MANOEUVRE_FRACTION + _DRIFT_KNOTS) * hours
        + _NOISE_NM
    )
    return np.where(
        exceeds_max_speed | exceeds_tolerance,
        np.inf,
        np.where(np.isnan(error_nm), gap_nm, error_nm) + hours * _WAITING_KNOTS,
    )


def _reacquisition_cost(
    ends: np.ndarray, start: np.ndarray, same_name: np.ndarray
) -> np.ndarray:
    """Score links across a reporting gap or sharp turn, preferring matching names, then recent and nearby tracks."""
    hours, gap_nm = _elapsed_hours_and_distance(ends, start)
    reported_knots = np.fmax(np.hypot(ends[3], ends[4]), np.hypot(start[3], start[4]))
    limit_knots = np.where(
        same_name,
        MAX_KNOTS,
        np.fmin(reported_knots * (1 + _MANOEUVRE_FRACTION) + _DRIFT_KNOTS, MAX_KNOTS),
    )
    raw_cost = gap_nm + hours * _WAITING_KNOTS
    return np.where(
        gap_nm > limit_knots * hours + _NOISE_NM,
        np.inf,
        raw_cost / (1 + raw_cost) + ~same_name,
    )
