"""Learn the normal speed and course for each location and ship type, and score voyages for anomalies.

The model uses histograms because two-way lanes cannot be described by a single mean. Scoring is
leave-one-out: a vessel's own votes (histogram counts) are excluded, so the only vessel in an area does not
define what is normal there. Where data is sparse, speed backs off to the ship type across all cells and then
to all traffic, and course backs off to all traffic in the cell. A fix's score is its surprisal in bits: 0 for
the most common behaviour, plus 1 each time the probability halves, plus a penalty for rarely visited cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from keelwatch.config import MAX_KNOTS, VOYAGE_GAP_S
from keelwatch.functions.clock import day_of, time_slot
from keelwatch.functions.geo import grid_cell
from keelwatch.functions.motion import is_valid_course
from keelwatch.functions.names import UNDEFINED_TYPE, default_if_empty
from keelwatch.operators.joins import broadcast_if_small, prepare_aggregate_for_join
from keelwatch.operators.timeline import TIME_BUCKET_S, sessions
from keelwatch.operators.traffic import CELL_KEYS
from keelwatch.sources.scratch import draft_of, materialize

_SPEED_BIN_KNOTS = 2.0
_COURSE_BIN_DEG = 30
_BINS = {
    "speed": int(MAX_KNOTS // _SPEED_BIN_KNOTS) + 1,
    "course": 360 // _COURSE_BIN_DEG,
    "place": 1,
}

# All aspects share one range of bin indices, so an integer can encode a bitmask of bins, or a bin and its count.
_FIRST_BIN = dict(zip(_BINS, accumulate(_BINS.values(), initial=0)))
_ALL_BINS = sum(_BINS.values())

# Smoothing kernel radius, in bins. A vote has weight 1 in its own bin, decaying by a factor of 4 per bin.
_VOTE_RADIUS = 3

_CONTEXT = ["mmsi", *CELL_KEYS, "ship_type"]
_GROUPS = {
    "anywhere": [],
    "of_type": ["ship_type"],
    "in_cell": [*CELL_KEYS],
    "of_type_in_cell": [*CELL_KEYS, "ship_type"],
}

# Backoff groups for each aspect, coarsest first. Each is a prior for the next, weighted as _PRIOR_VOTES vessel-days.
_GROUPS_BY_ASPECT = {
    "speed": ["anywhere", "of_type", "of_type_in_cell"],
    "course": ["in_cell", "of_type_in_cell"],
}
_PRIOR_VOTES = 5.0

# Score for a cell that no other vessel has visited. It drops to 1 bit with one other vessel-day and 0.14 with ten.
_UNVISITED_CELL_BITS = 10


def materialize_by_track(fixes: DataFrame) -> DataFrame:
    """Materialize fixes for :func:`train` and :func:`score`, partitioned by vessel and time bucket.

    This lets both aggregate a vessel's similar fixes map-side instead of shuffling every fix individually.
    """
    return materialize(
        fixes.repartition("mmsi", time_slot("ts", TIME_BUCKET_S)).sortWithinPartitions(
            "mmsi", "ts"
        )
    )


def _with_bins(fixes: DataFrame) -> DataFrame:
    has_course = is_valid_course("cog") & (col("sog") >= _SPEED_BIN_KNOTS)
    bins = {
        "speed": floor(col("sog") / _SPEED_BIN_KNOTS).cast("int"),
        "course": when(has_course, floor(col("cog") / _COURSE_BIN_DEG).cast("int")),
        "place": lit(0),
    }
    return fixes.withColumns(
        grid_cell()
        | bins
        | {"ship_type": default_if_empty("ship_type", UNDEFINED_TYPE)}
    )


def _scope(keys: Sequence[str]) -> Column:
    """Build a struct of the context columns, with those not in ``keys`` set to null."""
    return struct(
        *(expr(f"IF({name in keys}, {name}, NULL) AS {name}") for name in _CONTEXT)
    )


def _own_scopes() -> list[Column]:
    """Return the scope of each group, restricted to the row's own vessel."""
    return [_scope(["mmsi", *keys]) for keys in _GROUPS.values()]


def train(fixes: DataFrame, model_path: str) -> DataFrame:
    """Count ``votes`` by ``scope``, ``aspect`` and bin, and save the histograms to a new path.

    A vessel counts at most once per day, cell and bin, so transponders that report often are not overweighted.
    """
    mask_sql = " | ".join(
        f"coalesce(shiftleft(1L, {offset} + {aspect}), 0)"
        for aspect, offset in _FIRST_BIN.items()
    )
    daily_masks = (
        _with_bins(fixes)
        .groupBy(*_CONTEXT, day_of("ts"))
        .agg(expr(f"bit_or({mask_sql}) AS used"))
    )
    counts_sql = ", ".join(
        f"struct('{aspect}' AS aspect, {bin_idx} AS bin, sum(getbit(used, {offset + bin_idx})) AS count)"
        for aspect, offset in _FIRST_BIN.items()
        for bin_idx in range(_BINS[aspect])
    )
    histograms = (
        daily_masks.select(
            "used",
            explode(array(*map(_scope, _GROUPS.values()), *_own_scopes())).alias(
                "scope"
            ),
        )
        .groupBy("scope")
        .agg(expr(f"filter(array({counts_sql}), vote -> vote.count > 0) AS votes"))
    )
    with draft_of(fixes.sparkSession, model_path) as staging_path:
        histograms.write.parquet(staging_path)
    return load(fixes.sparkSession, model_path)


def load(spark: SparkSession, model_path: str) -> DataFrame:
    """Load the histogram table saved by :func:`train`."""
    return spark.read.parquet(model_path)


def score(fixes: DataFrame, model: DataFrame, gap_s: float = VOYAGE_GAP_S) -> DataFrame:
    """Return each voyage's mean speed, course and place scores, their sum ``anomaly_score``, and its top-scoring fix.

    A missing speed or course contributes zero to a fix's score.
    """
    fix_groups = materialize(_collapse_similar_fixes(fixes, gap_s))
    with_votes = _with_votes(fix_groups, model)
    scored = with_votes.mapInArrow(
        _score_bins, fix_groups.withColumns(dict.fromkeys(_BINS, lit(0.0))).schema
    )
    total = expr(" + ".join(_BINS))
    peak = struct(
        total.alias("peak_score"),
        *(col(name).alias(f"peak_{name}") for name in ("ts", "lat", "lon")),
    )
    aggregations = {aspect: (F.sum, f"{aspect} * fixes") for aspect in _BINS}
    aggregations |= {"fixes": (F.sum, "fixes"), "oddest": (F.max, peak)}
    return sessions(scored, ["mmsi"], gap_s, aggregations, since="first_ts").select(
        "mmsi",
        "start_ts",
        "end_ts",
        "fixes",
        *((col(aspect) / col("fixes")).alias(f"{aspect}_score") for aspect in _BINS),
        (total / col("fixes")).alias("anomaly_score"),
        "oddest.*",
    )


def _collapse_similar_fixes(fixes: DataFrame, gap_s: float) -> DataFrame:
    """Aggregate ``fixes`` by context, bins and time slot, keeping the count, first timestamp and latest fix."""
    latest_fix = [
        F.max("ts").alias("ts"),
        *(max_by(axis, "ts").alias(axis) for axis in ("lat", "lon")),
    ]
    return (
        _with_bins(fixes)
        .groupBy(*_CONTEXT, *_BINS, time_slot("ts", gap_s).alias("_slot"))
        .agg(count("*").alias("fixes"), F.min("ts").alias("first_ts"), *latest_fix)
        .drop("_slot")
    )


def _with_votes(fix_groups: DataFrame, model: DataFrame) -> DataFrame:
    """Join each group's vote counts: ``own_<group>`` for the row's vessel and ``all_<group>`` for all vessels.

    The ``all_<group>`` arrays are large and shared by many rows, so they are joined last, from finest to coarsest.
    """
    offset_cases = " ".join(
        f"WHEN '{aspect}' THEN {offset}" for aspect, offset in _FIRST_BIN.items()
    )
    packed_sql = f"transform(votes, vote -> vote.count * {_ALL_BINS} + CASE vote.aspect {offset_cases} END + vote.bin)"
    model = model.selectExpr("scope", f"{packed_sql} AS votes")
    votes_by_group = {
        group: when(col("group_no") == idx, col("votes"))
        for idx, group in enumerate(_GROUPS)
    }
    own_votes = (
        fix_groups.select(*_CONTEXT)
        .distinct()
        .select("*", posexplode(array(*_own_scopes())).alias("group_no", "scope"))
        .join(
            broadcast_if_small(model.filter("scope.mmsi IS NOT NULL")), "scope", "left"
        )
        .groupBy(*_CONTEXT)
        .agg(
            *(
                flatten(collect_list(votes)).alias(f"own_{group}")
                for group, votes in votes_by_group.items()
            )
        )
    )
    joined = fix_groups.join(prepare_aggregate_for_join(own_votes), _CONTEXT)
    all_votes = materialize(model.filter("scope.mmsi IS NULL"))
    for group, keys in reversed(_GROUPS.items()):
        group_filter = " AND ".join(
            f"isnotnull(scope.{name}) = {name in keys}" for name in _CONTEXT
        )
        votes = broadcast_if_small(
            all_votes.filter(group_filter).withColumnRenamed("votes", f"all_{group}")
        )
        joined = (
            joined.withColumn("scope", _scope(keys))
            .join(votes, "scope", "left")
            .drop("scope")
        )
    return joined


def _score_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each aspect's bin index with its leave-one-out score, and drop the vote columns."""
    for batch in filter(len, batches):
        votes = _leave_one_out_votes(batch)
        scored = batch.drop_columns(
            [f"{prefix}_{group}" for prefix in ("own", "all") for group in _GROUPS]
        )
        for aspect, n_bins in _BINS.items():
            scores = (
                _behaviour_surprisal(votes, aspect)
                if aspect in _GROUPS_BY_ASPECT
                else _location_surprisal(votes["in_cell", aspect])
            )
            mask = np.asarray(batch[aspect].fill_null(-1))[:, None] == np.arange(n_bins)
            idx = scored.schema.get_field_index(aspect)
            scored = scored.set_column(
                idx,
                pa.field(aspect, pa.float64(), False),
                pa.array(scores.sum(1, where=mask)),
            )
        yield scored


def _leave_one_out_votes(batch: pa.RecordBatch) -> dict[tuple[str, str], np.ndarray]:
    """Return per-row histograms for each group and aspect, excluding the votes of the row's own vessel."""
    other_votes = {
        group: _unpack_histograms(batch[f"all_{group}"])
        - _unpack_histograms(batch[f"own_{group}"])
        for group in _GROUPS
    }
    return {
        (group, aspect): votes[:, offset : offset + _BINS[aspect]]
        for group, votes in other_votes.items()
        for aspect, offset in _FIRST_BIN.items()
    }


def _unpack_histograms(packed_votes: pa.Array) -> np.ndarray:
    counts, bin_indices = np.divmod(np.asarray(packed_votes.flatten()), _ALL_BINS)
    histograms = np.zeros((len(packed_votes), _ALL_BINS))
    histograms[np.asarray(packed_votes.value_parent_indices()), bin_indices] = counts
    return histograms


def _behaviour_surprisal(
    votes: dict[tuple[str, str], np.ndarray], aspect: str
) -> np.ndarray:
    """Smooth each group's histogram towards the coarser one, and return surprisal in bits relative to the mode."""
    n_bins = _BINS[aspect]
    distance = np.abs(np.subtract.outer(np.arange(n_bins), np.arange(n_bins)))
    if aspect == "course":
        distance = np.minimum(distance, n_bins - distance)
    kernel = np.where(distance <= _VOTE_RADIUS, 0.25**distance, 0)
    probs = 1 / n_bins
    for group in _GROUPS_BY_ASPECT[aspect]:
        smoothed_counts = votes[group, aspect] @ kernel + probs * _PRIOR_VOTES
        probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return np.log2(probs.max(axis=1, keepdims=True) / probs)


def _location_surprisal(visits: np.ndarray) -> np.ndarray:
    return np.log2((visits + 1) / (visits + 0.5**_UNVISITED_CELL_BITS))
