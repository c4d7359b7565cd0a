"""Select the pings that a proximity search compares.

The order of the rules matters: names, period, area, speed, jumps, duplicates. A jump is measured
from the preceding ping that passed the first four, even if that ping is itself a jump.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    when,
)

from keelwatch.config import DEFAULT_SEARCH, JUMP_NM, Area, NameRule, Search
from keelwatch.functions.clock import within_period
from keelwatch.functions.geo import bounding_box, haversine_nm
from keelwatch.functions.names import passes_name_rule
from keelwatch.operators.cleaning import (
    PING_ORDER,
    first_per_instant,
    is_valid,
    prune_ping_columns,
    ping_order,
)
from keelwatch.operators.timeline import (
    fits_one_task,
    is_skewed,
    with_neighbours,
    with_previous_in_ranges,
    with_time_bucket,
)
from keelwatch.sources.scratch import cached, materialize

# Optional flag columns for pings whose source schema lacks the field; the rule on that field is skipped.
NO_NAME_FIELD = "no_name_field"
NO_SPEED_FIELD = "no_speed_field"

# The filter stages that turn valid pings into search pings.
STAGES = ("names", "month", "box", "circle", "speed", "jumps", "repeats")

_COPIES_PER_TASK = 100_000


def _unless_flagged(pings: DataFrame, flag: str, rule: Column) -> Column:
    return rule | col(flag) if flag in pings.columns else rule


def has_ordinary_name(pings: DataFrame, rule: NameRule) -> Column:
    """Return the predicate for the vessel name rule."""
    return _unless_flagged(pings, NO_NAME_FIELD, passes_name_rule("ship_name", rule))


def in_speed_range(pings: DataFrame, search: Search) -> Column:
    """Return the predicate for the speed rule; a null speed fails it."""
    return _unless_flagged(
        pings, NO_SPEED_FIELD, col("sog").between(search.min_knots, search.max_knots)
    )


def _distance_from_centre(area: Area) -> Column:
    return haversine_nm(area.lat, area.lon, "lat", "lon")


def _area_rules(pings: DataFrame, search: Search) -> dict[str, Column]:
    """Return the name, period and area rules. The box only saves distance calculations and enables data skipping."""
    return {
        "names": has_ordinary_name(pings, search.names),
        "month": within_period("ts", search.period),
        "box": bounding_box(search.area).holds(),
        "circle": _distance_from_centre(search.area) <= search.area.radius_nm,
    }


def _row_rules(pings: DataFrame, search: Search) -> dict[str, Column]:
    """Return the predicates for the row-level :data:`STAGES`."""
    return _area_rules(pings, search) | {"speed": in_speed_range(pings, search)}


def _count_rules_passed(rules: Mapping[str, Column]) -> Column:
    """Count the rules that a row passes before its first failure."""
    failed_indices = (
        when(rule, None).otherwise(i) for i, rule in enumerate(rules.values())
    )
    return coalesce(*failed_indices, lit(len(rules)))


def area_pings(pings: DataFrame, search: Search = DEFAULT_SEARCH) -> DataFrame:
    """Filter pings by name, period and area, and add ``dist_to_centre``."""
    filtered = pings.filter(reduce(and_, _area_rules(pings, search).values()))
    return filtered.withColumn("dist_to_centre", _distance_from_centre(search.area))


def transit_pings(pings: DataFrame, search: Search = DEFAULT_SEARCH) -> DataFrame:
    """Return the pings that pass the four row-level rules: name, period, area and speed."""
    rules = [in_speed_range(pings, search), *_area_rules(pings, search).values()]
    return pings.filter(reduce(and_, rules)).drop(NO_NAME_FIELD, NO_SPEED_FIELD)


def step_nm() -> Column:
    """Return the distance from ``prev_lat`` and ``prev_lon``, or zero if there is no previous position."""
    return coalesce(haversine_nm("prev_lat", "prev_lon", "lat", "lon"), lit(0.0))


def _count_duplicates(pings: DataFrame) -> DataFrame:
    """Materialize the distinct pings with their row counts in ``copies``."""
    return materialize(pings.groupBy(*pings.columns).agg(count("*").alias("copies")))


def _with_previous(
    pings: DataFrame,
    by: Sequence[str] = (),
    per_instant: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the previous position to each ping. An output row may represent several ``copies``.

    If a time bucket is skewed, duplicates are collapsed into one row first. If the distinct pings are still
    skewed, as with a shared MMSI and a stopped clock, range partitioning is used instead of time buckets.
    """
    keys = ["mmsi", *by]
    position_cols = ["lat", "lon"]
    tiebreakers = ping_order(pings)
    skewed = is_skewed(pings, keys)
    if "copies" not in pings.columns:
        pings = (
            _count_duplicates(pings) if skewed else pings.withColumn("copies", lit(1))
        )
        skewed = skewed and is_skewed(pings, keys)
    if skewed:
        return per_instant(
            with_time_bucket(
                with_previous_in_ranges(pings, keys, position_cols, tiebreakers)
            )
        )
    return with_neighbours(
        pings, keys, position_cols, ties=tiebreakers, per_instant=per_instant
    )


def with_steps(pings: DataFrame) -> DataFrame:
    """Add the vessel's previous position and the ``step_nm`` from it to every ping, including duplicates.

    A heavily duplicated ping goes through the window functions as one row and is then expanded across tasks
    in proportion to its count. Every copy after the first uses its own position as the previous one.
    """
    prev_cols = {
        f"prev_{name}": expr(f"IF(_copy = 1, prev_{name}, {name})")
        for name in ("lat", "lon")
    }
    return (
        _with_previous(pings if fits_one_task(pings) else materialize(pings))
        .selectExpr("*", f"explode(sequence(1, copies, {_COPIES_PER_TASK})) AS _first")
        .repartition("mmsi", "ts", "_first")
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK} - 1, copies))) AS _copy",
        )
        .withColumns(prev_cols)
        .select(*pings.columns, *prev_cols, step_nm().alias("step_nm"))
    )


def _remaining_copies(jump_nm: float) -> Column:
    """Count the ``copies`` of a ping from :func:`_with_previous` that are not jumps; only the first can be a jump."""
    return col("copies") - (step_nm() > jump_nm).cast("int")


def _drop_jumps(lagged: DataFrame, jump_nm: float) -> DataFrame:
    """Subtract jumps from ``copies`` in the output of :func:`_with_previous` and drop rows with none left."""
    return lagged.withColumn("copies", _remaining_copies(jump_nm)).filter("copies > 0")


def drop_jumps_and_duplicates(
    pings: DataFrame,
    jump_nm: float = JUMP_NM,
    by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Drop pings over ``jump_nm`` from their predecessor, deduplicate by vessel and timestamp, and materialize.

    Each ``by`` group, such as an area, is processed independently. ``columns`` selects the output columns.
    """

    def filter_and_deduplicate(lagged: DataFrame) -> DataFrame:
        return first_per_instant(
            _drop_jumps(lagged, jump_nm), keys=["mmsi", *by, "stretch", "ts"]
        )

    # Caching is only needed for the skew check, which reads the pings a second time.
    with (
        nullcontext(pings) if fits_one_task(pings) else cached(pings.select("*"))
    ) as input_df:
        return materialize(
            _with_previous(input_df, by, filter_and_deduplicate).select(
                *(columns or pings.columns)
            )
        )


def search_pings(pings: DataFrame, search: Search = DEFAULT_SEARCH) -> DataFrame:
    """Apply all search rules to valid pings."""
    return drop_jumps_and_duplicates(transit_pings(pings, search), search.jump_nm)


def materialize_search_pings(
    pings: DataFrame, search: Search = DEFAULT_SEARCH, *extra_cols: str
) -> DataFrame:
    """Materialize :func:`search_pings` with only the pairing columns (vessel, time, position) and ``extra_cols``."""
    transit_df = prune_ping_columns(
        transit_pings(pings, search),
        through=max(["lon", *extra_cols], key=PING_ORDER.index),
    )
    return drop_jumps_and_duplicates(
        transit_df, search.jump_nm, columns=["mmsi", "ts", "lat", "lon", *extra_cols]
    )


def stages_passed(pings: DataFrame, search: Search = DEFAULT_SEARCH) -> DataFrame:
    """Return the maximum number of :data:`STAGES` ``passed`` by valid pings per vessel, timestamp and position."""
    rules = _row_rules(pings, search)
    keys = ["mmsi", "ts", "lat", "lon"]
    in_transit = col("passed") == len(rules)

    def apply_track_rules(lagged: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy("mmsi", "stretch", "ts").orderBy(
            desc("_steady"), *ping_order(lagged)
        )
        passed = (
            when(~col("_steady"), STAGES.index("jumps"))
            .when(row_number().over(dedup_window) > 1, STAGES.index("repeats"))
            .otherwise(len(STAGES))
        )
        return lagged.withColumn(
            "_steady", _remaining_copies(search.jump_nm) > 0
        ).select(*keys, passed.alias("passed"))

    ping_counts = materialize(
        pings.select(*keys, _count_rules_passed(rules).alias("passed"))
        .groupBy(*keys)
        .agg(F.max("passed").alias("passed"), count_if(in_transit).alias("copies"))
    )
    transit_df = _with_previous(
        ping_counts.filter(in_transit), per_instant=apply_track_rules
    )
    return ping_counts.filter(~in_transit).drop("copies").unionByName(transit_df)


def stage_funnel(typed_pings: DataFrame, search: Search = DEFAULT_SEARCH) -> DataFrame:
    """Count the rows and vessels remaining after each stage from typed pings to search pings, in one input scan."""
    rules = {
        "essentials": reduce(and_, map(isnotnull, ("mmsi", "ts", "lat", "lon"))),
        "ranges": is_valid(),
        **_row_rules(typed_pings, search),
    }
    stages = ["raw", *rules, "jumps", "repeats"]

    def count_remaining_copies(lagged: DataFrame) -> DataFrame:
        grouped = _drop_jumps(lagged, search.jump_nm).groupBy("mmsi", "stretch", "ts")
        return grouped.agg(F.sum("copies").alias("copies"))

    # Time and position only matter for pings that pass all row-level rules, so the rest collapse to per-vessel counts.
    track_exprs = (
        f"IF(passed = {len(rules)}, {name}, NULL) AS {name}"
        for name in ("ts", "lat", "lon")
    )
    evaluated = typed_pings.withColumn("passed", _count_rules_passed(rules))
    ping_counts = _count_duplicates(
        evaluated.selectExpr("mmsi", "passed", *track_exprs)
    )
    row_rule_counts = ping_counts.groupBy("mmsi").agg(
        *(
            expr(f"sum(IF(passed >= {i}, copies, 0)) AS {stage}")
            for i, stage in enumerate(["raw", *rules])
        )
    )
    track_rule_counts = (
        _with_previous(
            ping_counts.filter(f"passed = {len(rules)}"),
            per_instant=count_remaining_copies,
        )
        .groupBy("mmsi")
        .agg(F.sum("copies").alias("jumps"), count("*").alias("repeats"))
    )
    totals = row_rule_counts.unionByName(
        track_rule_counts, allowMissingColumns=True
    ).selectExpr(
        *(f"coalesce(sum({stage}), 0) AS {stage}_rows" for stage in stages),
        *(
            f"count(mmsi) FILTER (WHERE {stage} > 0) AS {stage}_vessels"
            for stage in stages
        ),
    )
    stage_rows = (
        expr(
            f"struct({stage_no} AS stage_no, '{stage}' AS stage, {stage}_rows AS rows_left,"
            f" {prev_stage}_rows - {stage}_rows AS rows_dropped, {stage}_vessels AS vessels_left)"
        )
        for stage_no, (prev_stage, stage) in enumerate(
            zip(["raw", *stages], stages), start=1
        )
    )
    return totals.select(inline(array(*stage_rows)))
