"""Training examples for classifying a vessel's type from one day of its movement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, when

from keelwatch.config import LEG_GAP_S
from keelwatch.functions.clock import day_of, seconds_between
from keelwatch.functions.motion import course_difference, is_valid_course
from keelwatch.functions.names import UNDEFINED_TYPE, null_if_empty
from keelwatch.models import TEST_FROM
from keelwatch.models.classifier import feature_array, to_fixed_point, split_by_time
from keelwatch.operators.timeline import with_recent_previous

MIN_FIXES = 20

# Below this speed, the reported course is noise.
_MIN_STEERAGE_KNOTS = 2.0

# A course change above this threshold between two reports counts as a manoeuvre.
_MANOEUVRE_DEG = 10


def examples(fixes: DataFrame, test_from: datetime = TEST_FROM) -> DataFrame:
    """Build one :mod:`keelwatch.models.classifier` example per vessel and day with at least ``MIN_FIXES`` fixes.

    The label is the day's most frequent declared type. The features are the means of
    :func:`_fix_feature_columns`, the maximum speed and the speed variance. All can be computed from
    partial aggregates, so each day is pre-aggregated by declared type without retaining individual fixes.
    """
    feature_cols = _fix_feature_columns()
    declared_type = nullif(null_if_empty("ship_type"), lit(UNDEFINED_TYPE))
    per_type = (
        with_recent_previous(fixes, ["mmsi"], ["ts", "sog", "cog"], LEG_GAP_S)
        .withColumns(
            {name: to_fixed_point(value) for name, value in feature_cols.items()}
        )
        .groupBy("mmsi", day_of("ts").alias("day"), declared_type.alias("declared"))
        .agg(
            count("*").alias("fixes"),
            F.max("sog").alias("top_knots"),
            *(
                expr(f"{agg}({name}) AS {name}_{agg}")
                for name in feature_cols
                for agg in ("sum", "count")
            ),
        )
    )
    per_day = per_type.groupBy("mmsi", "day").agg(
        F.sum("fixes").alias("fixes"),
        F.max("top_knots").alias("top_knots"),
        expr(
            "min_by(declared, struct(-fixes, declared)) FILTER (WHERE declared IS NOT NULL) AS label"
        ),
        *(
            expr(f"try_divide(sum({name}_sum), sum({name}_count)) / 1e6 AS {name}")
            for name in feature_cols
        ),
    )
    split = split_by_time(col("label"), col("day").cast("timestamp_ntz"), test_from)
    features = feature_array(
        [*feature_cols, "top_knots", "squared_knots - knots * knots"]
    )
    return per_day.filter(col("fixes") >= MIN_FIXES).select(
        "mmsi", "day", "label", split, features
    )


def _fix_feature_columns() -> dict[str, Column]:
    """Return per-fix feature expressions: speed, speed and course changes, reporting interval and position."""
    under_way = expr(f"sog >= {_MIN_STEERAGE_KNOTS}")
    on_leg = (
        under_way
        & expr(f"prev_sog >= {_MIN_STEERAGE_KNOTS}")
        & (day_of("prev_ts") == day_of("ts"))
    )
    turn = when(
        on_leg & is_valid_course("cog") & is_valid_course("prev_cog"),
        course_difference("cog", "prev_cog"),
    )
    return {
        "under_way": under_way.cast("int"),
        "knots": when(under_way, col("sog")),
        "squared_knots": when(under_way, expr("sog * sog")),
        "surge": when(on_leg, expr("abs(sog - prev_sog)")),
        "turn": turn,
        "manoeuvres": (turn > _MANOEUVRE_DEG).cast("int"),
        "interval_s": when(on_leg, seconds_between("prev_ts", "ts")),
        "latitude": col("lat"),
        "longitude": col("lon"),
    }
