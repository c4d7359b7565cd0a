"""Forecast a vessel's position five minutes ahead.

The baseline is dead reckoning at constant course and speed. A linear model corrects the reported
velocity using the previous report and the velocity made good since then. The east and north axes
share weights, so each training fix yields one example per axis.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    radians,
    struct,
    when,
)

from keelwatch.config import LEG_GAP_S, TRANSIT_KNOTS
from keelwatch.functions import with_costly
from keelwatch.functions.clock import (
    HOUR_S,
    timestamp_literal,
    seconds_between,
    add_seconds_sql,
)
from keelwatch.functions.geo import NM_PER_DEGREE, haversine_nm
from keelwatch.functions.motion import Vector, is_valid_course, offset, velocity
from keelwatch.operators.timeline import with_recent_previous
from keelwatch.sources.scratch import draft_of, materialize

log = logging.getLogger(__name__)

HORIZON_S = 300

_HORIZON_H = HORIZON_S / HOUR_S
_TERMS = ("held", "earlier", "made_good")

# Consecutive fixes are from the same vessel if the implied and reported speeds agree within this tolerance.
# Training also drops outliers further than this from the baseline, as bad positions and sudden turns only add noise.
_PLAUSIBLE_KNOTS = 3.0

# Interval at which the velocity made good gets a weight of 0.5; shorter intervals are dominated by noise.
_HALF_TRUST_S = 60


def _with_velocity_terms(fixes: DataFrame) -> DataFrame:
    """Add the :data:`_TERMS` vectors: the baseline velocity and the weighted deviations of two other estimates."""
    is_same_vessel = col("same_hull")
    observed = Vector.named("step")
    baseline = Vector.named("held")
    baseline_components = (
        when(is_valid_course("cog"), reported_knots)
        .when(is_same_vessel, observed_knots)
        .otherwise(0.0)
        for reported_knots, observed_knots in zip(velocity("sog", "cog"), observed)
    )
    weight_cols = {
        "earlier_trust": when(is_same_vessel & is_valid_course("prev_cog"), 1.0),
        "made_good_trust": when(
            is_same_vessel, expr(f"elapsed_s / (elapsed_s + {_HALF_TRUST_S})")
        ),
    }

    def build_deviation(term: str, estimate: Vector) -> dict[str, Column]:
        weighted = estimate.minus(baseline).scaled(col(f"{term}_trust"))
        return {
            name: coalesce(component, lit(0.0))
            for name, component in weighted.columns(term).items()
        }

    return (
        with_recent_previous(
            fixes, ["mmsi"], ["ts", "lat", "lon", "sog", "cog"], LEG_GAP_S
        )
        .withColumn("elapsed_s", seconds_between("prev_ts", "ts"))
        .withColumn("per_hour", HOUR_S / col("elapsed_s"))
        .withColumns(
            offset("prev_lat", "prev_lon", "lat", "lon")
            .scaled(col("per_hour"))
            .columns("step")
        )
        .withColumn(
            "same_hull", F.abs(observed.length() - col("sog")) <= _PLAUSIBLE_KNOTS
        )
        .withColumns(Vector(*baseline_components).columns("held") | weight_cols)
        .withColumns(
            build_deviation("earlier", velocity("prev_sog", "prev_cog"))
            | build_deviation("made_good", observed)
        )
    )


def _outcomes(fixes: DataFrame) -> DataFrame:
    """Shift timestamps back by the forecast horizon so that future positions can be joined as ground truth."""
    return fixes.selectExpr(
        "mmsi",
        f"{add_seconds_sql('ts', -HORIZON_S)} AS ts",
        "lat AS true_lat",
        "lon AS true_lon",
    )


def train(fixes: DataFrame, model_path: str) -> list[float]:
    """Fit one weight per term and save the weights to a new path. All weights are zero if there are no examples."""
    moving_fixes = materialize(fixes.filter(col("sog") >= TRANSIT_KNOTS))
    true_velocity = offset("lat", "lon", "true_lat", "true_lon").scaled(1 / _HORIZON_H)
    axis_examples = (
        struct(
            col(f"error_{axis}").alias("label"),
            array(*(f"{term}_{axis}" for term in _TERMS)).alias("terms"),
        )
        for axis in Vector._fields
    )
    examples = materialize(
        _with_velocity_terms(moving_fixes)
        .join(_outcomes(moving_fixes), ["ts", "mmsi"])
        .withColumns(true_velocity.minus(Vector.named("held")).columns("error"))
        .transform(with_costly, "error_knots", Vector.named("error").length())
        .filter(col("error_knots") <= _PLAUSIBLE_KNOTS)
        .select(inline(array(*axis_examples)))
    )
    weights = [0.0] * len(_TERMS)
    if not examples.isEmpty():
        regression = LinearRegression(
            fitIntercept=False, regParam=1e-6, solver="normal"
        )
        weights = regression.fit(
            examples.withColumn("features", array_to_vector(col("terms")))
        ).coefficients.tolist()
    # Round the weights so that the model does not depend on floating-point summation order.
    weights = [round(weight, 6) for weight in weights]
    weight_cols = (lit(weight).alias(term) for term, weight in zip(_TERMS, weights))
    with draft_of(fixes.sparkSession, model_path) as staging_path:
        fixes.sparkSession.range(1, numPartitions=1).select(*weight_cols).write.parquet(
            staging_path
        )
    return weights


def load(spark: SparkSession, model_path: str) -> list[float]:
    """Load the weights saved by :func:`train`."""
    return list(spark.read.parquet(model_path).select(*_TERMS).first())


def score(pings: DataFrame, weights: Sequence[float], since: datetime) -> DataFrame:
    """Forecast from each materialized search ping at or after ``since``, with model and baseline errors if known."""
    pings = pings.filter(
        col("ts") >= timestamp_literal(since - timedelta(seconds=LEG_GAP_S))
    )
    pred_velocity = Vector.named("held")
    for term, weight in zip(_TERMS, weights):
        pred_velocity = pred_velocity.advanced(Vector.named(term), lit(weight))
    return (
        _with_velocity_terms(pings)
        .filter(col("ts") >= timestamp_literal(since))
        .withColumns(
            _extrapolate_position(pred_velocity, "pred")
            | _extrapolate_position(Vector.named("held"), "baseline")
        )
        .join(_outcomes(pings), ["ts", "mmsi"], "left")
        .select(
            "mmsi",
            "ts",
            "pred_lat",
            "pred_lon",
            "true_lat",
            "true_lon",
            haversine_nm("pred_lat", "pred_lon", "true_lat", "true_lon").alias(
                "error_nm"
            ),
            haversine_nm("baseline_lat", "baseline_lon", "true_lat", "true_lon").alias(
                "baseline_error_nm"
            ),
        )
    )


def _extrapolate_position(velocity_knots: Vector, prefix: str) -> dict[str, Column]:
    lat = col("lat") + velocity_knots.north * (_HORIZON_H / NM_PER_DEGREE)
    lon = col("lon") + velocity_knots.east * (_HORIZON_H / NM_PER_DEGREE) / cos(
        radians("lat")
    )
    return {
        f"{prefix}_lat": greatest(least(lat, lit(90.0)), lit(-90.0)),
        f"{prefix}_lon": pmod(lon + 180, lit(360.0)) - 180,
    }


def report_error(scored: DataFrame) -> tuple[float, float] | None:
    """Log and return the median error of the forecasts and that of holding course and speed."""
    medians = (
        percentile_approx(name, 0.5) for name in ("error_nm", "baseline_error_nm")
    )
    count, error, baseline = scored.agg(F.count("error_nm"), *medians).first()
    if not count:
        log.warning("No forecast has a known outcome, so the error is unknown")
        return None
    log.info(
        "Median error %.4f nm over %d forecasts; holding course and speed gives %.4f nm",
        error,
        count,
        baseline,
    )
    return error, baseline
