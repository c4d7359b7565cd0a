"""Build vessel motion features to classify incidents as collisions, near misses, planned meetings or routine passes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, percentile_approx, try_divide, when

from keelwatch.config import COLLISION_NM, ENCOUNTER_NM
from keelwatch.functions.clock import seconds_between
from keelwatch.models import TEST_FROM
from keelwatch.models.classifier import feature_array, to_fixed_point, split_by_time
from keelwatch.operators.incidents import incident_tracks, compute_separations
from keelwatch.sources.scratch import materialize

VERDICTS = ("collision", "near_miss", "planned", "routine")

# Track window on either side of the reported time, and the tolerance for error in that time.
_CONTEXT_WINDOW_S = 1200
_CLOCK_TOLERANCE_S = 300


def examples(
    incidents: DataFrame, pings: DataFrame, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Build one :mod:`keelwatch.models.classifier` example per typed incident from its vessels' valid pings."""
    tracks = materialize(incident_tracks(incidents, pings, _CONTEXT_WINDOW_S))
    proximity_df = _proximity_features(tracks)
    behaviour_df = _behaviour_features(tracks)
    feature_cols = [*proximity_df.columns[1:], *behaviour_df.columns[1:]]
    label = when(col("verdict").isin(*VERDICTS), col("verdict"))
    split = split_by_time(label, col("reported_ts"), test_from)
    return (
        incidents.join(proximity_df, "incident_id", "left")
        .join(behaviour_df, "incident_id", "left")
        .select("incident_id", label.alias("label"), split, feature_array(feature_cols))
    )


def _proximity_features(tracks: DataFrame) -> DataFrame:
    """Aggregate vessel separation per incident. Sustained proximity distinguishes a meeting from a near miss."""
    distance = col("distance_nm")
    return (
        compute_separations(tracks)
        .groupBy("incident_id")
        .agg(
            F.min(distance).alias("least_nm"),
            percentile_approx(distance, 0.5).alias("median_nm"),
            avg((distance <= COLLISION_NM).cast("int")).alias("share_in_contact"),
            avg((distance <= ENCOUNTER_NM).cast("int")).alias("share_in_encounter"),
        )
    )


def _behaviour_features(tracks: DataFrame) -> DataFrame:
    """Measure whether a vessel slowed or stopped reporting. Taking the min and max makes vessel order irrelevant."""
    offset_s = seconds_between("reported_ts", "ts")
    sog = to_fixed_point(col("sog"))
    speed_before = avg(when(offset_s <= 0, sog))
    speed_after = avg(when(offset_s > _CLOCK_TOLERANCE_S, sog))
    features = {
        "speed_after": speed_after,
        "speed_kept": try_divide(speed_after, speed_before),
        "speed_range": F.max(sog) - F.min(sog),
        "last_heard_s": F.max(offset_s),
    }
    return (
        tracks.groupBy("incident_id", "side")
        .agg(*(value.alias(name) for name, value in features.items()))
        .groupBy("incident_id")
        .agg(
            *(F.min(name).alias(f"lower_{name}") for name in features),
            *(F.max(name).alias(f"higher_{name}") for name in features),
        )
    )
