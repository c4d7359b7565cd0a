"""Find an area's main traffic lanes by k-means clustering on position and course."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    posexplode,
    sqrt,
)

from keelwatch.config import Area
from keelwatch.functions import sql
from keelwatch.functions.geo import NM_PER_DEGREE, wrap_longitude
from keelwatch.functions.motion import is_valid_course, velocity
from keelwatch.sources.scratch import draft_of, materialize

# Course is encoded as a point on a circle of this radius, so opposing lanes are twice this far apart in feature space.
COURSE_WEIGHT_NM = 25.0

_AXES = ("east", "north", "course_east", "course_north")
_BIN_NM = 2.0
_SEED = 7


def build_lane_features(pings: DataFrame, area: Area) -> DataFrame:
    """Encode each ping with a valid course as its offset in nm from the area's centre and a weighted direction."""
    nm_per_lon_degree = NM_PER_DEGREE * math.cos(math.radians(area.lat))
    position = {
        "east": expr(wrap_longitude(f"lon - {sql(area.lon)}")) * nm_per_lon_degree,
        "north": (col("lat") - area.lat) * NM_PER_DEGREE,
    }
    direction = velocity(COURSE_WEIGHT_NM, "cog").columns("course")
    return (
        pings.filter(is_valid_course("cog"))
        .withColumns(position | direction)
        .select("mmsi", "ts", *_AXES)
    )


def train(
    features: DataFrame, model_path: str, n_clusters: int = 16
) -> list[list[float]]:
    """Fit at most ``n_clusters`` cluster centres and save them to a new path.

    Feature vectors are pre-aggregated into small bins, with each bin's mean weighted by its row count. The
    size of the area bounds the number of bins, so iterations do not get slower as the archive grows.
    """
    bins = materialize(
        features.groupBy(
            *(floor(col(axis) / _BIN_NM).alias(f"bin_{axis}") for axis in _AXES)
        )
        .agg(
            array(*(avg(axis) for axis in _AXES)).alias("mean"),
            count("*").alias("weight"),
        )
        .select("mean", "weight")
    )
    centres = []
    if not bins.isEmpty():
        kmeans = KMeans(
            k=n_clusters, weightCol="weight", maxIter=30, tol=0.05, seed=_SEED
        )
        model = kmeans.fit(bins.withColumn("features", array_to_vector(col("mean"))))
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    exploded_centres = posexplode(lit(centres).cast("array<array<double>>")).alias(
        "cluster_no", "centre"
    )
    with draft_of(features.sparkSession, model_path) as staging_path:
        features.sparkSession.range(1, numPartitions=1).select(
            exploded_centres
        ).write.parquet(staging_path)
    return centres


def load(spark: SparkSession, model_path: str) -> list[list[float]]:
    """Load the cluster centres saved by :func:`train`."""
    return [row.centre for row in sorted(spark.read.parquet(model_path).collect())]


def score(features: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Assign each row to its nearest cluster, returning ``cluster_no``, ``centre`` and ``centre_distance``."""
    centres_col = lit([list(centre) for centre in centres]).cast("array<array<double>>")
    sq_dists = (
        " + ".join(
            f"pow({axis} - {sql(coord)}, 2)" for axis, coord in zip(_AXES, centre)
        )
        for centre in centres
    )
    return (
        features.withColumn(
            "squared", array(*map(expr, sq_dists)).cast("array<double>")
        )
        .withColumn(
            "cluster_no", expr("int(array_position(squared, array_min(squared)) - 1)")
        )
        .withColumns(
            {
                "centre": get(centres_col, "cluster_no"),
                "centre_distance": sqrt(array_min("squared")),
            }
        )
        .select("mmsi", "ts", "cluster_no", "centre", "centre_distance")
    )
