"""Export daily tracks for mapping tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelwatch.operators.tracks import daily_features
from keelwatch.sources.scratch import materialize
from keelwatch.sources.stored import replace_partitions


def export(pings: DataFrame, path: str) -> DataFrame:
    """Write one feature per vessel and day as newline-delimited GeoJSON, and return the features.

    The affected day partitions are overwritten.
    """
    features = materialize(daily_features(pings))
    replace_partitions(
        features.select("day", "feature").hint("rebalance", "day"),
        path,
        "day",
        file_format="text",
    )
    return features
