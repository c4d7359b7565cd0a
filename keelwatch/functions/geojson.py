"""Serialize columns as GeoJSON (RFC 7946)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, size, struct, to_json, transform, when


def feature(points: Column, properties: Column) -> Column:
    """Serialize an array of ``lat``/``lon`` structs as a single-line Feature: a LineString, or a Point if only one.

    ``properties`` is a struct; its null fields are omitted.
    """
    positions = transform(points, lambda point: array(point["lon"], point["lat"]))

    def to_feature_json(geometry_type: str, coordinates: Column) -> Column:
        geometry = struct(
            lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        )
        return to_json(
            struct(
                lit("Feature").alias("type"),
                geometry.alias("geometry"),
                properties.alias("properties"),
            )
        )

    return when(size(points) == 1, to_feature_json("Point", positions[0])).otherwise(
        to_feature_json("LineString", positions)
    )
