"""Queries that train a model, save it to the output directory, and use it for scoring.

If the output directory already contains a model, it is loaded and training is skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelwatch.config import DEFAULT_SEARCH, Search
from keelwatch.functions.clock import timestamp_literal
from keelwatch.models import (
    TEST_FROM,
    anomaly,
    classifier,
    forecast,
    incident_verdict,
    lanes,
    ship_type,
)
from keelwatch.operators.incidents import parse_incidents
from keelwatch.plans.pings import stored_search_pings, valid_pings, vessel_fixes
from keelwatch.sources.files import exists
from keelwatch.sources.scratch import make_scratch_path, materialize
from keelwatch.sources.tables import load_table


def _model_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or make_scratch_path(spark, 'models')}/{name}_model"


def _classify(examples: DataFrame, path: str) -> DataFrame:
    examples = materialize(examples)
    model = (
        classifier.load(path)
        if exists(examples.sparkSession, path)
        else classifier.train(examples, path)
    )
    predictions = classifier.score(examples, model)
    classifier.report_accuracy(predictions)
    return predictions


def incident_verdict_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Predict each incident's verdict from vessel movement, using a model trained on labelled incidents."""
    incidents = parse_incidents(load_table(spark, data_dir, "incidents"))
    examples = incident_verdict.examples(
        incidents, valid_pings(spark, data_dir, through="sog"), test_from
    )
    return _classify(examples, _model_path(spark, output_dir, "verdict")).drop("label")


def ship_type_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Predict the ship type for each vessel and day, using only that day's movement features."""
    examples = ship_type.examples(
        vessel_fixes(spark, data_dir, through="ship_type"), test_from
    )
    return _classify(examples, _model_path(spark, output_dir, "ship_type")).drop(
        "confidence"
    )


def position_forecast(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Forecast each moving vessel's position five minutes ahead, for search pings at or after ``test_from``."""
    path = _model_path(spark, output_dir, "forecast")
    in_training_period = col("ts") < timestamp_literal(test_from)
    if exists(spark, path):
        weights = forecast.load(spark, path)
    else:
        weights = forecast.train(
            vessel_fixes(spark, data_dir, through="cog").filter(in_training_period),
            path,
        )
    pings = stored_search_pings(spark, data_dir, search, "sog", "cog")
    predictions = materialize(forecast.score(pings, weights, since=test_from))
    forecast.report_error(predictions)
    return predictions.drop("baseline_error_nm")


def traffic_lane_clusters(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each search ping to a traffic lane by clustering on position and course."""
    path = _model_path(spark, output_dir, "lane")
    features = lanes.build_lane_features(
        stored_search_pings(spark, data_dir, search, "cog"), search.area
    )
    return lanes.score(
        features,
        lanes.load(spark, path) if exists(spark, path) else lanes.train(features, path),
    )


def track_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each voyage by how anomalous its positions, speeds and courses are relative to other vessels."""
    path = _model_path(spark, output_dir, "anomaly")
    fixes = anomaly.materialize_by_track(
        vessel_fixes(spark, data_dir, through="ship_type").drop("ship_name")
    )
    return anomaly.score(
        fixes,
        (
            anomaly.load(spark, path)
            if exists(spark, path)
            else anomaly.train(fixes, path)
        ),
    )
