"""Tests for model accuracy on held-out data, data leakage and scoring with saved models."""

from __future__ import annotations

import logging
import math
import shutil
from collections import Counter
from datetime import datetime
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest

from keelwatch.models import anomaly, classifier, forecast, incident_verdict, ship_type
from keelwatch.operators.incidents import parse_incidents
from keelwatch.plans import learning
from keelwatch.plans.pings import SEARCH_PINGS_SQL, TYPED_PINGS_SQL, vessel_fixes
from keelwatch.plans.tracks import VOYAGE_SEGMENTS_SQL
from keelwatch.sources.tables import load_table
from tests.support import (
    T0,
    as_report,
    assert_rows_equal,
    make_df,
    great_circle_nm,
    ping,
    to_records,
    run_sql,
    make_track,
    to_sorted_tuples,
    make_mmsi,
    write_tables,
)

REPORTS_WITH_TIME_SQL = (
    f"FROM ais_reports POSITIONAL JOIN (SELECT ts FROM ({TYPED_PINGS_SQL}))"
)


@pytest.fixture(autouse=True)
def reports_are_logged(caplog):
    caplog.set_level(logging.INFO, "keelwatch")


def override_table(data_dir, target_dir, table, sql):
    """Create a data directory with ``table`` replaced by the result of ``sql`` and return its path."""
    target_dir.mkdir()
    for name in {"ais_reports", "incidents"} - {table}:
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    pq.write_table(run_sql(sql, data_dir), target_dir / f"{table}.parquet")
    return str(target_dir)


def accuracy_over_baseline(pairs):
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline."""
    assert len(pairs) >= 200
    num_correct = sum(label == predicted for label, predicted in pairs)
    return (num_correct - max(Counter(label for label, _ in pairs).values())) / len(
        pairs
    )


def load_search_pings(data_dir):
    return {
        (row["mmsi"], row["ts"]): row
        for row in to_records(run_sql(SEARCH_PINGS_SQL, data_dir))
    }


def test_verdict_model_beats_baseline_on_test_split(spark, large_sample_dir, caplog):
    verdicts = dict(
        to_sorted_tuples(
            run_sql("SELECT incident_id, verdict FROM incidents", large_sample_dir)
        )
    )
    scored = to_records(learning.incident_verdict_model(spark, large_sample_dir))
    assert sorted(row["incident_id"] for row in scored) == sorted(verdicts)
    assert all(row["predicted"] and 0 <= row["confidence"] <= 1 for row in scored)
    test_pairs = [
        (verdicts[row["incident_id"]], row["predicted"])
        for row in scored
        if row["split"] == "test"
    ]
    assert accuracy_over_baseline(test_pairs) >= 0.15
    assert "Test accuracy" in caplog.text


def test_ship_type_model_beats_baseline_on_test_split(spark, large_sample_dir):
    scored = learning.ship_type_model(spark, large_sample_dir)
    assert (
        accuracy_over_baseline(
            to_sorted_tuples(
                scored.filter("split = 'test'").select("label", "predicted")
            )
        )
        >= 0.2
    )


def test_vessel_day_label_is_most_frequent_valid_ship_type(spark):
    types_by_vessel = {
        1: ["Tug"] * 2 + ["Cargo"] + [None, "", "Undefined"] * 6,
        2: ["tanker", "Tug"] * 10,
        3: [None, "", "Undefined", None] * 5,
        4: ["Cargo"] * 19,
    }
    fixes = [
        ping(vessel_id, 60 * minute, sog=None, cog=360.0, ship_type=declared_type)
        for vessel_id, types in types_by_vessel.items()
        for minute, declared_type in enumerate(types)
    ]
    examples = ship_type.examples(make_df(spark, fixes)).filter(
        "forall(features, value -> NOT isnan(value))"
    )
    expected = [
        (make_mmsi(1), "Tug", "train"),
        (make_mmsi(2), "Tug", "train"),
        (make_mmsi(3), None, "unlabelled"),
    ]
    assert_rows_equal(examples.select("mmsi", "label", "split"), expected)


def test_held_out_verdicts_and_all_narratives_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    relabel_sql = """SELECT * REPLACE (
        CASE WHEN reported_ts >= '2021-12-22' THEN 'planned' ELSE verdict END AS verdict, '' AS narrative
    ) FROM incidents"""
    data_dirs = sample_dir, override_table(
        sample_dir, tmp_path / "data", "incidents", relabel_sql
    )
    assert_rows_equal(
        *(
            learning.incident_verdict_model(spark, data_dir).drop("split")
            for data_dir in data_dirs
        )
    )


def test_held_out_ship_types_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    relabel_sql = f"""SELECT * EXCLUDE (ts) REPLACE (
        CASE WHEN ts >= '2021-12-22' THEN 'Galleon' ELSE ship_type END AS ship_type
    ) {REPORTS_WITH_TIME_SQL}"""
    data_dirs = sample_dir, override_table(
        sample_dir, tmp_path / "data", "ais_reports", relabel_sql
    )
    assert_rows_equal(
        *(
            learning.ship_type_model(spark, data_dir).drop("label", "split")
            for data_dir in data_dirs
        )
    )


def test_features_are_identical_across_shuffle_partition_counts(spark, sample_dir):
    def compute_features(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        fixes = vessel_fixes(session, sample_dir)
        incidents = parse_incidents(load_table(session, sample_dir, "incidents"))
        return to_sorted_tuples(ship_type.examples(fixes)), to_sorted_tuples(
            incident_verdict.examples(incidents, fixes)
        )

    assert compute_features(1) == compute_features(7)


def test_saved_classifier_scores_unlabelled_data(spark, awkward_dir, tmp_path):
    unlabelled_dir = override_table(
        awkward_dir,
        tmp_path / "data",
        "incidents",
        "SELECT * REPLACE ('' AS verdict) FROM incidents",
    )
    untrained_scores = learning.incident_verdict_model(spark, unlabelled_dir)
    assert set(to_sorted_tuples(untrained_scores.drop("incident_id"))) == {
        ("unlabelled", None, None)
    }

    trained_scores = to_sorted_tuples(
        learning.incident_verdict_model(spark, awkward_dir, str(tmp_path)).drop("split")
    )
    assert all(
        predicted in ("collision", "routine") for _, predicted, _ in trained_scores
    )
    assert_rows_equal(
        learning.incident_verdict_model(spark, unlabelled_dir, str(tmp_path)).drop(
            "split"
        ),
        trained_scores,
    )


def test_forecasts_are_accurate_and_use_no_future_data(
    spark, sample_dir, tmp_path, caplog
):
    pings = load_search_pings(sample_dir)
    forecasts = learning.position_forecast(spark, sample_dir, output_dir=str(tmp_path))
    assert to_sorted_tuples(forecasts.select("mmsi", "ts")) == sorted(
        key for key in pings if key[1] >= datetime(2021, 12, 22)
    )
    assert "holding course and speed" in caplog.text

    errors, displacements = [], []
    for row in to_records(forecasts.filter("true_lat IS NOT NULL")):
        start = pings[row["mmsi"], row["ts"]]
        true_position = (row["true_lat"], row["true_lon"])
        assert row["error_nm"] == pytest.approx(
            great_circle_nm(row["pred_lat"], row["pred_lon"], *true_position), abs=1e-9
        )
        errors.append(row["error_nm"])
        displacements.append(
            great_circle_nm(start["lat"], start["lon"], *true_position)
        )
    assert len(errors) >= 200
    assert median(errors) <= median(displacements) / 5

    cutoff_sql = (
        f"SELECT * EXCLUDE (ts) {REPORTS_WITH_TIME_SQL} WHERE ts < '2021-12-27 12:00'"
    )
    truncated_dir = override_table(
        sample_dir, tmp_path / "data", "ais_reports", cutoff_sql
    )
    columns = ["mmsi", "ts", "pred_lat", "pred_lon"]
    expected = forecasts.filter("ts < TIMESTAMP_NTZ '2021-12-27 12:00:00'").select(
        columns
    )
    for model_dir in (None, str(tmp_path)):
        assert_rows_equal(
            learning.position_forecast(
                spark, truncated_dir, output_dir=model_dir
            ).select(columns),
            expected,
        )


def test_forecast_coordinates_are_valid_for_boundary_positions_and_missing_course(
    spark,
):
    edge_cases = [
        ping(1, 0, 89.999, 0.0, cog=0.0),
        ping(2, 0, 90.0, 0.0),
        ping(3, 0, 0.0, 179.999),
        ping(4, cog=None),
    ]
    without_course = [row | {"cog": 360.0} for row in make_track(5, [-60, 0, 300])]
    scored = to_records(
        forecast.score(
            make_df(spark, edge_cases + without_course), [0.0, 0.3, 0.3], since=T0
        )
    )
    assert len(scored) == 6
    assert all(
        abs(row["pred_lat"]) <= 90 and abs(row["pred_lon"]) <= 180 for row in scored
    )
    assert [row["error_nm"] for row in scored if row["true_lat"]] == [
        pytest.approx(0, abs=0.01)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_lane_clustering_explains_most_variance_and_assigns_nearest_centroid(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    pings_with_course = {
        key: row
        for key, row in load_search_pings(data_dir).items()
        if row["cog"] is not None and row["cog"] < 360
    }
    assignments = to_records(
        learning.traffic_lane_clusters(spark, data_dir, output_dir=str(tmp_path))
    )
    assert len(assignments) == sum(
        row["cog"] >= 0 for row in pings_with_course.values()
    )

    def to_feature_vector(row):
        source_ping = pings_with_course[row["mmsi"], row["ts"]]
        east = 60 * (source_ping["lon"] - 14.245) * math.cos(math.radians(55.225))
        course = math.radians(source_ping["cog"])
        return (
            east,
            60 * (source_ping["lat"] - 55.225),
            25 * math.sin(course),
            25 * math.cos(course),
        )

    vectors = np.array(list(map(to_feature_vector, assignments)))
    centroids = np.array(
        [
            centroid
            for _, centroid in to_sorted_tuples(
                spark.read.parquet(f"{tmp_path}/lane_model")
            )
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert len(centroids) <= 16
    assert np.array_equal(
        [row["centre"] for row in assignments],
        centroids[[row["cluster_no"] for row in assignments]],
    )
    assert np.array_equal(
        [row["cluster_no"] for row in assignments], distances.argmin(axis=1)
    )
    assert np.allclose(
        [row["centre_distance"] for row in assignments], distances.min(axis=1)
    )
    assert (distances.min(axis=1) ** 2).sum() <= 0.24 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_course_speed_and_location_anomalies_score_high(spark, tmp_path):
    times = range(0, 1200, 60)
    lane_pings = [
        row
        for vessel_id in range(30)
        for row in make_track(
            vessel_id, times, sog=10.1 + vessel_id / 20, cog=91.0 + vessel_id / 2
        )
    ]
    anomaly.train(make_df(spark, lane_pings), f"{tmp_path}/model")
    voyages = (
        make_track(1, times)
        + make_track(2, times, there_at=1200, cog=270.0)
        + make_track(3, range(0, 300, 60), sog=30.0)
    )
    scored = anomaly.score(
        make_df(spark, voyages + make_track(4, times, 0.0, 0.0)),
        anomaly.load(spark, f"{tmp_path}/model"),
    )
    normal, wrong_way, speeding, off_lane = sorted(
        to_records(scored), key=lambda row: row["mmsi"]
    )
    assert normal["anomaly_score"] < 0.5
    assert wrong_way["course_score"] > 5 > 0.5 > wrong_way["speed_score"]
    assert speeding["speed_score"] > 5 > 0.5 > speeding["course_score"]
    assert off_lane["anomaly_score"] == off_lane["place_score"] > 5


def test_outliers_in_training_data_rank_above_lane_traffic(spark, tmp_path):
    times = range(0, 1800, 60)
    lane_pings = [
        row
        for vessel_id in range(12)
        for row in make_track(
            vessel_id, times, sog=9.0 + vessel_id / 2, cog=86.0 + vessel_id
        )
    ]
    outliers = make_track(98, times, 56.0, sog=45.0, ship_type="Tanker") + make_track(
        99, times, 54.4
    )
    data_dir = write_tables(tmp_path, ais_reports=map(as_report, lane_pings + outliers))
    ranked = (
        learning.track_anomaly_scores(spark, data_dir)
        .orderBy("anomaly_score", ascending=False)
        .collect()
    )
    assert [row.mmsi for row in ranked[:2]] == [make_mmsi(98), make_mmsi(99)]
    assert ranked[1].anomaly_score > 2 * ranked[2].anomaly_score


def test_random_forest_learns_high_cardinality_labels(spark, tmp_path):
    features_expr = (
        "transform(sequence(0, 6), bit -> double(getbit(id % 120, bit))) AS features"
    )
    examples = spark.range(1200).selectExpr(
        "'type ' || id % 120 AS label", "'train' AS split", features_expr
    )
    model = classifier.train(examples, f"{tmp_path}/model")
    assert (
        classifier.score(examples, model)
        .filter("predicted = label")
        .select("label")
        .distinct()
        .count()
        == 120
    )


def test_anomaly_scores_have_one_row_per_voyage(spark, awkward_dir):
    columns = ["mmsi", "start_ts", "end_ts", "fixes"]
    scored = learning.track_anomaly_scores(spark, awkward_dir)
    assert_rows_equal(
        scored.select(columns),
        run_sql(VOYAGE_SEGMENTS_SQL, awkward_dir).select(columns),
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.incident_verdict_model,
        learning.ship_type_model,
        learning.position_forecast,
        learning.traffic_lane_clusters,
        learning.track_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
