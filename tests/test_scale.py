"""Query plan properties that determine whether a job scales to 1000x the data."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from keelwatch.functions.motion import velocity
from keelwatch.jobs import archive
from keelwatch.operators import (
    cleaning,
    closest,
    courses,
    incidents,
    joins,
    proximity,
    search,
    timeline,
    tracks,
)
from keelwatch.operators.components import connected_components
from keelwatch.plans import learning
from keelwatch.sources import files
from keelwatch.sources.scratch import materialize, get_checkpoint_dir
from keelwatch.sources.tables import SCHEMAS
from tests.support import (
    LAT,
    LON,
    as_report,
    assert_rows_equal,
    ts_at,
    make_df,
    great_circle_nm,
    ping,
    get_physical_plan,
    destination_point,
    to_sorted_tuples,
    make_mmsi,
    write_tables,
)

ROWS = 120_000
TASKS = 16


@pytest.fixture(scope="module")
def pings(spark):
    """Materialized skewed pings: a third from one vessel, a third duplicates of one ping, the rest normal traffic."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = make_df(session, [ping(0)]).selectExpr(
        "*", f"explode(sequence(1, {ROWS})) AS n"
    )
    column_exprs = {
        "mmsi": "mmsi + CASE n % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 + n % 1000 END",
        "ts": "ts + INTERVAL 10 SECONDS * IF(n % 3 = 1, 0, n DIV 3 * 3)",
    }
    return materialize(
        numbered_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ).drop("n")
    )


@pytest.fixture(autouse=True)
def every_input_counts_as_large(monkeypatch):
    monkeypatch.setattr(timeline, "ONE_TASK_BYTES", 0)


@pytest.fixture
def unstored_search(monkeypatch):
    """Skip materializing the search result so that its query plan can be inspected."""
    monkeypatch.setattr(
        search,
        "materialize",
        lambda df: materialize(df) if "copies" in df.columns else df,
    )


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle in the plan, largest first."""
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+).*\n.*- Exchange",
        get_executed_plan(df),
    )
    return sorted(map(float, row_counts), reverse=True)


@pytest.mark.parametrize(
    "step",
    [
        cleaning.first_per_instant,
        search.search_pings,
        lambda pings: tracks.legs(cleaning.first_per_instant(pings)),
        lambda pings: timeline.with_neighbours(
            cleaning.first_per_instant(pings), ["mmsi"], ["ts"], ["ts"]
        ),
    ],
    ids=["fixes", "search", "legs", "neighbours"],
)
def test_hot_key_does_not_skew_partitions(pings, step, unstored_search):
    partition_sizes = (
        step(pings)
        .select(spark_partition_id().alias("task"), "*")
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.max() < 2 * partition_sizes.sum() / TASKS


def test_key_with_constant_timestamp_is_split_across_partitions_with_exact_steps(pings):
    rng = random.Random(0)
    same_ts_pings = [
        ping(1, 60, rng.uniform(55.0, 55.4), rng.uniform(13.8, 14.7))
        for _ in range(20_000)
    ]
    rows = [
        ping(1, 0),
        *same_ts_pings,
        *same_ts_pings[:100],
        ping(1, 9000, 55.4),
        ping(2, 0),
        ping(2, 60),
    ]
    sorted_rows = sorted(
        (row["mmsi"], row["ts"], row["lat"], row["lon"]) for row in rows
    )
    expected = [
        (*curr, great_circle_nm(*prev[2:], *curr[2:]) if prev[0] == curr[0] else 0.0)
        for prev, curr in pairwise([(None,), *sorted_rows])
    ]
    input_df = make_df(pings.sparkSession, rows).select("mmsi", "ts", "lat", "lon")
    assert_rows_equal(
        search.with_steps(input_df).drop("prev_lat", "prev_lon"), expected
    )
    expected_by_key = {row[:2]: row[:4] for row in reversed(expected) if row[-1] <= 5}
    assert_rows_equal(
        search.drop_jumps_and_duplicates(input_df), expected_by_key.values()
    )

    assert timeline.is_skewed(input_df.distinct(), ["mmsi"])
    lagged_df = timeline.with_previous_in_ranges(
        input_df.distinct(), ["mmsi"], ["lat"], cleaning.ping_order(input_df)
    )
    partition_sizes = (
        lagged_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.max() < len(same_ts_pings) / 3


@pytest.mark.parametrize(
    ("seconds", "crowded"),
    [("id * 10", False), ("id / 100", True), ("id DIV 1000 * 3600", True)],
    ids=["steady", "burst", "whole hours"],
)
def test_hot_key_is_skewed_only_when_timestamps_are_clustered(pings, seconds, crowded):
    ts_expr = (
        f"TIMESTAMP_NTZ '2021-12-01 00:00:00' + INTERVAL 1 SECOND * ({seconds}) AS ts"
    )
    assert (
        timeline.is_skewed(
            pings.sparkSession.range(ROWS).selectExpr("1 AS mmsi", ts_expr), ["mmsi"]
        )
        is crowded
    )


def test_deduplicates_before_shuffle(pings, unstored_search):
    for step in (cleaning.first_per_instant, search.search_pings):
        assert max(get_shuffle_row_counts(step(pings))) < 0.7 * ROWS


@pytest.mark.parametrize(
    "step",
    [
        search.search_pings,
        lambda fixes: timeline.with_neighbours(fixes, ["mmsi"], ["lat"], ["ts"]),
    ],
    ids=["search", "neighbours"],
)
def test_only_bucket_boundary_rows_are_shuffled_twice(pings, step, unstored_search):
    total_count, boundary_count = get_shuffle_row_counts(
        step(pings.where("mmsi % 10000 = 0"))
    )
    assert boundary_count < total_count / 50


@pytest.mark.parametrize(
    "question",
    [incidents.witnesses, incidents.responders],
    ids=lambda step: step.__name__,
)
def test_only_pings_near_incident_are_shuffled(pings, question):
    incidents_df = make_df(
        pings.sparkSession,
        [(1, ts_at(90_000), "1", "2", LAT, LON, None, None)],
        SCHEMAS["incidents"],
    )
    pilot_df = pings.withColumn("ship_name", lit("PILOT"))
    assert (
        max(
            get_shuffle_row_counts(
                question(incidents.parse_incidents(incidents_df), pilot_df)
            )
        )
        < ROWS / 100
    )


def test_witness_search_scans_pings_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # Deduplication keeps vessel 2's distant ping as its fix because it sorts first in ping order.
    pings_df = make_df(
        spark, [ping(1), ping(1, 600), ping(1, 601), ping(2), ping(2, lat=LAT - 1)]
    )
    incidents_df = make_df(
        spark, [(7, ts_at(0), "1", "2", LAT, LON, None, None)], SCHEMAS["incidents"]
    )
    result_df = incidents.witnesses(
        incidents.parse_incidents(incidents_df),
        pings_df.mapInArrow(count_rows, pings_df.schema),
    )
    assert_rows_equal(result_df, [(7, make_mmsi(1), 2, 0.0, ts_at(0))])
    assert rows_read.value == 5


def make_dense_fleet(spark, centre):
    rng = random.Random(0)
    positions = (
        destination_point(*centre, rng.uniform(0, 360), 6 * rng.random() ** 0.5)
        for _ in range(500)
    )
    fleet = [
        ping(n, 0, *pos, sog=rng.uniform(5, 20), cog=rng.uniform(0, 360))
        for n, pos in enumerate(positions)
    ]
    return materialize(
        make_df(spark, fleet).select("mmsi", "ts", "lat", "lon", "sog", "cog")
    )


def test_course_warnings_prune_most_pairs_in_range(spark):
    fleet_df = make_dense_fleet(spark, (LAT, LON))
    candidates_df = courses.converging_pairs(
        fleet_df.withColumns(velocity("sog", "cog").columns("knots")), 0.1, 10, 0.25
    )
    assert (
        candidates_df.select("mmsi_a", "mmsi_b").distinct().count()
        < proximity.pairs_within(fleet_df, 5).count() / 4
    )


def test_course_warnings_have_bounded_shuffle_volume(spark):
    fleet_df = make_dense_fleet(spark, (LAT, LON))
    assert (
        fleet_df.count()
        <= sum(get_shuffle_row_counts(courses.collision_course_warnings(fleet_df)))
        < 3 * fleet_df.count()
    )


@pytest.mark.parametrize("centre", [(LAT, LON), (-87.0, 180.0), (87.78, 0.0)])
def test_projected_path_pruning_matches_all_pairs_warnings(spark, monkeypatch, centre):
    fleet_df = make_dense_fleet(spark, centre)
    warnings = to_sorted_tuples(courses.collision_course_warnings(fleet_df))
    monkeypatch.setattr(courses, "_POLAR_LOOKAHEADS", 400)
    assert len(warnings) > 100
    assert_rows_equal(courses.collision_course_warnings(fleet_df), warnings)


def test_fixes_with_equal_scores_are_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    reports = [
        as_report(ping(vessel, seconds))
        for vessel in range(10)
        for seconds in range(0, 3000, 10)
    ]
    scores_df = learning.track_anomaly_scores(
        spark, write_tables(tmp_path, ais_reports=reports)
    )
    assert max(get_shuffle_row_counts(scores_df)) < len(reports) / 10
    voyages = [
        (row.start_ts, row.end_ts, row.fixes, row.peak_ts)
        for row in scores_df.collect()
    ]
    assert voyages == [(ts_at(0), ts_at(2990), 300, ts_at(2990))] * 10


def test_archive_load_reads_each_report_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    reports_df = make_df(
        spark,
        map(as_report, [ping(1), ping(2), ping(3, lat=91.0)]),
        SCHEMAS["ais_reports"],
    )
    assert (
        archive.load_reports(
            reports_df.mapInArrow(count_rows, reports_df.schema), str(tmp_path), "test"
        ).count()
        == 2
    )
    assert rows_read.value == 3


def test_connected_components_leaves_only_final_result_in_checkpoint_dir(spark):
    initial_entries = files.list_names(spark, get_checkpoint_dir(spark))
    connected_components(spark.range(8).selectExpr("id", "id + 1"), task_edges=2)
    assert (
        len(files.list_names(spark, get_checkpoint_dir(spark)))
        == len(initial_entries) + 1
    )


@pytest.mark.parametrize(
    "pair_up",
    [closest.candidate_pairs, lambda pings: proximity.pairs_within(pings, 0.1)],
    ids=["cells", "radius"],
)
def test_pairing_uses_equi_join_on_time_and_cell_with_one_shuffle(pings, pair_up):
    pairs_df = pair_up(search.materialize_search_pings(pings))
    plan = get_executed_plan(pairs_df)
    assert re.findall(r"\w*(?:Join|Exchange|Product)", plan) == [
        "SortMergeJoin",
        "Exchange",
        "ReusedExchange",
    ]
    assert re.search(
        r"Left keys \[[34]\]: \[\w*ts#\d+, (cube_x|block_lat)",
        get_physical_plan(pairs_df),
    )


def test_skewed_window_join_returns_all_fixes_for_each_window(spark):
    fixes_df = make_df(spark, [ping(1, seconds) for seconds in range(-700, 701, 100)])
    events_df = make_df(spark, [ping(1)]).selectExpr(
        "explode(sequence(1, 5000)) AS event_id",
        "mmsi AS mmsi_a",
        "0L AS mmsi_b",
        "ts AS event_ts",
    )
    result_df = tracks.fixes_in_windows(
        tracks.windows_around(events_df, "event_ts"), fixes_df
    )
    assert "_left_part" in get_physical_plan(result_df)
    assert result_df.count() == result_df.distinct().count() == 5000 * 13


def test_search_on_typed_pings_pushes_filters_down_to_scan(pings):
    pushed_filters = re.search(
        "PushedFilters: (.*)", get_physical_plan(search.transit_pings(pings))
    ).group(1)
    assert all(
        f"GreaterThanOrEqual({name}," in pushed_filters
        for name in ("ts", "lat", "lon", "sog")
    )
