"""Tests for incremental table jobs: idempotent reruns, late-arriving data and failure recovery."""

from __future__ import annotations

import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from keelwatch import Period
from keelwatch.jobs import archive, closest_approach, daily_closest, name_history
from keelwatch.operators import timeline
from keelwatch.operators.cleaning import valid_pings
from keelwatch.plans import incidents
from keelwatch.plans.archive import ARCHIVE_MANIFEST_SQL
from keelwatch.plans.closest import CLOSEST_APPROACH_SQL
from keelwatch.sources import files, scratch
from keelwatch.sources.stored import PartitionedTable, replace_partitions
from keelwatch.sources.tables import SCHEMAS, load_table
from tests.support import (
    LAT,
    as_message,
    as_report,
    assert_matches_sql,
    assert_rows_equal,
    ts_at,
    make_df,
    ping,
    get_physical_plan,
    to_sorted_tuples,
    make_mmsi,
)

DAY = 86_400


def reports(spark, *pings):
    return make_df(spark, map(as_report, pings), SCHEMAS["ais_reports"])


def make_feed_df(spark, *messages):
    return make_df(spark, messages, SCHEMAS["ais_feed"])


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def test_store_fixes_overwrites_only_day_partitions_in_input(spark, tmp_path):
    archive.store_fixes(
        reports(spark, ping(1), ping(1, DAY), ping(2, DAY)), str(tmp_path)
    )
    stored_df = archive.store_fixes(
        reports(spark, ping(3, DAY), ping(3, DAY)), str(tmp_path)
    )
    assert_rows_equal(
        stored_df.select("mmsi", "ts"),
        [(make_mmsi(1), ts_at(0)), (make_mmsi(3), ts_at(DAY))],
    )

    second_day_df = archive.read_fixes(
        spark, str(tmp_path), Period(ts_at(DAY), ts_at(DAY + 1))
    )
    assert_rows_equal(second_day_df, [ping(3, DAY)])
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(second_day_df)


def test_add_fixes_merges_late_reports_and_preserves_corrections(spark, tmp_path):
    archive.store_fixes(reports(spark, ping(1), ping(2), ping(3)), str(tmp_path))
    archive.merge_feed(
        make_feed_df(spark, as_message(ping(3, sog=12.0), 1)), str(tmp_path)
    )
    late_df = reports(spark, *(ping(vessel, sog=9.0) for vessel in (2, 3, 4)))
    for _ in range(2):
        stored_df = archive.add_fixes(late_df, str(tmp_path)).select("mmsi", "sog")
        assert_rows_equal(
            stored_df,
            [
                (make_mmsi(1), 10.0),
                (make_mmsi(2), 9.0),
                (make_mmsi(3), 12.0),
                (make_mmsi(4), 9.0),
            ],
        )


def test_quarantine_overwrites_only_rejects_from_same_source(spark, tmp_path):
    for source, vessel in [("in/november", 1), ("in/december", 2), ("in/december", 3)]:
        rejected_df = archive.quarantine(
            reports(spark, ping(vessel, lat=91.0), ping(9)), str(tmp_path), source
        )
        assert_rows_equal(
            rejected_df.select("mmsi", "reason"),
            [(str(make_mmsi(vessel)), "lat_range")],
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "source", "mmsi"
    )
    assert_rows_equal(
        quarantine_df,
        [("in/november", str(make_mmsi(1))), ("in/december", str(make_mmsi(3)))],
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_merge_keeps_latest_received_message_regardless_of_batch_order(
    spark, tmp_path, order
):
    archive.store_fixes(reports(spark, ping(1), ping(2), ping(2, DAY)), str(tmp_path))
    original_files = list_data_files(tmp_path / "fixes/day=2021-12-14")
    batches = [
        [
            as_message(ping(1, sog=1.0), 9, delay_s=5),
            as_message(ping(3, sog=1.0), 1),
            as_message(ping(2), 4, -1),
        ],
        [
            as_message(ping(1, sog=None), 2, delay_s=3 * DAY),
            as_message(ping(3, sog=2.0), 3),
        ],
    ]
    for batch_index in order:
        merged_df = archive.merge_feed(
            make_feed_df(spark, *batches[batch_index]), str(tmp_path)
        )
    expected = [
        (make_mmsi(1), None, "updated"),
        *[(make_mmsi(2), 10.0, "archive")] * 2,
        (make_mmsi(3), 2.0, "inserted"),
    ]
    assert_rows_equal(merged_df.select("mmsi", "sog", "origin"), expected)
    assert list_data_files(tmp_path / "fixes/day=2021-12-14") == original_files != []


def test_fixes_are_shuffled_once_on_store_and_not_on_publish(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = []

    def count_shuffles(df, *args, **kwargs):
        shuffle_counts.append(
            len(re.findall(r"\(\d+\) Exchange", get_physical_plan(df)))
        )
        replace_partitions(df, *args, **kwargs)

    monkeypatch.setattr("keelwatch.sources.stored.replace_partitions", count_shuffles)
    archive.store_fixes(reports(spark, ping(1), ping(1), ping(2, DAY)), str(tmp_path))
    merged_df = archive.merge_feed(
        make_feed_df(spark, as_message(ping(1), 1)), str(tmp_path)
    )
    assert_rows_equal(
        merged_df.select("mmsi", "origin"),
        [(make_mmsi(1), "updated"), (make_mmsi(2), "archive")],
    )
    assert shuffle_counts == [1, 0]


def test_skewed_timestamp_is_deduplicated_before_range_partitioning(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_in_ranges = archive._in_ranges
    monkeypatch.setattr(timeline, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(
        archive,
        "_in_ranges",
        lambda df: row_counts.append(df.count()) or original_in_ranges(df),
    )
    duplicates = [ping(1, sog=i / 1000) for i in range(20_000)]
    assert_rows_equal(
        archive.store_fixes(reports(spark, *duplicates), str(tmp_path)).select("sog"),
        [(0.0,)],
    )
    merged_df = archive.merge_feed(
        make_feed_df(spark, *map(as_message, duplicates, range(len(duplicates)))),
        str(tmp_path),
    )
    assert_rows_equal(merged_df.select("sog", "origin"), [(19.999, "updated")])
    assert row_counts == [1, 2]


def test_merge_interrupted_after_partition_delete_loses_no_data(
    spark, tmp_path, monkeypatch
):
    archive.store_fixes(reports(spark, ping(1)), str(tmp_path))
    changes_df = make_feed_df(spark, as_message(ping(2), 1))

    def delete_partition_and_fail(table, df):
        shutil.rmtree(tmp_path / "fixes/day=2021-12-13")
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(PartitionedTable, "_publish", delete_partition_and_fail)
        archive.merge_feed(changes_df, str(tmp_path))
    merged_df = archive.merge_feed(changes_df, str(tmp_path))
    assert_rows_equal(
        merged_df.select("mmsi", "origin"),
        [(make_mmsi(1), "archive"), (make_mmsi(2), "inserted")],
    )


def test_task_retries_do_not_affect_results(spark, sample_dir, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    raw_df = load_table(spark, sample_dir, "ais_reports")
    flaky_df = raw_df.mapInArrow(fail_on_first_attempt, raw_df.schema)
    assert scratch.materialize(flaky_df).count() == raw_df.count()
    stored_df = archive.store_fixes(flaky_df, str(tmp_path))
    assert_matches_sql(
        archive.build_manifest(stored_df), ARCHIVE_MANIFEST_SQL, sample_dir
    )
    assert_matches_sql(
        closest_approach.find_closest_approach(valid_pings(flaky_df)).event,
        CLOSEST_APPROACH_SQL,
        sample_dir,
    )


def test_backfill_resumes_unfinished_days_and_detects_jumps_from_earlier_days(
    spark, tmp_path, monkeypatch
):
    # Vessel 3 ends the first day far away, so its last-day ping between the other two vessels counts as a jump.
    stationary_pings = [
        ping(vessel, day * DAY, LAT + vessel / 100)
        for vessel in (1, 2)
        for day in (0, 2)
    ]
    pings_df = make_df(
        spark,
        [
            *stationary_pings,
            ping(3, 50),
            ping(3, 60, LAT + 0.5),
            ping(3, 2 * DAY, LAT + 0.011),
        ],
    )
    path = str(tmp_path)
    days = [date(2021, 12, day) for day in (13, 14, 15)]
    original_replace = PartitionedTable.replace

    def commit_once_and_fail(table, df):
        original_replace(table, df)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(PartitionedTable, "replace", commit_once_and_fail)
        daily_closest.backfill(pings_df, path, days[0], days[-1], days_per_commit=1)
    committed_files = list_data_files(tmp_path)

    expected = [
        (days[0], 1, make_mmsi(2)),
        (days[1], 0, None),
        (days[2], 1, make_mmsi(2)),
    ]
    assert_rows_equal(
        daily_closest.backfill(pings_df, path, days[0], days[-1]).select(
            "day", "pairs", "mmsi_b"
        ),
        expected,
    )
    assert list_data_files(tmp_path / "day=2021-12-13") == committed_files != []

    daily_closest.backfill(pings_df.limit(0), path, days[0], days[0], redo=True)
    assert_rows_equal(
        spark.read.parquet(path).select("day", "pairs", "mmsi_b"),
        [(days[0], 0, None), *expected[1:]],
    )


def test_late_report_splits_name_history_period_idempotently(spark, tmp_path):
    def merge_names(*name_reports):
        rows = [
            (str(make_mmsi(vessel)), ts_at(day * DAY), name, None, None)
            for vessel, day, name in name_reports
        ]
        return to_sorted_tuples(
            name_history.merge_delivery(
                make_df(spark, rows, SCHEMAS["static_reports"]), str(tmp_path)
            )
        )

    other_reports = [(vessel, 0, "BERTA") for vessel in range(2, 30)]
    unchanged_periods = [
        (make_mmsi(vessel), ts_at(0), None, "BERTA", 1) for vessel in range(2, 30)
    ]
    initial_periods = merge_names(
        (1, 0, "anna@@"), (1, 4, "ANNA"), (1, 60, "ANNA"), *other_reports
    )
    assert initial_periods == [
        (make_mmsi(1), ts_at(0), None, "ANNA", 3),
        *unchanged_periods,
    ]
    original_files = list_data_files(tmp_path / "declared_names/month=2022-02-01")
    split_periods = [
        (make_mmsi(1), ts_at(0), ts_at(2 * DAY), "ANNA", 1),
        (make_mmsi(1), ts_at(2 * DAY), ts_at(4 * DAY), "CLARA", 1),
        (make_mmsi(1), ts_at(4 * DAY), None, "ANNA", 3),
    ]
    for _ in range(2):
        assert (
            merge_names((1, 2, "CLARA"), (1, 4, "ZOE"), (1, 5, "ANNA"))
            == split_periods + unchanged_periods
        )
    assert (
        list_data_files(tmp_path / "declared_names/month=2022-02-01")
        == original_files
        != []
    )


def test_stored_incident_tracks_match_summary_point_counts(
    spark, awkward_dir, tmp_path
):
    summary_df = incidents.incident_reconstruction(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/incident_tracks").select(
        "incident_id", "mmsi", "ts", "lat", "lon"
    )
    expected_df = summary_df.selectExpr(
        "incident_id", "points_a + points_b AS points"
    ).filter("points > 0")
    assert_rows_equal(stored_df.distinct().groupBy("incident_id").count(), expected_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_staged_output_is_published_atomically(spark, tmp_path):
    path = f"{tmp_path}/models/first"
    with pytest.raises(OSError, match="disk full"), scratch.draft_of(
        spark, path
    ) as staging_dir:
        files.write_text(spark, f"{staging_dir}/half", "")
        raise OSError("disk full")
    with scratch.draft_of(spark, path) as staging_dir:
        files.write_text(spark, f"{staging_dir}/whole", "")
    assert files.list_names(spark, path) == ["whole"]
    with pytest.raises(FileExistsError), scratch.draft_of(spark, path):
        pass


def test_scratch_scope_removes_only_its_own_directories(spark):
    dir_before = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        dir_inside = scratch.create_scratch_folder(spark)
        assert files.exists(spark, dir_inside)
    dir_after = scratch.create_scratch_folder(spark)
    assert [
        files.exists(spark, path) for path in (dir_before, dir_inside, dir_after)
    ] == [True, False, True]


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)
