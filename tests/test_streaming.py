"""Streams must give the same rows wherever their batches end and however they were stopped."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keelwatch.plans import streams as plans
from keelwatch.sources.feed_folder import close_feed, read_feed, replay, send_heartbeat
from keelwatch.sources.tables import SCHEMAS, load_table
from keelwatch.streaming import alerts, ingest, summaries
from keelwatch.streaming.change_log import ChangeLog
from keelwatch.streaming.runner import OutOfOrderError, StreamOutput
from tests import fleet
from tests.support import (
    LAT,
    make_arrow_table,
    as_message,
    assert_matches_sql,
    assert_rows_equal,
    ts_at,
    make_df,
    ping,
    to_sorted_tuples,
    make_mmsi,
    write_tables,
)

SQL_BY_JOB = {
    ingest.ingest_fixes: plans.FEED_FIXES_SQL,
    alerts.flag_jumps: plans.FEED_JUMPS_SQL,
    alerts.alert_on_contacts: plans.FEED_CONTACTS_SQL,
    alerts.track_hourly_closest: plans.HOURLY_CLOSEST_SQL,
    alerts.report_crossings: plans.AREA_CROSSINGS_SQL,
    alerts.alert_on_silence: plans.SILENCES_SQL,
    summaries.count_cell_traffic: plans.CELL_TRAFFIC_SQL,
    summaries.close_voyages: plans.FEED_VOYAGES_SQL,
    summaries.track_latest_positions: plans.LATEST_POSITIONS_SQL,
    summaries.monitor_health: plans.FEED_HEALTH_SQL,
}


class StreamingJobHarness:
    """A folder that receives messages, and one job that is started on it again and again."""

    def __init__(self, spark, folder, start):
        self.spark, self.start = spark, start
        self.folder = f"{folder}/feed"
        self.output = StreamOutput(f"{folder}/out", state_partitions=2)
        Path(self.folder).mkdir()

    def receive(self, messages):
        name = f"{len(list(Path(self.folder).iterdir()))}.parquet"
        unfinished = Path(self.folder, f".{name}")
        pq.write_table(make_arrow_table(messages, SCHEMAS["ais_feed"]), unfinished)
        unfinished.rename(unfinished.with_name(name))

    def run(self):
        return self.start(read_feed(self.spark, self.folder), self.output).wait()

    def lose_last_commit(self):
        """What a crash leaves behind if it comes after a batch has written everything."""
        for commits in Path(self.output.path("checkpoints")).glob("*/commits"):
            last = max(int(file.name) for file in commits.glob("[0-9]*"))
            (commits / str(last)).unlink()
            (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory):
    """The outcomes of the selected jobs, stopped twice in the middle of a meeting and once by a crash."""
    messages = sorted(fleet.tables()["ais_feed"], key=itemgetter("received_at"))
    first, second = (
        sum(row["received_at"] < ts_at(seconds) for row in messages)
        for seconds in (3605, 22_000)
    )

    def run(start, folder):
        session = spark.newSession()
        if start is alerts.report_crossings:
            start = partial(
                start, areas=load_table(session, awkward_dir, "watch_areas")
            )
        feed = StreamingJobHarness(session, folder, start)
        for delivery in (messages[:first], messages[first:second]):
            feed.receive(delivery)
            feed.run()
        feed.lose_last_commit()
        feed.run()
        feed.receive(messages[second:])
        close_feed(session, feed.folder)
        return feed.run().toArrow()

    selected = [
        item.callspec.params["job"]
        for item in request.session.items
        if "interrupted" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in selected
        }


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_stops_and_a_repeated_batch_neither_lose_nor_double_a_row(
    job, interrupted, awkward_dir
):
    assert_matches_sql(interrupted[job].result(), SQL_BY_JOB[job], awkward_dir)


def test_messages_that_are_no_fixes_are_set_aside_with_their_reason(spark, tmp_path):
    feed = StreamingJobHarness(spark, tmp_path, ingest.ingest_fixes)
    delays = {1: 3600, 2: 3600.5, 3: -0.5}
    feed.receive(
        [
            *(as_message(ping(n), n, delay) for n, delay in delays.items()),
            as_message(ping(4, lat=91.0), 4),
        ]
    )
    close_feed(spark, feed.folder)
    assert_rows_equal(feed.run().select("msg_id"), [(1,)])
    assert Path(feed.output.path("fixes/day=2021-12-13")).is_dir()
    for table, expected in {
        "untimely": [(2, "late"), (3, "early")],
        "quarantine": [(4, "invalid")],
    }.items():
        assert_rows_equal(
            spark.read.parquet(feed.output.path(table)).select("msg_id", "reason"),
            expected,
        )


def test_an_alert_is_raised_while_the_feed_runs_and_waits_for_the_slowest_timely_message(
    spark, tmp_path
):
    feed = StreamingJobHarness(spark, tmp_path, alerts.alert_on_contacts)
    feed.receive([as_message(ping(1), 1), as_message(ping(9, 3600), 2, delay_s=0)])
    assert feed.run().isEmpty()
    feed.receive([as_message(ping(2, lat=LAT + 0.001), 3, delay_s=3600)])
    send_heartbeat(spark, feed.folder, ts_at(3610))
    assert to_sorted_tuples(feed.run().select("mmsi_a", "mmsi_b", "event_ts")) == [
        (make_mmsi(1), make_mmsi(2), ts_at(0))
    ]


def test_a_silence_is_reported_without_the_vessel_returning_unless_a_slow_message_fills_it(
    spark, tmp_path
):
    feed = StreamingJobHarness(spark, tmp_path, alerts.alert_on_silence)
    feed.receive(
        [
            as_message(ping(1), 1),
            as_message(ping(2), 2),
            as_message(ping(9, 700, sog=0.0), 3),
        ]
    )
    feed.run()
    feed.receive(
        [
            as_message(ping(2, 600, sog=0.0), 4, delay_s=3000),
            as_message(ping(9, 4400, sog=0.0), 5),
        ]
    )
    assert to_sorted_tuples(feed.run().select("mmsi", "last_ts")) == [
        (make_mmsi(1), ts_at(0))
    ]


def test_with_an_interval_a_job_keeps_running_and_picks_up_new_files(spark, tmp_path):
    feed = StreamingJobHarness(spark, tmp_path, summaries.track_latest_positions)
    job = feed.start(
        read_feed(spark, feed.folder), replace(feed.output, interval="200 milliseconds")
    )
    (query,) = job.queries
    try:
        for number, (seconds, latest) in enumerate([(10, 10), (5, 10), (20, 20)]):
            feed.receive([as_message(ping(1, seconds), number, delay_s=60)])
            query.processAllAvailable()
            assert to_sorted_tuples(job.results().select("ts")) == [(ts_at(latest),)]
    finally:
        query.stop()


def test_a_replay_in_many_batches_hands_every_last_fix_over(
    spark, sample_dir, tmp_path
):
    feed = replay(
        load_table(spark, sample_dir, "ais_feed"), str(tmp_path), min_batches=5
    )
    judged = alerts.flag_jumps(
        feed, StreamOutput(str(tmp_path), state_partitions=2)
    ).wait()
    assert_matches_sql(judged, plans.FEED_JUMPS_SQL, sample_dir)


def test_a_change_log_writes_only_changes_and_keeps_only_what_a_restart_needs(
    spark, tmp_path
):
    schema = "key bigint, total bigint"
    log = ChangeLog(
        str(tmp_path),
        schema,
        lambda rows: rows.groupBy("key").sum("total").toDF("key", "total"),
        2,
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5):
        log.add(make_df(spark, [(batch_id, 1), (-1, 1)], schema), batch_id)
    assert_rows_equal(log.read(spark), [(-1, 6), *((key, 1) for key in range(6))])
    assert_rows_equal(
        log.read(spark, before_batch=4), [(-1, 4), *((key, 1) for key in range(4))]
    )
    stored = {
        entry.name.rpartition("-")[0]: pq.read_table(entry).num_rows
        for entry in tmp_path.iterdir()
    }
    assert stored == {"2-snapshot": 4, "3-changes": 2, "4-snapshot": 6, "5-changes": 2}


@pytest.mark.parametrize(
    "start", [ingest.ingest_fixes, alerts.flag_jumps], ids=lambda start: start.__name__
)
def test_a_file_that_lands_too_late_stops_the_job(spark, tmp_path, start):
    feed = StreamingJobHarness(spark, tmp_path, start)
    for hours in (3, 6):
        feed.receive([as_message(ping(1, 3600 * hours), hours)])
        feed.run()
    feed.receive([as_message(ping(1), 0)])
    with pytest.raises(OutOfOrderError, match="1 message"):
        feed.run()


def test_a_changed_recording_is_refused_in_the_folder_of_the_old_one(spark, tmp_path):
    messages = [as_message(ping(number), number) for number in (1, 2)]
    plans.stream_latest_positions(
        spark, write_tables(tmp_path, ais_feed=messages[:1]), f"{tmp_path}/out"
    )
    with pytest.raises(ValueError, match="another recording"):
        plans.stream_latest_positions(
            spark, write_tables(tmp_path, ais_feed=messages[1:]), f"{tmp_path}/out"
        )


def test_replaying_into_the_same_folder_again_changes_nothing(
    spark, awkward_dir, tmp_path
):
    def untimely():
        plans.stream_ping_ingest(spark, awkward_dir, str(tmp_path))
        return to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/untimely").select("msg_id")
        )

    assert untimely() == untimely() != []
