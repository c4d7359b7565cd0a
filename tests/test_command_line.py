"""End-to-end tests for the CLI commands, from input directories to output files."""

from __future__ import annotations

import json

import pytest

from keelwatch import catalog, cli
from keelwatch.plans import archive, streams
from keelwatch.sources.feed_folder import close_feed
from keelwatch.sources.tables import load_table
from tests.support import assert_matches_sql, assert_rows_equal, make_mmsi

# Synthetic vessels. One name contains a closing script tag to test escaping in the map page.
FIRST_CSV = """# Timestamp,MMSI,Latitude,Longitude,SOG,Name
13/12/2021 02:17:28,200000001,55.2100,14.2000,7.0,</script>ÅSA
13/12/2021 02:17:29,200000001,55.2101,14.2001,7.0,</script>ÅSA
13/12/2021 02:27:29,200000001,55.223067,14.243730,7.0,</script>ÅSA
13/12/2021 02:29:00,200000001,55.2231,14.2438,0.4,</script>ÅSA
"""
SECOND_CSV = """LON,LAT,BaseDateTime,mmsi
14.244907,55.223097,2021-12-13T02:27:29,200000002
14.2000,55.2400,2021-12-13T02:37:29,200000002
"""
EXPECTED_SUMMARY = """AIS COLLISION DETECTION RESULTS
==================================================

Vessel A MMSI : 200000001
Vessel A Name : </script>ÅSA

Vessel B MMSI : 200000002
Vessel B Name : Unknown

Timestamp     : 2021-12-13 02:27:29
Latitude      : 55.223067
Longitude     : 14.243730
Distance      : 0.0403 nm (75 m)
"""


@pytest.fixture
def output(spark, tmp_path, monkeypatch):
    """Write both CSV files, point the CLI at them via environment variables and return the output directory."""
    (tmp_path / "first.csv").write_text(FIRST_CSV)
    (tmp_path / "second.csv").write_text(SECOND_CSV)
    monkeypatch.setenv("DATA_PATH", str(tmp_path))
    monkeypatch.setenv("OUTPUT_DIR", str(tmp_path / "out"))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return tmp_path / "out"


def read_map_layers(output_dir):
    features = json.loads((output_dir / "collision_map.geojson").read_text())[
        "features"
    ]
    return {feature["properties"]["layer"]: feature for feature in features}


def test_default_command_writes_summary_tracks_and_map(spark, output, caplog):
    assert cli.main([]) == 0
    assert (output / "results.txt").read_text() == EXPECTED_SUMMARY
    assert all(line in caplog.text for line in EXPECTED_SUMMARY.splitlines()[2:])
    tracks = spark.read.parquet(f"{output}/tracks").select("side", "seq", "lat")
    assert_rows_equal(
        tracks,
        [("A", 1, 55.2101), ("A", 2, 55.223067), ("B", 1, 55.223097), ("B", 2, 55.24)],
    )

    layers = read_map_layers(output)
    assert set(layers) == {
        "track_a",
        "track_b",
        "start_a",
        "start_b",
        "end_a",
        "end_b",
        "event",
        "centre",
    }
    assert layers["track_b"]["properties"]["label"] == "Vessel B (MMSI 200000002)"
    assert layers["track_b"]["geometry"]["coordinates"] == [
        [14.244907, 55.223097],
        [14.2, 55.24],
    ]
    assert layers["centre"]["geometry"]["coordinates"] == pytest.approx(
        [14.2443185, 55.223082]
    )
    event = layers["event"]["properties"]
    assert (event["time"], event["mmsi_a"], event["mmsi_b"]) == (
        "2021-12-13 02:27:29",
        make_mmsi(1),
        make_mmsi(2),
    )
    assert event["distance_m"] == pytest.approx(74.72, abs=0.01)

    embedded_json = (
        (output / "collision_map.html")
        .read_text()
        .split('type="application/json">')[1]
        .split("</script>")[0]
    )
    assert json.loads(embedded_json)["features"] == list(layers.values())


def test_full_tracks_includes_pings_after_vessel_stops(output):
    assert cli.main(["search", "--full-tracks"]) == 0
    assert read_map_layers(output)["end_a"]["geometry"]["coordinates"] == [
        14.2438,
        55.2231,
    ]


def test_search_warns_when_cell_size_is_too_small(output, caplog):
    assert cli.main(["search", "--cell-deg", "0.001"]) == 0
    assert "No pair is within 0.03 nm" in caplog.text


def test_search_fails_without_output_when_no_pair_is_found(output, caplog):
    assert cli.main(["search", "--keywords", "åsa"]) == 1
    assert "No two vessels" in caplog.text
    assert not output.exists()


def test_header_audit_reports_source_column_per_field(spark, output):
    cli.main(["headers"])
    audit = (
        spark.read.parquet(f"{output}/header_audit")
        .filter("field = 'sog'")
        .drop("field")
    )
    assert_rows_equal(
        audit, [("first.csv", "SOG", 5, True), ("second.csv", None, None, True)]
    )


def test_backfill_from_archive_writes_daily_results(spark, output):
    csv_with_speed = (
        f"MMSI,Timestamp,lat,lon,SOG\n{make_mmsi(2)},2021-12-13 02:27:29,55.2,14.2,9"
    )
    (output.parent / "second.csv").write_text(csv_with_speed)
    cli.main(["archive"])
    date_args = ["--first-day", "2021-12-12", "--last-day", "2021-12-13"]
    cli.main(
        [
            "backfill",
            "--format",
            "archive",
            "--data-path",
            str(output),
            "--keep-unnamed",
            *date_args,
        ]
    )
    results = spark.read.parquet(f"{output}/daily_closest").selectExpr(
        "string(day)", "pairs", "mmsi_b"
    )
    assert_rows_equal(
        results, [("2021-12-12", 0, None), ("2021-12-13", 1, make_mmsi(2))]
    )


def test_stream_command_processes_feed_directory(spark, output, awkward_dir):
    feed_dir = f"{output}/feed"
    load_table(spark, awkward_dir, "ais_feed").write.parquet(feed_dir)
    close_feed(spark, feed_dir)
    cli.main(["stream", "voyages", "--data-path", feed_dir])
    assert_matches_sql(
        spark.read.parquet(f"{output}/voyages"), streams.FEED_VOYAGES_SQL, awkward_dir
    )


def test_load_and_merge_commands_populate_tables(spark, output, awkward_dir):
    cli.main(["load"])
    assert spark.read.parquet(f"{output}/pings").count() == 6
    cli.main(["merge-feed", "--data-path", f"{awkward_dir}/ais_feed.parquet"])
    assert_rows_equal(
        spark.read.parquet(f"{output}/fixes").select("origin").distinct(),
        [("inserted",)],
    )
    cli.main(["merge-names", "--data-path", f"{awkward_dir}/static_reports.parquet"])
    history = spark.read.parquet(f"{output}/history").drop("bucket")
    assert_matches_sql(history, archive.VESSEL_NAME_HISTORY_SQL, awkward_dir)


def test_query_command_saves_result(spark, output, awkward_dir):
    cli.main(
        [
            "query",
            "name_backfill",
            "--data-path",
            awkward_dir,
            "--save",
            f"{output}/names",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/names"), archive.NAME_BACKFILL_SQL, awkward_dir
    )


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == list(catalog.QUERIES)
    assert "closest_approach" in catalog.QUERIES


@pytest.mark.parametrize(
    "arguments",
    [["search", "--centre", "95", "0"], ["stream", "crossings"], ["query", "what"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
