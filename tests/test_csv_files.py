"""Tests for batch and incremental ingestion of CSV directories. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from keelwatch.plans import files as plans
from keelwatch.sources import csv_folder, line_archive
from keelwatch.sources.tables import SCHEMAS
from keelwatch.streaming.csv_load import load_files
from keelwatch.streaming.runner import StreamOutput
from tests.support import (
    T0,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_mmsi,
    write_tables,
)

HEADER = "MMSI,Timestamp,Latitude,Longitude"


def line(number):
    return f"{make_mmsi(number)},{T0},55.2,14.3"


def read(spark, input_dir, *columns):
    return csv_folder.read_reports(spark, str(input_dir)).select(*columns)


def test_columns_are_resolved_per_file_header(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(
        "\ufeff# Timestamp,MMSI,lat,Latitude,Name\r\nnoon,1,wrong,55,ANNA\r\n"
    )
    (tmp_path / "b c+d.csv").write_text(
        '"mmsi",LAT,BaseDateTime,mmsi,NAME\n2,56,night,wrong,wrong'
    )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "unfinished.csv.tmp").write_text("MMSI\n3\n")
    assert_rows_equal(
        read(
            spark,
            tmp_path,
            "file_name",
            "mmsi",
            "time_text",
            "lat",
            "ship_name",
            "no_name_field",
        ),
        [
            ("a.csv", "1", "noon", "55", "ANNA", False),
            ("b c+d.csv", "2", "night", "56", None, True),
        ],
    )
    assert "No column for ship_name in 1 file(s), such as b c+d.csv" in caplog.text


def test_malformed_lines_are_parsed_without_error(spark, tmp_path):
    cases = {
        '1,"SMITH, J", 5 ': ("1", "SMITH, J", " 5 "),
        '2,"THE ""BEE""",""': ("2", 'THE "BEE"', None),
        "3": ("3", None, None),
        "4,,7,extra,fields": ("4", None, "7"),
        '5,"open,8': ("5", '"open', "8"),
        ",,": (None, None, None),
        f'6,"{"x," * 100_000}",9': ("6", "x," * 100_000, "9"),
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(["MMSI,Name,SOG", *cases, "", "   ", "MMSI,Name,SOG"])
    )
    assert_rows_equal(read(spark, tmp_path, "mmsi", "ship_name", "sog"), cases.values())


def test_header_applies_to_all_partitions_of_large_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *map(line, range(1000))]))
    assert csv_folder.read_lines(session, str(tmp_path)).rdd.getNumPartitions() > 5
    assert_rows_equal(
        read(session, tmp_path, "mmsi"),
        [(str(make_mmsi(number)),) for number in range(1000)],
    )


def test_directory_without_csv_files_returns_no_reports(spark, tmp_path, caplog):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n{line(1)}".encode()))
    assert read(spark, tmp_path, "mmsi").isEmpty()
    assert "No file matches" in caplog.text


def test_large_archived_file_is_restored_in_multiple_parts(spark, tmp_path):
    lines = [
        (-1, ".big.csv", HEADER),
        *((number, ".big.csv", line(number)) for number in range(100)),
    ]
    archive_df = make_df(spark, lines, SCHEMAS["csv_lines"])
    names = line_archive.archived_names(archive_df, volume_lines=30)
    reports = csv_folder.read_reports(
        spark,
        line_archive.build_archive_manifest(archive_df, names, str(tmp_path)),
        names,
    )
    assert len(list(tmp_path.glob("*/*.csv/part-*"))) == 4
    assert_rows_equal(
        reports.select("file_name", "mmsi"),
        [(".big.csv", str(make_mmsi(number))) for number in range(100)],
    )


def test_header_detection_reads_only_first_line(spark, tmp_path):
    for name, header in {"a.csv": HEADER, "b.csv": "mmsi", "c.csv": "MMSI"}.items():
        (tmp_path / name).write_text(f"{header}\nsecond")
    guarded_line = expr("IF(line = 'second', raise_error('read too far'), line)")
    headers = csv_folder.read_file_headers(
        csv_folder.read_lines(spark, str(tmp_path)).withColumn("line", guarded_line)
    )
    assert_rows_equal(
        headers.select("file_name", "header"),
        [("a.csv", HEADER), ("b.csv", "mmsi"), ("c.csv", "MMSI")],
    )


def test_queries_handle_long_non_ascii_file_name_and_bom_consistently(spark, tmp_path):
    name = "д" * 125 + "_.csv"
    lines = ["\ufeff" + HEADER, line(1), "\ufeff" + HEADER, line(2)]
    data_dir = write_tables(
        tmp_path,
        csv_lines=[(line_no, name, text) for line_no, text in enumerate(lines)],
    )
    loaded = plans.csv_folder_load(spark, data_dir)
    assert_rows_equal(
        loaded.select("file_name", "mmsi"),
        [(name, str(make_mmsi(1))), (name, str(make_mmsi(2)))],
    )
    assert_matches_sql(loaded, plans.CSV_FOLDER_LOAD_SQL, data_dir)
    assert_rows_equal(
        plans.csv_header_audit(spark, data_dir).filter("field = 'mmsi'"),
        [(name, "mmsi", "MMSI", 1, True)],
    )
    assert_rows_equal(
        plans.csv_incremental_load(spark, data_dir), [(name, 2, 2, 0, T0, T0)]
    )
    assert_rows_equal(
        plans.closest_approach_from_files(spark, data_dir).select("mmsi_a", "mmsi_b"),
        [(make_mmsi(1), make_mmsi(2))],
    )


def test_files_are_loaded_exactly_once_across_failure_and_reruns(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output = StreamOutput(f"{tmp_path}/out")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("\n".join([HEADER, line(1), line(1), "junk"]))
    (landing_dir / "b.csv.tmp").write_text("\n".join([HEADER, line(2)]))
    original_write_batch = StreamOutput.write_batch

    def fail_on_ledger_write(self, df, table, batch_id):
        if table == "ledger":
            raise OSError("disk full")
        original_write_batch(self, df, table, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(StreamOutput, "write_batch", fail_on_ledger_write)
        load_files(spark, str(landing_dir), output).wait()

    (landing_dir / "b.csv.tmp").rename(landing_dir / "b.csv")
    (landing_dir / "c [1].csv").write_text(HEADER)
    for _ in range(2):
        ledger = load_files(spark, str(landing_dir), output).wait()
        header_only = ("c [1].csv", 0, 0, 0, None, None)
        assert_rows_equal(
            ledger,
            [("a.csv", 3, 2, 1, T0, T0), ("b.csv", 1, 1, 0, T0, T0), header_only],
        )
    valid_df = spark.read.parquet(output.path("pings")).select("file_name", "mmsi")
    assert_rows_equal(
        valid_df,
        [("a.csv", make_mmsi(1)), ("a.csv", make_mmsi(1)), ("b.csv", make_mmsi(2))],
    )
    quarantine_df = spark.read.parquet(output.path("quarantine")).select(
        "file_name", "mmsi", "reason"
    )
    assert_rows_equal(quarantine_df, [("a.csv", "junk", "mmsi_unreadable")])


def test_incremental_load_is_idempotent(spark, awkward_dir, tmp_path):
    plans.csv_incremental_load(spark, awkward_dir, str(tmp_path), deliveries=1)
    ledger = plans.csv_incremental_load(spark, awkward_dir, str(tmp_path), deliveries=3)
    assert_matches_sql(ledger, plans.CSV_INCREMENTAL_LOAD_SQL, awkward_dir)
