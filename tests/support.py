"""Shared test helpers: test data builders, pure-Python geometry, and result assertions."""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keelwatch.sources.tables import SCHEMAS

T0 = datetime(2021, 12, 13, 2, 0, 0)
LAT, LON = 55.2, 14.3

# Degrees of latitude per nautical mile.
DEGREES_PER_NM = math.degrees(1 / 3440.065)

PING_SCHEMA = (
    "mmsi bigint, ts timestamp_ntz, lat double, lon double, sog double, cog double, "
    "ship_type string, ship_name string, nav_status string"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def ts_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`T0`."""
    return T0 + timedelta(seconds=seconds)


def make_mmsi(vessel_id: int) -> int:
    """Return a valid MMSI. All MMSIs and vessel names in the tests are synthetic."""
    return 200_000_000 + vessel_id


def ping(
    vessel_id: int,
    seconds: float = 0,
    lat: float = LAT,
    lon: float = LON,
    **overrides: object,
) -> dict:
    """Build a typed ping whose default values pass every rule of the default search."""
    defaults = {
        "sog": 10.0,
        "cog": 90.0,
        "ship_type": "Cargo",
        "ship_name": f"SHIP {vessel_id}",
        "nav_status": "Under way",
    }
    return (
        {"mmsi": make_mmsi(vessel_id), "ts": ts_at(seconds), "lat": lat, "lon": lon}
        | defaults
        | overrides
    )


def destination_point(
    lat: float, lon: float, course: float, distance_nm: float
) -> tuple[float, float]:
    """Return the great-circle destination for a start position, initial course and distance."""
    lat = math.radians(lat)
    course = math.radians(course)
    arc = math.radians(distance_nm * DEGREES_PER_NM)
    z = math.sin(lat) * math.cos(arc) + math.cos(lat) * math.sin(arc) * math.cos(course)
    x = math.cos(lat) * math.cos(arc) - math.sin(lat) * math.sin(arc) * math.cos(course)
    y = math.sin(arc) * math.sin(course)
    delta_lon = math.degrees(math.atan2(y, x))
    return (
        math.degrees(math.atan2(z, math.hypot(x, y))),
        (lon + delta_lon + 180) % 360 - 180,
    )


def make_track(
    vessel_id: int,
    times: Iterable[float],
    lat: float = LAT,
    lon: float = LON,
    there_at: float = 0,
    **overrides: object,
) -> list[dict]:
    """Build pings for a vessel with constant ``sog`` and ``cog`` that passes the position at second ``there_at``."""
    base = ping(vessel_id, **overrides)
    return [
        ping(
            vessel_id,
            seconds,
            *destination_point(
                lat, lon, base["cog"], base["sog"] * (seconds - there_at) / 3600
            ),
            **overrides,
        )
        for seconds in times
    ]


def as_report(typed: Mapping) -> dict:
    """Convert a typed ping to a raw report with string fields."""
    fields = {
        name: None if value is None else str(value) for name, value in typed.items()
    }
    return {"time_text": fields.pop("ts")} | fields


def as_message(typed: Mapping, msg_id: int, delay_s: float = 1) -> dict:
    """Convert a typed ping to a live message received ``delay_s`` seconds after its event time."""
    received_at = typed["ts"] + timedelta(seconds=delay_s)
    return {
        **typed,
        "mmsi": str(typed["mmsi"]),
        "msg_id": msg_id,
        "received_at": received_at,
    }


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a flat DDL schema."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str = PING_SCHEMA
) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all source tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def great_circle_nm(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 3440.065
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat_a, lon_a), to_unit_vector(lat_b, lon_b))
                / 2,
            )
        )
    )


def ping_distance_nm(a: Mapping, b: Mapping) -> float:
    """Return the distance between two pings in nautical miles."""
    return great_circle_nm(a["lat"], a["lon"], b["lat"], b["lon"])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Load the rows first: DuckDB would otherwise prune range checks using Parquet statistics, which omit NaN.
        for name in filter(sql.__contains__, SCHEMAS):
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return pa.table(connection.sql(sql))


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> object:
    if isinstance(value, tuple):
        return True, tuple(map(_sort_key, value))
    return value is not None, round(value, 7) if isinstance(value, float) else value


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to sorted tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return sorted(
        map(_normalize_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows),
        key=_sort_key,
    )


def _is_close(actual: object, expected: object) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    is_numeric = isinstance(actual, float) and isinstance(expected, int | float)
    return is_numeric and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs contain the same rows, ignoring order, with a float tolerance of 1e-9."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected) :][:3]}, missing {expected[len(actual) :][:3]}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the reference SQL query."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_rows_equal(actual, expected)


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def group_tracks(
    rows: Iterable[Mapping], key: str = "mmsi"
) -> dict[object, list[Mapping]]:
    """Group rows by vessel, ordered by timestamp."""
    tracks = defaultdict(list)
    for row in sorted(rows, key=itemgetter("ts")):
        tracks[row[key]].append(row)
    return tracks


def interpolate_position(
    before: Mapping, after: Mapping, ts: datetime
) -> tuple[float, float]:
    """Linearly interpolate the position at ``ts`` between two fixes, crossing the antimeridian if that is shorter."""
    fraction = (ts - before["ts"]) / (after["ts"] - before["ts"])
    delta_lon = (after["lon"] - before["lon"] + 180) % 360 - 180
    return (
        before["lat"] + (after["lat"] - before["lat"]) * fraction,
        before["lon"] + delta_lon * fraction,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
