"""Tests for the parsing, time, geometry and vessel name column functions."""

from __future__ import annotations

import math
import random
from contextlib import suppress
from datetime import datetime, timezone
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from keelwatch import Area, NameRule, Period, Search
from keelwatch.functions import clock, geo, names, parsing
from tests.support import (
    assert_rows_equal,
    make_df,
    great_circle_nm,
    to_records,
    destination_point,
)

# The malformed strings in these test cases are synthetic.
INTEGER_CASES = {
    "219000001": 219000001,
    "  +007 ": 7,
    "-5": -5,
    "9223372036854775807": 2**63 - 1,
    **dict.fromkeys(
        ["9223372036854775808", "1.0", "1e3", "1 2", "\t1", "1\n", "١٢٣", "+", "", None]
    ),
}
DECIMAL_CASES = {
    "55.223067": 55.223067,
    " -.5 ": -0.5,
    "+7.": 7.0,
    "1E-2": 0.01,
    "1.7e308": 1.7e308,
    "1e-999": 0.0,
    **dict.fromkeys(
        [
            "1e999",
            "-" + "9" * 400,
            "55,2",
            "NaN",
            "inf",
            "1d",
            "1f",
            "0x1p3",
            ".",
            "1e",
            "1\n",
            "",
            None,
        ]
    ),
}
TIMESTAMP_CASES = {
    "13/12/2021 02:27:29": datetime(2021, 12, 13, 2, 27, 29),
    "14/03/2021 02:30:00": datetime(2021, 3, 14, 2, 30),
    "29/02/2020 00:00:00": datetime(2020, 2, 29),
    " 2021-12-13 ": datetime(2021, 12, 13),
    "2021-12-13T02:27:29": datetime(2021, 12, 13, 2, 27, 29),
    "2021-12-13 02:27:29.1234569999": datetime(2021, 12, 13, 2, 27, 29, 123456),
    "2021-12-13 02:27:29.5Z": datetime(2021, 12, 13, 2, 27, 29, 500000),
    "2021-12-13T00:27:29+01:30": datetime(2021, 12, 12, 22, 57, 29),
    "1582-10-10 00:00:00": datetime(1582, 10, 10),
    **dict.fromkeys(
        [
            "1/12/2021 02:27:29",
            "13/12/2021",
            " 13/12/2021 02:27:29",
            "29/02/2021 00:00:00",
            "",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            "2021-12-13 24:00:00",
            "2021-12-13 02:27:60",
            "2021-12-13 02:27",
            "2021-1-3",
            "2021",
            "now",
        ]
    ),
}


def evaluate(spark, values, data_type, expression):
    """Evaluate an expression on the ``value`` column and return a dict mapping each input to its result."""
    df = make_df(spark, zip(values), f"value {data_type}").select(
        "value", expression.alias("result")
    )
    return {row["value"]: row["result"] for row in to_records(df)}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parsing.whole_number, INTEGER_CASES),
        (parsing.decimal_number, DECIMAL_CASES),
        (parsing.report_time, TIMESTAMP_CASES),
    ],
)
def test_parsers_are_strict_and_return_null_for_invalid_input(
    spark, ansi, parse, cases
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate(session, cases, "string", parse("value")) == cases


@pytest.mark.parametrize(
    ("parse", "convert"), [(parsing.whole_number, int), (parsing.decimal_number, float)]
)
def test_numeric_parsers_match_python_on_short_strings(spark, parse, convert):
    def expected(text):
        with suppress(ValueError):
            return None if "\t" in text else convert(text)

    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product("07+-.,e \tdx", repeat=length)
    ]
    assert evaluate(spark, inputs, "string", parse("value")) == {
        text: expected(text) for text in inputs
    }


def test_time_functions_ignore_dst_and_support_pre_epoch_timestamps(spark):
    times = [
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 11, 7, 1, 30, 0, 50),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]

    def assert_matches_python(expression, reference_fn):
        assert evaluate(spark, times, "timestamp_ntz", expression) == {
            ts: reference_fn(ts) for ts in times
        }

    assert_matches_python(
        clock.hour_start("value"),
        lambda ts: ts.replace(minute=0, second=0, microsecond=0),
    )
    assert_matches_python(
        clock.truncate_to_second("value"), lambda ts: ts.replace(microsecond=0)
    )
    assert_matches_python(clock.day_of("value"), datetime.date)
    assert_matches_python(clock.time_text("value"), str)
    assert_matches_python(
        clock.epoch_micros("value"),
        lambda ts: round(ts.replace(tzinfo=timezone.utc).timestamp() * 1e6),
    )


def test_haversine_matches_chord_formula(spark):
    rng = random.Random(0)
    pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180, 90, 180))
        for _ in range(200)
    ]
    df = make_df(spark, pairs, "a double, b double, c double, d double")
    assert_rows_equal(
        df.select("*", geo.haversine_nm(*"abcd")),
        [(*pair, great_circle_nm(*pair)) for pair in pairs],
    )


def test_haversine_handles_antipodes_and_null_positions(spark):
    latitudes = [degrees / 7 for degrees in range(630)]
    distances = evaluate(
        spark,
        [*latitudes, None],
        "double",
        geo.haversine_nm("value", 0.0, "-value", 180.0),
    )
    assert distances.pop(None) is None
    assert list(distances.values()) == pytest.approx(
        [math.pi * 3440.065] * len(latitudes)
    )


def test_haversine_rejects_column_objects(spark):
    with pytest.raises(TypeError, match="name of a column"):
        geo.haversine_nm(col("lat"), "lon", 0.0, 0.0)


def test_midpoint_handles_antimeridian_crossing(spark):
    df = make_df(
        spark,
        [(1.0, 179.0, 3.0, -177.0), (5.0, 10.0, 7.0, 12.0)],
        "a double, b double, c double, d double",
    )
    assert_rows_equal(df.select(*geo.midpoint(*"abcd")), [(2.0, -179.0), (6.0, 11.0)])


@given(
    st.floats(-90, 90), st.floats(-180, 180), st.floats(0.01, 9000), st.floats(0, 360)
)
def test_bounding_box_contains_circle(lat, lon, radius_nm, bearing):
    box = geo.bounding_box(Area(lat, lon, radius_nm))
    edge_lat, edge_lon = destination_point(lat, lon, bearing, radius_nm)
    assert box.south <= edge_lat <= box.north
    assert (
        box.west <= edge_lon <= box.east
        if box.west <= box.east
        else not box.east < edge_lon < box.west
    )


@pytest.mark.parametrize(
    ("rule", "passing"),
    [
        (NameRule(), {"", "ANNA", "O'B.1"}),
        (NameRule(keep_unnamed=True), {None, "", "ANNA", "O'B.1"}),
        (NameRule(whole_words=True), {"", "ANNA", "O'B.1", "Caesar", "PILOTÅ"}),
        (
            NameRule(("o'b.",), whole_words=True),
            {"", "ANNA", "Caesar", "PILOTÅ", "tug-7", "sjömanshuset 3"},
        ),
        (
            NameRule(()),
            {"", "ANNA", "O'B.1", "Caesar", "PILOTÅ", "tug-7", "sjömanshuset 3"},
        ),
    ],
)
def test_name_rules(spark, rule, passing):
    ship_names = [
        None,
        "",
        "ANNA",
        "O'B.1",
        "Caesar",
        "PILOTÅ",
        "tug-7",
        "sjömanshuset 3",
    ]
    results = evaluate(
        spark, ship_names, "string", names.passes_name_rule("value", rule)
    )
    assert results == {name: name in passing for name in ship_names}


def test_clean_name_strips_padding_and_uppercases(spark):
    cases = {" @straße@@ ": "STRASSE", "A @B": "A @B", "@ @": None, None: None}
    assert evaluate(spark, cases, "string", names.clean_name("value")) == cases


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (Area, {"lat": 91}),
        (Area, {"radius_nm": math.nan}),
        (Period, {"end": datetime(2021, 11, 30)}),
        (Period, {"start": datetime(2021, 12, 1, tzinfo=timezone.utc)}),
        (Search, {"min_knots": 60}),
        (Search, {"cell_deg": 0}),
    ],
)
def test_invalid_settings_raise_value_error(kind, settings):
    with pytest.raises(ValueError):
        kind(**settings)
