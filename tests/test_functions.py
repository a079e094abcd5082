"""Test column expressions against hand-computed values."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.functions import clock, geo, json_values, text, vehicles
from milepost.functions.geo import point_from_columns
from milepost.functions.predicates import Predicate, PredicateError
from milepost.sources.entries import ENTRY_SCHEMA
from tests.building import METRES_PER_DEGREE, at, make_df, numbered
from tests.comparing import values

TWO_POINT_SCHEMA = (
    "a_latitude double, a_longitude double, b_latitude double, b_longitude double"
)
THREE_POINT_SCHEMA = f"{TWO_POINT_SCHEMA}, c_latitude double, c_longitude double"


def evaluate(spark, expression, inputs, schema="x string"):
    df = make_df(spark, numbered(list(inputs)), f"n int, {schema}")
    return [value for _, value in values(df.select("n", expression))]


def test_parse_double_follows_feed_format_not_cast_rules(spark):
    cases = {
        "-3.5": -3.5,
        "+1.7E9": 1.7e9,
        "39.": None,
        ".5": None,
        "NaN": None,
        "1d": None,
    }
    assert evaluate(spark, text.parse_double(F.col("x")), cases) == list(cases.values())


def test_parse_int_accepts_one_to_nine_digits(spark):
    cases = {"007": 7, "999999999": 999999999, "1000000000": None, "-1": None, "": None}
    assert evaluate(spark, text.parse_int(F.col("x")), cases) == list(cases.values())


def test_parse_epoch_seconds_rounds_to_nearest_microsecond(spark):
    cases = {
        "1575381322.5402546": 1575381322540255,
        "1575381322.00000049999": 1575381322000000,
        "1.5e9": 1500000000000000,
        "0e999999": 0,
        "4000000000.1": None,
        "-0.1": None,
    }
    micros = F.unix_micros(clock.parse_epoch_seconds(F.col("x")))
    assert evaluate(spark, micros, cases) == list(cases.values())


def test_local_date_handles_daylight_saving(spark):
    cases = {
        datetime(2024, 3, 10, 4, 59, 59, tzinfo=UTC): date(2024, 3, 9),
        datetime(2024, 3, 11, 4, tzinfo=UTC): date(2024, 3, 11),
        datetime(2024, 11, 3, 4, tzinfo=UTC): date(2024, 11, 3),
        datetime(2024, 11, 4, 4, 59, 59, tzinfo=UTC): date(2024, 11, 3),
        datetime(1969, 12, 31, 12, tzinfo=UTC): date(1969, 12, 31),
    }
    day = clock.local_date("x", "America/New_York")
    assert evaluate(spark, day, cases, "x timestamp") == list(cases.values())


def test_parse_degrees_minutes_seconds(spark):
    cases = {
        "-0 30 0": -0.5,
        "34 59\t60": 35.0,
        "-84 15 0": -84.25,
        "1 2": None,
        "1 2 x": None,
    }
    assert evaluate(spark, geo.parse_dms(F.col("x")), cases) == pytest.approx(
        list(cases.values())
    )


def test_haversine_matches_known_distances(spark):
    cases = {
        (35.0, -85.0, 36.0, -85.0): METRES_PER_DEGREE,
        (0.0, 179.5, 0.0, -179.5): METRES_PER_DEGREE,
        (8.0, 10.0, -8.0, -170.0): 180 * METRES_PER_DEGREE,
        (None, 0.0, 1.0, 1.0): None,
    }
    metres = geo.haversine_m(point_from_columns("a_"), point_from_columns("b_"))
    assert evaluate(spark, metres, cases, TWO_POINT_SCHEMA) == pytest.approx(
        list(cases.values())
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.floats(-90, 90), st.floats(-180, 180)] * 3), min_size=20)
)
def test_haversine_is_a_metric(spark, triangles):
    sides = [("a_", "b_"), ("b_", "a_"), ("b_", "c_"), ("a_", "c_")]
    lengths = F.array(
        *[
            geo.haversine_m(point_from_columns(start), point_from_columns(end))
            for start, end in sides
        ]
    )
    for dist_ab, dist_ba, dist_bc, dist_ac in evaluate(
        spark, lengths, triangles, THREE_POINT_SCHEMA
    ):
        assert dist_ab == dist_ba
        assert 0 <= dist_ac <= dist_ab + dist_bc + 1


def test_distance_to_segment_clamps_to_endpoints(spark):
    cases = {
        (1.0, 1.0, 0.0, 0.0, 2.0, 0.0): 54.0,
        (3.0, 1.0, 0.0, 0.0, 2.0, 0.0): math.hypot(69, 54),
        (-1.0, 0.0, 0.0, 0.0, 2.0, 0.0): 69.0,
        (1.0, 0.0, 0.0, 0.0, 0.0, 0.0): 69.0,
    }
    miles = geo.distance_to_segment_miles(
        point_from_columns("a_"), point_from_columns("b_"), point_from_columns("c_")
    )
    assert evaluate(spark, miles, cases, THREE_POINT_SCHEMA) == pytest.approx(
        list(cases.values())
    )


def test_parse_variant_requires_one_complete_json_value(spark):
    cases = {
        " [1] ": "[1]",
        "[1] x": None,
        "[1],[2]": None,
        "[1]]": None,
        "[1": None,
        "": None,
    }
    assert evaluate(spark, F.to_json(json_values.parse_variant("x")), cases) == list(
        cases.values()
    )


def test_feed_is_determined_by_last_vin_digit(spark):
    cases = {"A10": "alpha", "A07": "beta", "A1X": None, "": None}
    assert evaluate(spark, vehicles.get_feed_for_vin(F.col("x")), cases) == list(
        cases.values()
    )


def test_map_marker_style_matches_status_case_sensitively(spark):
    cases = {None: "blue 6", "": "blue 6", "CRASHED": "red 10", "SELECTED": "green 6"}
    cases |= {"SPEEDING": "yellow 10", "crashed": "yellow 10"}
    marker_style = F.concat_ws(" ", *vehicles.map_marker_style(F.col("x")))
    assert evaluate(spark, marker_style, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("typed", "matching"),
    [
        ("latitude BETWEEN 35 and 37", "AB"),
        ("latitude>35 AND longitude<=-80", "B"),
        ("status != 'CRASHED'", "A"),
        ("note = 'vin = 1 and more'", "B"),
        ("time > 1730548800.25", "B"),
        (f"sequence = {2**60}", "A"),
        ("vin = 'C' or vin in ('A', 'B') and not(latitude > 36)", "AC"),
        ("(vin = 'C' OR vin NOT IN ('B')) and latitude in (35, 1e999)", "A"),
        ("status ilike 'crash%' and note not like '${env:HOME}\\\\'", "B"),
    ],
)
def test_predicates_filter_entries(spark, typed, matching):
    entries = [
        ("A", 35.0, -79.0, at(0.25), 2**60, None, "", None),
        (
            "B",
            37.0,
            -80.0,
            at(0.250001),
            2**60 + 1,
            None,
            "CRASHED",
            "vin = 1 and more",
        ),
        ("C",),
    ]
    filtered_df = make_df(spark, entries, ENTRY_SCHEMA).filter(Predicate(typed).holds())
    assert values(filtered_df, "vin") == [(vin,) for vin in matching]


# The SQL injection strings are synthetic test inputs.
@pytest.mark.parametrize(
    "typed",
    [
        "",
        "1 = 1",
        "speed > 70",
        "latitude > 'x'",
        "latitude > 0; drop table t",
        "len(vin) = 17",
        "vin in (select vin from t)",
        "latitude > 0) or (latitude < 0",
        "latitude > 0 or ?",
        "latitude > 0or latitude < 0",
        "latitude like '3%'",
    ],
)
def test_invalid_predicates_are_rejected(typed):
    with pytest.raises(PredicateError):
        Predicate(typed)
