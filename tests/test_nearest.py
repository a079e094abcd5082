"""Test nearest-city lookup against a brute-force scan of all cities."""

import math
import random

import pytest

from milepost.operators.nearest import CityIndex
from tests.building import make_df, numbered
from tests.comparing import values

CITY_SCHEMA = "city_name string, latitude double, longitude double"
POINT_SCHEMA = "n int, latitude double, longitude double"


def great_circle_m(point_a, point_b):
    def to_unit_vector(point):
        latitude, longitude = map(math.radians, point)
        cos_lat = math.cos(latitude)
        return (
            cos_lat * math.cos(longitude),
            cos_lat * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
    )


@pytest.mark.usefixtures("either_join")
def test_nearest_city_matches_brute_force_worldwide(spark):
    rng = random.Random(3)

    def sample_points(count, lat_range, lon_range):
        return [
            (rng.uniform(*lat_range), rng.uniform(*lon_range)) for _ in range(count)
        ]

    city_coords = [
        *sample_points(150, (34, 37), (-86, -83)),
        (10.0, -179.9),
        (89.9, 0.0),
    ]
    cities = [(f"C{n}", *coords) for n, coords in enumerate(city_coords)] + [
        ("A twin", *city_coords[0])
    ]
    points = sample_points(300, (33, 38), (-87, -82)) + sample_points(
        100, (-90, 90), (-180, 180)
    )
    points += [city_coords[0], (0.0, 0.0), (0.0, 0.0), (10.0, 180.0), (-90.0, 5.0)]

    labelled_df = CityIndex(make_df(spark, cities, CITY_SCHEMA)).label(
        make_df(spark, numbered(points), POINT_SCHEMA)
    )
    actual = values(labelled_df, "n", "city_name", "distance_m")
    expected = [
        min((great_circle_m(point, c[1:]), c[0]) for c in cities) for point in points
    ]
    assert [row[1] for row in actual] == [name for _, name in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [metres for metres, _ in expected], abs=1e-3
    )


@pytest.mark.usefixtures("either_join")
def test_invalid_coordinates_return_null_city(spark):
    points_df = make_df(
        spark, numbered([(None, 1.0), (math.nan, 1.0), (91.0, 1.0)]), POINT_SCHEMA
    )
    labelled_df = CityIndex(make_df(spark, [("Only", 1.0, 1.0)], CITY_SCHEMA)).label(
        points_df
    )
    assert values(labelled_df, "city_name", "distance_m") == [(None, None)] * 3
