"""Test that sketch-based estimates stay within their error bounds."""

import math

import pytest

from milepost.plans import driving, feeds, places
from tests.comparing import fetch_sql_rows, values


@pytest.fixture(params=["awkward", "large"])
def tables_dir(request, awkward_dir, recorded):
    """Provide a large dataset as well as the edge cases, since small inputs give exact results."""
    return awkward_dir if request.param == "awkward" else recorded("0.1")


def test_vehicles_per_cell(spark, tables_dir):
    query = """
        SELECT floor(latitude), floor(longitude), coalesce(day, 'all'), count(DISTINCT vin)
        FROM (SELECT *, ping_time::DATE::VARCHAR AS day FROM pings)
        WHERE day IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
            AND isfinite(latitude + longitude)
        GROUP BY 1, 2, ROLLUP (day)"""
    exact = sorted(
        tuple(row.values()) for row in fetch_sql_rows("fixes", query, tables_dir)
    )
    estimated = values(places.approx_vehicles_per_cell(spark, tables_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert min(row[3] for row in estimated) >= 1
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_speed_quantiles(spark, tables_dir):
    query = """
        SELECT folded_make AS make, list(leg_m / leg_s ORDER BY leg_m / leg_s) AS speeds
        FROM legs JOIN typed_vehicles USING (vin)
        WHERE leg_s <= 300 AND folded_make IS NOT NULL
        GROUP BY 1 ORDER BY 1"""
    exact = fetch_sql_rows("legs, typed_vehicles", query, tables_dir)
    estimated = values(driving.approx_speed_quantiles(spark, tables_dir))
    for expected, (make, leg_count, *quantiles) in zip(exact, estimated, strict=True):
        assert (make, leg_count) == (expected["make"], len(expected["speeds"]))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = expected["speeds"][
                max(1, math.floor((probability - 0.005) * leg_count)) - 1
            ]
            high = expected["speeds"][
                min(leg_count, math.ceil((probability + 0.005) * leg_count + 1)) - 1
            ]
            assert low - 1e-6 <= estimate <= high + 1e-6


def test_heavy_hitter_units(spark, tables_dir):
    query = """
        SELECT received_at::DATE AS day, vin, count(*) AS pings,
            (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS total
        FROM pings GROUP BY day, vin"""
    exact = fetch_sql_rows("fixes", query, tables_dir)
    estimated = {
        (day, vin): counts
        for day, vin, *counts in values(feeds.approx_chatty_units(spark, tables_dir))
    }
    assert estimated
    for day, vin, ping_count, total in (row.values() for row in exact):
        if estimate := estimated.pop((day, vin), None):
            assert ping_count >= 0.01 * total
            assert estimate == [pytest.approx(ping_count, abs=0.005 * total), total]
        else:
            assert ping_count < 0.02 * total
    assert not estimated
