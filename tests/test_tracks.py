"""Tests for track simplification, map matching and track invariants."""

import math
import random
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean

import numpy as np
import pytest

from milepost.operators import mileage
from milepost.operators.matching import match_roads
from milepost.operators.simplify import douglas_peucker_mask, simplify
from milepost.operators.tracks import Tracks
from milepost.plans import driving, roads
from milepost.session import MIN_SLICE_ROWS
from milepost.sources.cities import CITIES_SCHEMA
from milepost.sources.tables import FleetTables
from tests.building import at, make_df, journal, make_ping
from tests.comparing import assert_same_table, collect_records, fetch_sql_rows, values

PAUSE = timedelta(minutes=5)


def distance_to_segment_miles(fix, start, end):
    point, a, b = ((69 * f["latitude"], 54 * f["longitude"]) for f in (fix, start, end))
    fraction = sum((p - i) * (j - i) for p, i, j in zip(point, a, b)) / (
        math.dist(a, b) ** 2 or 1
    )
    return math.dist(
        point, [i + min(1, max(0, fraction)) * (j - i) for i, j in zip(a, b)]
    )


def douglas_peucker_count(track):
    errors = [distance_to_segment_miles(fix, track[0], track[-1]) for fix in track]
    if max(errors) <= 0.05:
        return min(2, len(track))
    split_index = errors.index(max(errors))
    return (
        douglas_peucker_count(track[: split_index + 1])
        + douglas_peucker_count(track[split_index:])
        - 1
    )


def assert_track_simplified(simplified_df, fixes):
    positions = {
        (vin, time): tuple(coords) for vin, time, *coords in values(simplified_df)
    }
    fixes = sorted(fixes, key=lambda fix: (fix["vin"], fix["ping_time"]))
    retained_count = reference_count = 0
    for vin, group in groupby(fixes, key=lambda fix: fix["vin"]):
        track = list(group)
        retained_indices = [
            n for n, fix in enumerate(track) if (vin, fix["ping_time"]) in positions
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for fix in (track[n] for n in retained_indices):
            assert positions[vin, fix["ping_time"]] == (
                fix["latitude"],
                fix["longitude"],
            )
        for a, b in pairwise(retained_indices):
            assert all(
                distance_to_segment_miles(fix, track[a], track[b]) <= 0.05 + 1e-9
                for fix in track[a:b]
            )
        retained_count = retained_count + len(retained_indices)
        reference_count = reference_count + douglas_peucker_count(track)
    assert len(positions) == retained_count <= 1.5 * reference_count


def test_simplify_preserves_track_shape(spark, data_dir):
    assert_track_simplified(
        driving.track_simplify(spark, data_dir),
        fetch_sql_rows("fixes", "FROM fixes", data_dir),
    )


def test_chunked_simplify_matches_default_on_winding_track(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    pings_df = journal(
        spark,
        [
            make_ping("A", n, 35 + n / 2_000, -85 + math.sin(n / 9) / 100)
            for n in range(900)
        ],
    )
    simplified_df = simplify(Tracks.of_pings(pings_df), piece_fixes=100)
    assert_track_simplified(simplified_df, collect_records(pings_df))
    assert values(simplified_df) == values(simplify(Tracks.of_pings(pings_df)))


def test_long_track_with_noise_within_tolerance_simplifies_to_endpoints(spark):
    rng = random.Random(3)
    lon_offsets = [0, *(rng.uniform(-0.04, 0.04) / 54 for _ in range(5_998)), 0]
    pings = [
        make_ping("A", n, 35 + n / 1_000, -85 + offset)
        for n, offset in enumerate(lon_offsets)
    ]
    simplified_df = simplify(Tracks.of_pings(journal(spark, pings)), piece_fixes=500)
    assert values(simplified_df, "ping_time") == [(at(0),), (at(5_999),)]


def test_douglas_peucker_retains_long_zigzag_in_reasonable_time():
    indices = np.arange(50_000)
    endpoint_mask = np.isin(indices, indices[[0, -1]])
    assert douglas_peucker_mask(
        indices + 1j * (indices % 2),
        indices,
        endpoint_mask,
        np.zeros(len(indices)),
        0.05,
    ).all()


@pytest.mark.parametrize("degrees_per_fix", [0, 1e-4])
def test_simplify_drops_slice_boundaries_on_stationary_or_straight_track(
    spark, setting, degrees_per_fix
):
    setting(MIN_SLICE_ROWS, 50)
    rng = random.Random(10)
    pings = [
        make_ping("A", n, 35 + n * degrees_per_fix, -85 + rng.random() / 5e3)
        for n in range(900)
    ]
    simplified_df = simplify(Tracks.of_pings(journal(spark, pings)))
    assert values(simplified_df, "ping_time") == [(at(0),), (at(899),)]


def test_matching_prefers_connected_road_over_nearest(spark):
    cities = [
        ("A", 1, 35.0, -85.0, ["B"]),
        ("B", 2, 35.1, -85.0, ["C"]),
        ("C", 3, 35.1, -84.9, []),
        ("Lane end", 4, 35.02, -84.998, ["Lane start"]),
        ("Lane start", 5, 35.08, -84.998, []),
    ]
    rng = random.Random(8)
    route = [(35 + n / 400, -85.0) for n in range(40)] + [
        (35.1, -85 + n / 400) for n in range(1, 41)
    ]
    noisy_route = [
        (lat + rng.gauss(0, 2e-4), lon + rng.gauss(0, 2e-4)) for lat, lon in route
    ]
    noisy_route[20] = (noisy_route[20][0], -84.9985)
    noisy_route[60] = (0.0, 0.0)
    pings_df = journal(
        spark, [make_ping("V", 30 * n, *coords) for n, coords in enumerate(noisy_route)]
    )

    segments_df = match_roads(
        Tracks.of_pings(pings_df), make_df(spark, cities, CITIES_SCHEMA), piece_fixes=21
    )
    assert values(
        segments_df, "step_no", "city_a", "city_b", "fixes", "is_connected"
    ) == [
        (None, None, None, 1, None),
        (1, "A", "B", 40, False),
        (2, "B", "C", 39, True),
    ]


def test_matching_respects_one_way_roads_and_fills_gaps(spark):
    cities = [
        ("A", 1, 35.0, -85.0, ["B"]),
        ("B", 2, 35.1, -85.0, ["C"]),
        ("C", 3, 35.1, -84.9, ["D"]),
        ("D", 4, 35.2, -84.9, []),
        ("Southbound start", 5, 35.1, -85.001, ["Southbound end"]),
        ("Southbound end", 6, 35.0, -85.001, []),
    ]
    route = [(35 + n / 100, -85.001) for n in range(8)]
    route += [(35.12 + n / 100, -84.9) for n in range(8)]
    pings_df = journal(
        spark, [make_ping("V", 30 * n, *coords) for n, coords in enumerate(route)]
    )
    segments_df = match_roads(
        Tracks.of_pings(pings_df), make_df(spark, cities, CITIES_SCHEMA)
    )
    assert values(
        segments_df, "step_no", "from_city", "to_city", "fixes", "is_connected"
    ) == [
        (1, "A", "B", 8, False),
        (2, "B", "C", 0, True),
        (3, "C", "D", 8, True),
    ]


def test_matching_is_independent_of_chunk_size_and_preserves_fix_count(
    spark, small_dir
):
    tables = FleetTables(spark, small_dir)
    tracks = Tracks.of_pings(tables["pings"])
    unchunked, chunked = (
        match_roads(tracks, tables.cities(), piece_fixes=n).toArrow()
        for n in (10**6, 7)
    )
    assert_same_table(chunked, unchunked)
    assert sum(unchunked["fixes"].to_pylist()) == tracks.fixes.count()


def test_matching_recovers_planned_roads_without_route_plans(spark, recorded):
    matched_df = roads.map_match_tracks(spark, recorded("0.01")).filter("step_no > 0")
    segments = collect_records(matched_df.orderBy("vin", "step_no"))
    assert all(
        curr["from_city"] == prev["to_city"]
        for prev, curr in pairwise(segments)
        if curr["is_connected"]
    )
    segments = [segment for segment in segments if segment["fixes"]]
    transitions = [
        (prev, curr) for prev, curr in pairwise(segments) if prev["vin"] == curr["vin"]
    ]
    assert all(prev["left_at"] < curr["entered_at"] for prev, curr in transitions)
    turns = [
        curr
        for prev, curr in transitions
        if curr["entered_at"] - prev["left_at"] < PAUSE
    ]
    assert fmean(turn["is_connected"] for turn in turns) > 0.99

    recovered_flags = []
    single_edge_plans_sql = (
        "FROM feasible_plans SEMI JOIN edges USING (from_city, to_city)"
    )
    for plan in fetch_sql_rows(
        "feasible_plans, edges", single_edge_plans_sql, recorded("0.01")
    ):
        matched_edges = [
            {segment["city_a"], segment["city_b"]}
            for segment in segments
            if segment["vin"] == plan["vin"]
            and segment["entered_at"] - 3 * PAUSE
            <= plan["leave_at"]
            <= segment["left_at"]
        ]
        if matched_edges:
            recovered_flags.append(
                {plan["from_city"], plan["to_city"]} in matched_edges
            )
    assert len(recovered_flags) > 100
    assert fmean(recovered_flags) > 0.95


def test_odometer_is_non_decreasing_across_slices(spark):
    stop_and_go_df = journal(
        spark, [make_ping("A", n, 35 + n // 7 / 1_000) for n in range(400)]
    )
    readings_df = mileage.compute_odometer(Tracks.of_pings(stop_and_go_df))
    totals = [metres for _, metres in values(readings_df, "ping_time", "total_m")]
    assert totals[0] == 0
    assert totals == sorted(totals)
