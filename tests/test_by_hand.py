"""Test reports on small ping datasets against hand-computed rows rather than reference SQL."""

import pytest

from milepost.operators import convoys
from milepost.plans.catalog import all_plans
from tests.building import (
    METRES_PER_DEGREE,
    at,
    journal,
    make_northbound_pings,
    numbered,
    make_ping,
    write_tables,
)
from tests.comparing import values


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan_name, pings, **tables):
        input_dir = write_tables(tmp_path, pings=numbered(pings), **tables)
        return values(all_plans()[plan_name](spark, input_dir))

    return run_plan


def latitude_north_by(metres):
    return 35 + metres / METRES_PER_DEGREE


def test_status_timeline_clears_crash_only_on_operator_command(run):
    pings = [
        *make_northbound_pings("A", 0, 2, 40),
        make_ping("A", 60, latitude_north_by(2_400), codes=["B0001"]),
    ]
    commands = [
        (1, at(100), "select latitude > 35"),
        (2, at(900), "select status = ''"),
    ]
    assert run("status_timeline", pings, console_lines=commands) == [
        ("A", 1, at(45), "", "SPEEDING", "speed"),
        ("A", 2, at(60), "SPEEDING", "CRASHED", "crash"),
        ("A", 3, at(100), "CRASHED", "SELECTED", "console"),
        ("A", 4, at(105), "SELECTED", "SPEEDING", "speed"),
    ]


def test_stop_requires_three_stationary_minutes_without_gap(run):
    stop = [
        make_ping("A", 0),
        make_ping("A", 90, latitude_north_by(30)),
        make_ping("A", 180, latitude_north_by(60)),
    ]
    too_short = [
        make_ping("A", seconds, latitude_north_by(5_000)) for seconds in (200, 379, 680)
    ]
    assert run("stop_detection", stop + too_short) == [
        ("A", at(0), at(180), 3, pytest.approx(latitude_north_by(30), abs=1e-9), -85.0)
    ]


def test_resampling_interpolates_short_gaps_only(run):
    pings = [
        make_ping("A", 20, 35.0),
        make_ping("A", 60, 39.0),
        make_ping("A", 361, 0.0),
    ]
    assert run("track_resample", pings) == [
        ("A", at(30), 36.0, -85.0, False),
        ("A", at(60), 39.0, -85.0, True),
    ]


def test_spike_detection_flags_spikes_but_not_relocations(run):
    offsets_m = [0, 5_000, 600, 12_000, 24_000]
    pings = [
        make_ping("A", 30 * n, latitude_north_by(offset_m))
        for n, offset_m in enumerate(offsets_m)
    ]
    assert run("position_spikes", pings) == [
        ("A", at(30), 2, pytest.approx(5_000), pytest.approx(4_400))
    ]


def test_crash_context_uses_four_minute_lookback(run):
    pings = [
        make_ping("A", -1, latitude_north_by(0), codes=["TOO EARLY"]),
        make_ping("A", 0, latitude_north_by(200), codes=["P2", ""]),
        make_ping("A", 240, latitude_north_by(5_000), codes=["B0001", "P1"]),
        make_ping("A", 300, latitude_north_by(5_070), codes=["B0001", "TOO LATE"]),
        make_ping("A", 330, latitude_north_by(5_010)),
        make_ping("Alone", 5, codes=["B0001"]),
    ]
    assert run("crash_context", pings) == [
        ("A", at(240), pytest.approx(20), ["P1", "P2"], pytest.approx(70)),
        ("Alone", at(5), None, [], None),
    ]


def test_simultaneous_entry_and_exit_does_not_raise_peak_occupancy(run):
    areas = [("Empty", 0.0, 1.0, 0.0, 1.0), ("Yard", 34.0, 36.0, -86.0, -84.0)]
    pings = [
        make_ping("A", 0),
        make_ping("B", 10),
        make_ping("A", 20, 36.0),
        make_ping("C", 20),
        make_ping("B", 30, 40.0),
    ]
    assert run("area_peak_occupancy", pings, areas=areas) == [
        ("Empty", 0, None, 0),
        ("Yard", 2, at(10), 3),
    ]


def test_departure_requires_on_time_ping_within_15_minutes(run):
    plans = [
        (n, vin, None, None, None, at(0)) for n, vin in enumerate(["A", "B", None])
    ]
    pings = [
        make_ping("A", -1),
        make_ping("A", 900),
        make_ping("B", 10, delay=21),
        make_ping("B", 901),
    ]
    assert run("plan_departures_stream", pings, route_plans=plans) == [
        (0, "A", at(0), at(900), "started"),
        (1, "B", at(0), None, "no_show"),
    ]


def test_convoy_blocking_preserves_all_companions(spark, monkeypatch):
    monkeypatch.setattr(convoys, "PARTIES_PER_BLOCK", 3)
    # Each vehicle crosses 11 grid cells, offset by one from the previous vehicle, so it shares
    # at least 8 cells with each of the 3 vehicles before it and the 3 after it.
    pings = [
        make_ping(f"V{vehicle:02}", 60 * cell, 35 + (cell + 0.5) / 64)
        for vehicle in range(20)
        for cell in range(vehicle, vehicle + 11)
    ]
    assert values(convoys.convoy_groups(journal(spark, pings))) == [
        (f"V{n:02}", "V00", 20, min(n, 3) + min(19 - n, 3)) for n in range(20)
    ]
