"""Evaluate models on held-out data and check for temporal data leakage."""

import math
from collections import defaultdict
from statistics import fmean

import pytest

from milepost.models import anomalies, depots, repair_risk
from milepost.plans import driving, fleet, places, roads
from milepost.sources.entries import ENTRY_SCHEMA
from milepost.sources.registry import VEHICLES_SCHEMA
from milepost.sources.tables import SCHEMAS
from tests.building import at, make_df, journal, make_northbound_pings, make_ping
from tests.comparing import collect_records, fetch_sql_rows, values

LATER_DRIVES_SQL = """
    SELECT plan_id, 3600 * miles / mph AS nominal_s, min(seconds) AS actual_s
    FROM feasible_plans LEFT JOIN (
        SELECT plan_id, (epoch_us(ping_time) - epoch_us(leave_at)) / 1e6 AS seconds
        FROM feasible_plans JOIN pings USING (vin)
        WHERE seconds > 0 AND seconds <= 7200 AND 0.6 >= sqrt(
            (69 * (latitude - to_latitude)) ** 2 + (54 * (longitude - to_longitude)) ** 2)
    ) USING (plan_id)
    WHERE from_city <> to_city AND leave_at >= TIMESTAMPTZ '2024-11-04 12:00:00+00'
    GROUP BY ALL ORDER BY plan_id"""


def test_repair_risk_auc_and_calibration_on_held_out_inspections(spark, recorded):
    scored = values(
        fleet.repair_risk_model(spark, recorded("0.1")), "needs_repair", "risk"
    )
    assert all(0 <= risk <= 1 for _, risk in scored)
    positives, negatives = (
        [risk for label, risk in scored if label is target_label]
        for target_label in (True, False)
    )
    area_under_curve = fmean(
        (a > b) + (a == b) / 2 for a in positives for b in negatives
    )
    assert area_under_curve >= 0.78
    assert fmean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.08
    )


def test_repair_features_ignore_pings_after_inspection(spark):
    inspections_df = make_df(
        spark,
        [(1, "A", at(50)), (2, "A", at(500)), (3, "B", at(500))],
        SCHEMAS["inspections"],
    )
    pings_df = journal(
        spark,
        [make_ping("A", 0, codes=["P1"]), make_ping("A", 10, codes=["P2"], delay=40)],
    )
    features_df = repair_risk.build_features(
        inspections_df,
        pings_df,
        make_df(spark, [("A", 2009, "Acme ")], VEHICLES_SCHEMA),
    )
    assert [
        (age, sorted(traits))
        for _, age, traits in values(features_df, "inspection_id", "age", "traits")
    ] == [
        (1.0, ["code:P1", "make:acme", "reports codes"]),
        (1.0, ["code:P1", "code:P2", "make:acme", "reports codes"]),
        (0.0, ["unknown make"]),
    ]


def predict_and_check_travel_times(spark, data_dir):
    predicted = values(roads.travel_time_model(spark, data_dir))
    observed = fetch_sql_rows("feasible_plans", LATER_DRIVES_SQL, data_dir)
    for row, expected in zip(predicted, observed, strict=True):
        assert row[:3] == pytest.approx(tuple(expected.values()))
        assert row[3] > 0
    return predicted


def test_travel_time_model_beats_nominal_baseline_on_held_out_drives(spark, recorded):
    completed_drives = [
        row
        for row in predict_and_check_travel_times(spark, recorded("0.1"))
        if row[2] is not None
    ]
    baseline_mae = fmean(
        abs(nominal - actual) for _, nominal, actual, _ in completed_drives
    )
    model_mae = fmean(
        abs(predicted - actual) for _, _, actual, predicted in completed_drives
    )
    assert model_mae <= 0.75 * baseline_mae


def test_travel_time_model_handles_edge_case_plans(spark, awkward_dir):
    assert predict_and_check_travel_times(spark, awkward_dir)


def check_and_score_assignment(assignments, positions):
    """Validate vehicle-to-depot assignments and return the sum of squared distances in miles."""
    projected = {vin: (69 * lat, 54 * lon) for vin, (lat, lon) in positions.items()}
    sites = {(row[1], (69 * row[2], 54 * row[3])) for row in assignments}
    assert sorted(no for no, _ in sites) == list(
        range(1, min(12, len(set(projected.values()))) + 1)
    )
    assert [row[0] for row in assignments] == sorted(projected)
    points_by_depot = defaultdict(list)
    for vin, depot_no, _, _, miles in assignments:
        assert miles == pytest.approx(
            min(math.dist(projected[vin], site) for _, site in sites), abs=1e-6
        )
        points_by_depot[depot_no].append(projected[vin])
    for depot_no, site in sites:
        assert (
            math.dist(site, [fmean(axis) for axis in zip(*points_by_depot[depot_no])])
            <= 2
        )
    return sum(row[4] ** 2 for row in assignments)


def test_twelve_depots_beat_single_depot_baseline(spark, recorded):
    query = "FROM entries WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"
    entries = fetch_sql_rows("entries", query, recorded("0.1"))
    positions = {
        entry["vin"]: (entry["latitude"], entry["longitude"]) for entry in entries
    }
    projected = [(69 * lat, 54 * lon) for lat, lon in positions.values()]
    centroid = [fmean(axis) for axis in zip(*projected)]
    assignments = values(places.help_depot_placement(spark, recorded("0.1")))
    assert check_and_score_assignment(assignments, positions) <= 0.11 * sum(
        math.dist(p, centroid) ** 2 for p in projected
    )


@pytest.mark.parametrize("spots", [1, 5, 13])
def test_depot_placement_with_mostly_colocated_vehicles(spark, spots):
    positions = {
        f"V{n}": (35 + (n if n < spots else 0) / 1e4, -85.0) for n in range(200)
    }
    entries_df = make_df(
        spark,
        [(vin, *position) for vin, position in positions.items()]
        + [("Lost", 99.0, 0.0)],
        ENTRY_SCHEMA,
    )
    check_and_score_assignment(values(depots.place_depots(entries_df)), positions)


def test_each_misuse_type_is_flagged_as_anomalous(spark):
    pings = [
        row
        for n in range(60)
        for row in make_northbound_pings(f"V{n}", 10 * n, 40, 20 + n % 5)
    ]
    pings += make_northbound_pings("Racer", 0, 100, 34.0)[:62]
    pings += make_northbound_pings("Owl", 18 * 3600, 150, 5)
    pings += make_northbound_pings("Hauler", 0, 150, 22)
    pings += [make_ping("Exile", 30 * n, 50.0, 10.0) for n in range(10)]
    pings += [make_ping("Wreck", 0, codes=[f"P{n}" for n in range(8)])]
    vehicles_df = make_df(
        spark, [(f"V{n}", 2020, "Acme", "Van") for n in range(60)], VEHICLES_SCHEMA
    )
    flagged_df = anomalies.score_days(journal(spark, pings), vehicles_df).filter(
        "is_anomalous"
    )
    flagged_by_vin = {day["vin"]: day for day in collect_records(flagged_df)}
    assert flagged_by_vin.pop("Racer")["speeding_minutes"] == pytest.approx(30.5)
    assert {vin: day["main_signal"] for vin, day in flagged_by_vin.items()} == {
        "Owl": "night_minutes",
        "Hauler": "kilometres",
        "Exile": "place_rarity",
        "Wreck": "code_rarity",
    }


def test_every_vehicle_day_is_scored(spark, awkward_dir):
    days = fetch_sql_rows(
        "legs", "SELECT DISTINCT vin, local_day FROM legs", awkward_dir
    )
    scored = values(
        driving.driving_anomaly_scores(spark, awkward_dir), "vin", "local_day", "score"
    )
    assert [row[:2] for row in scored] == sorted(tuple(day.values()) for day in days)
    assert all(0 <= row[2] < math.inf for row in scored)


def test_days_labelled_as_misuse_score_higher(spark, recorded):
    reviews_df = spark.read.parquet(
        f"{recorded('0.1')}/misuse_reviews.parquet"
    ).dropna()
    scores_df = driving.driving_anomaly_scores(spark, recorded("0.1"))
    labelled_scores = values(
        scores_df.join(reviews_df, ["vin", "local_day"]), "misused", "score"
    )
    positives = [score for is_misused, score in labelled_scores if is_misused]
    negatives = [score for is_misused, score in labelled_scores if not is_misused]
    assert (
        fmean(positive > negative for positive in positives for negative in negatives)
        > 0.78
    )
