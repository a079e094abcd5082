"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from milepost.operators import matching
from milepost.operators.tracks import Tracks
from milepost.plans.catalog import all_plans
from milepost.storage.scratch import pin
from tests.building import journal, make_northbound_pings, make_ping

SPATIAL_AND_RANGE_JOINS = [
    "area_of_ping",
    "nearest_city_per_ping",
    "load_areas",
    "crash_witnesses",
    "road_traffic",
    "route_deviation",
    "fleet_positions_at_midnight",
    "console_query_counts",
]


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SPATIAL_AND_RANGE_JOINS)
def test_plan_avoids_cross_joins_and_row_wise_python_udfs(
    spark, awkward_dir, explained, name
):
    plan = explained(all_plans()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_scans_prune_columns_and_push_down_position_filters(
    spark, small_dir, explained
):
    plan = explained(all_plans()["odometer"](spark, small_dir))
    assert "GreaterThanOrEqual(latitude,-90.0)" in plan
    assert "obd_codes" not in "".join(re.findall("ReadSchema: .*", plan))


def test_deduplication_and_track_ordering_share_one_shuffle(spark, explained):
    tracks = Tracks.of_pings(journal(spark, make_northbound_pings("A", 0, 300, 20)))
    slice_window = Window.partitionBy("vin", tracks.order.slice_column).orderBy(
        "ping_time"
    )
    ordered_df = tracks.fixes.withColumn("place", F.row_number().over(slice_window))
    assert len(re.findall(r"\) Exchange", explained(ordered_df))) == 1


def test_heavily_duplicated_pings_are_partially_aggregated_before_shuffle(
    spark, explained
):
    tracks = Tracks.of_pings(
        journal(
            spark, make_northbound_pings("A", 0, 200, 20) + [make_ping("A", 0)] * 100
        )
    )
    assert "partial_min_by" in explained(tracks.fixes)
    assert tracks.fixes.count() == 200


def test_map_matching_materializes_only_search_columns(spark, awkward_dir, monkeypatch):
    def pin_spy(df):
        materialized_columns.update(df.columns)
        return pin(df)

    materialized_columns = set()
    monkeypatch.setattr(matching, "pin", pin_spy)
    all_plans()["map_match_tracks"](spark, awkward_dir)
    assert {"fix_no", "cost"} <= materialized_columns
    assert not materialized_columns & {
        "obd_codes",
        "received_at",
        "leg_m",
        "end",
        "first_from",
        "first_to",
    }
