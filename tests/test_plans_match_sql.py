"""Every plan whose result can be stated in SQL gives the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.plans import catalog
from milepost.session import BROADCAST_ROWS, MIN_DELIVERIES, with_shuffle_partitions
from tests import awkward_fleet
from tests.building import write_tables
from tests.comparing import assert_same_table, run_sql

PLANS = catalog.all_plans()
WITH_SQL = catalog.plans_with_sql()
NEAREST_CITY_PLANS = [
    "crash_dispatch",
    "crash_status_merge",
    "nearest_city_per_ping",
    "city_trip_matrix",
    "notice_workload_by_city",
]
LOOKUP_PLANS = [
    "dashboard_patches",
    "maintenance_notices",
    "area_of_ping",
    "crash_witnesses",
    "fault_code_sets",
    "route_deviation",
    "road_traffic",
    "convoy_groups",
]
CASES = [
    *[
        (name, scenario)
        for scenario in ("awkward", "recorded", "empty")
        for name in WITH_SQL
    ],
    *[(name, "no map") for name in NEAREST_CITY_PLANS],
    *[(name, "no broadcasts") for name in LOOKUP_PLANS],
]


@pytest.fixture(scope="module")
def scenarios(spark, awkward_dir, small_dir, tmp_path_factory):
    """The session and data folder of each scenario."""
    many_batches = with_shuffle_partitions(spark, 3)
    no_broadcasts = with_shuffle_partitions(spark, 3)
    many_batches.conf.set(MIN_DELIVERIES, 3)
    no_broadcasts.conf.set(BROADCAST_ROWS, 0)
    without_map = awkward_fleet.build_tables() | {"city_lines": []}
    return {
        "awkward": (many_batches, awkward_dir),
        "recorded": (spark, small_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
        "no map": (
            spark,
            write_tables(tmp_path_factory.mktemp("no_map"), **without_map),
        ),
        "no broadcasts": (no_broadcasts, awkward_dir),
    }


@pytest.fixture(scope="module")
def results(request, scenarios):
    """The selected cases, run side by side because each is too small to fill the machine."""

    def run(name, scenario):
        return PLANS[name](*scenarios[scenario]).toArrow()

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == test_plan_gives_the_rows_of_its_sql.__name__
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan_gives_the_rows_of_its_sql(case, results, scenarios):
    name, scenario = case
    expected = run_sql(catalog.load_expected_sql(name), scenarios[scenario][1])
    assert_same_table(results[case].result(), expected)
    assert expected.num_rows or scenario != "awkward"


@pytest.mark.parametrize("name", sorted(set(PLANS) - set(WITH_SQL)))
def test_plan_without_sql_accepts_empty_tables(name, scenarios):
    assert PLANS[name](*scenarios["empty"]).isEmpty()
