"""Tests that fan-out stages scale in task count, not task size, as the journal grows."""

import re

import pytest
from pyspark.sql import functions as F

from milepost.operators import timeline
from milepost.operators.console import parse_commands
from milepost.plans.catalog import all_plans
from milepost.session import TASK_ROWS
from milepost.sources.tables import SCHEMAS
from tests.building import (
    at,
    make_df,
    journal,
    make_northbound_pings,
    numbered,
    make_ping,
    write_tables,
)
from tests.comparing import values

PINGS = [ping for vin in "ABCDEF" for ping in make_northbound_pings(vin, 0, 20, 40)]
ROWS_PER_TASK = 10
MIN_TASKS = len(PINGS) // ROWS_PER_TASK
BLOCK_KEY_PATTERN = r"vin#\d+, block#\d+L"
DAY_KEY_PATTERN = r"vin#\d+, day_no#\d+L"


@pytest.fixture
def tasks_of(spark, tmp_path, setting, capsys):
    """Return a function giving the minimum partition count of a plan's shuffles on given keys."""

    def count_partitions(plan_name, key_pattern):
        all_plans()[plan_name](spark, input_dir).explain("formatted")
        shuffle_pattern = rf"hashpartitioning\({key_pattern}, (\d+)\), [A-Z]"
        return min(map(int, re.findall(shuffle_pattern, capsys.readouterr().out)))

    input_dir = write_tables(
        tmp_path, pings=numbered(PINGS), vehicle_entries=[("A", "{}")]
    )
    setting(TASK_ROWS, ROWS_PER_TASK)
    return count_partitions


@pytest.fixture
def steps_of(capsys):
    """Return a function that lists a DataFrame's physical plan steps, final step first."""

    def get_plan_steps(df):
        df.explain()
        return [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]

    return get_plan_steps


def find_shuffles(steps):
    return [step for step in steps if step.startswith("Exchange")]


def test_window_speeds_partitions_scale_with_ping_count(tasks_of):
    assert tasks_of("window_speeds", BLOCK_KEY_PATTERN) >= MIN_TASKS
    assert tasks_of("window_speeds", r"vin#\d+, slice_\w+#\d+") >= MIN_TASKS


def test_recolourings_partitions_scale_with_ping_count(tasks_of):
    assert tasks_of("dashboard_recolourings", BLOCK_KEY_PATTERN) >= MIN_TASKS
    assert tasks_of("dashboard_recolourings", DAY_KEY_PATTERN) >= MIN_TASKS


def test_status_timeline_partitions_scale_with_ping_count(tasks_of):
    assert tasks_of("status_timeline", BLOCK_KEY_PATTERN) >= MIN_TASKS
    assert tasks_of("status_timeline", DAY_KEY_PATTERN) >= MIN_TASKS


def test_speeding_episodes_partitions_scale_with_ping_count(tasks_of):
    assert tasks_of("speeding_episodes", BLOCK_KEY_PATTERN) >= MIN_TASKS


def test_top_speeders_partitions_scale_with_ping_count(tasks_of):
    assert tasks_of("top_speeders_daily", BLOCK_KEY_PATTERN) >= MIN_TASKS


def test_command_finds_latest_fix_without_sorting_journal(spark, steps_of):
    pings = [make_ping("A", 0), make_ping("A", 300, 37.0), make_ping("A", 300)]
    pings += [make_ping("B", 300), make_ping("B", 300, 37.0), make_ping("B", 0, 37.0)]
    lines_df = make_df(
        spark, [(1, at(900), "select latitude > 36")], SCHEMAS["console_lines"]
    )
    changes_df = timeline.status_timeline(
        journal(spark, pings), parse_commands(lines_df)
    )
    assert not [
        step
        for step in steps_of(changes_df)
        if re.match("SortAgg.*commands_before", step)
    ]
    assert values(changes_df) == [("A", 1, at(900), "", "SELECTED", "console")]
