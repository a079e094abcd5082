"""End-to-end CLI tests, from raw feed files to operator queries."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameReader

from milepost.cli import main
from milepost.sources.registry import VEHICLES_SCHEMA
from milepost.sources.tables import SCHEMAS
from milepost.storage.tables import MessageLog
from milepost.streaming.job import job_folder
from milepost.streaming.replay import land_parquet
from tests.building import at, make_df, journal, make_ping
from tests.comparing import values

IN_TOWN = (40.0, -86.0)


def read_log_lines(home, name):
    return [line for (line,) in values(MessageLog(home / "logs" / name).read())]


@pytest.fixture
def lookups(spark, tmp_path, monkeypatch):
    """Return CLI options for a map file and a mocked JDBC registry. The credentials are fake."""

    def fake_jdbc(_, url, table, predicates, properties):
        assert (table, properties) == ("trucks", {"user": "tester", "password": "a=b"})
        return make_df(spark, [("A2", 2020, "MERCEDES-BENZ", "Van")], VEHICLES_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    (tmp_path / "map.csv").write_text("Mill,36 0 0,-86 30 0\n")
    jdbc_args = "--jdbc-table trucks --jdbc-property user=tester --jdbc-property password=a=b".split()
    return [
        "--map",
        str(tmp_path / "map.csv"),
        "--vehicles",
        "jdbc:stand-in",
        *jdbc_args,
    ]


def test_monitor_skips_history_and_redeploys_from_snapshot(spark, home, lookups):
    old_home = home / "old"
    new_home = home / "new"
    journal_dir = (home / "journal").path
    pings_df = journal(
        spark,
        [
            make_ping("Stays", 0, *IN_TOWN),
            make_ping("Leaves", 0, *IN_TOWN, ["B0001"]),
            make_ping("Stays", 100, *IN_TOWN, ["B0001"]),
            make_ping("Stays", 200, *IN_TOWN, ["B0001"]),
            make_ping("Leaves", 200),
        ],
    )
    common_args = [*lookups, "--journal", journal_dir]
    snapshot_args = ["first", "--snapshots", (home / "snapshots").path, *common_args]
    land_parquet(pings_df.filter("journal_no < 3"), journal_dir)
    main(
        [
            "monitor",
            *common_args,
            "--home",
            old_home.path,
            "--from-end",
            "--until",
            "caught-up",
        ]
    )

    land_parquet(pings_df.filter("journal_no = 3"), journal_dir)
    with ThreadPoolExecutor() as pool:
        monitor_future = pool.submit(
            main, ["monitor", *common_args, "--home", old_home.path, "--every", "3600"]
        )
        second_commit = (
            job_folder(old_home, "monitor") / "checkpoint-0" / "commits" / "1"
        )
        while not (monitor_future.done() or second_commit.exists()):
            time.sleep(0.2)
        main(["export-snapshot", *snapshot_args, "--home", old_home.path])
        monitor_future.result()

    land_parquet(pings_df.filter("journal_no > 3"), journal_dir)
    main(
        [
            "redeploy",
            *snapshot_args,
            "--home",
            new_home.path,
            "--from-end",
            "--log-pings",
            "--until",
            "closed",
        ]
    )
    assert read_log_lines(old_home, "crashes") == [
        "CRASH DETECTED: Stays HELP DISPATCHED FROM: Mill"
    ]
    assert (
        read_log_lines(old_home, "areas") == read_log_lines(new_home, "crashes") == []
    )
    assert read_log_lines(new_home, "areas") == ["Leaves LEFT Indianapolis"]
    assert len(read_log_lines(new_home, "pings")) == 2


def test_departures_command_streams_plans_from_directory(spark, home):
    plans_dir = (home / "plans").path
    journal_dir = (home / "recorded").path
    route_plan = (1, "A", "Mill", "Ford", 50.0, at(0))
    land_parquet(make_df(spark, [route_plan], SCHEMAS["route_plans"]), plans_dir)
    land_parquet(journal(spark, [make_ping("A", 60)]), journal_dir)
    run_args = ["--home", home.path, "--until", "closed"]
    main(["departures", "--plans", plans_dir, "--journal", journal_dir, *run_args])
    assert values(spark.read.parquet(f"{home.path}/departures"), "plan_id") == [(1,)]


def test_run_command_writes_plan_output_to_directory(spark, awkward_dir, tmp_path):
    main(
        ["run", "load_cities", "--data", awkward_dir, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 24


def test_plans_command_lists_available_plans(capsys):
    main(["plans"])
    assert "crash_dispatch" in capsys.readouterr().out


def test_invalid_predicate_exits_with_error_message(home, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "speed > 70", "--home", home.path])
    assert exc_info.value.code == 2
    assert "not a predicate" in capsys.readouterr().err
