"""Tests for idempotent table writes and isolation between fleet state writers."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from milepost.operators.joins import build_key_lookup
from milepost.sources.entries import ENTRY_SCHEMA
from milepost.storage import fleet_state, tables
from milepost.storage.fleet_state import FleetState
from milepost.storage.scratch import pin, scratch_folder, scratch_scope, shared_root
from milepost.storage.tables import BatchLog, KeyedTable, RangeLog, VersionedTable
from tests.building import at, make_df
from tests.comparing import values

KEY_VALUE_SCHEMA = "key string, value int"
STATUS_SCHEMA = "vin string, status string, note string"


def test_batch_log_ignores_duplicate_batch_id(spark, home):
    log = BatchLog(home, KEY_VALUE_SCHEMA)
    assert log.read().isEmpty()
    log.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), batch=3)
    assert values(
        log.append(make_df(spark, [("again", 9)], KEY_VALUE_SCHEMA), batch=3)
    ) == [("a", 1)]
    log.append(make_df(spark, [("b",)], "key string"))
    assert values(log.read()) == [("a", 1), ("b", None)]
    assert values(log.read(before=4)) == [("a", 1)]


def test_failed_write_does_not_commit_batch(spark, home):
    log = BatchLog(home, KEY_VALUE_SCHEMA)
    df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    with pytest.raises(PySparkException):
        log.append(
            df.repartition(2).filter(F.isnull(F.raise_error(F.col("key")))), batch=0
        )
    assert log.batches() == []
    assert values(log.append(df, batch=0)) == [("a", 1)]


def test_range_log_prunes_out_of_range_batches(spark, home):
    log = RangeLog(home, KEY_VALUE_SCHEMA, F.col("value"))
    for low, high in [(-9, -5), (-5, 3), (4, 8)]:
        log.append(make_df(spark, [("low", low), ("high", high)], KEY_VALUE_SCHEMA))
    result_df = log.read_spans([range(-5, 4)])
    assert values(result_df, "value") == [(-5,), (-5,), (3,)]
    assert not any("batch=2" in file for file in result_df.inputFiles())
    assert values(log.read_spans([range(-5, 4)], before=1)) == [("high", -5)]


def test_range_log_prunes_intermediate_batches_despite_outlier(spark, home):
    log = RangeLog(home, KEY_VALUE_SCHEMA, F.col("value"))
    for value in (0, 50, 99):
        log.append(make_df(spark, [("old", value)], KEY_VALUE_SCHEMA))
    spans = log.spans_of(
        make_df(spark, [("stray", 0), ("new", 99), ("new", 100)], KEY_VALUE_SCHEMA)
    )
    assert spans == [range(1), range(99, 101)]
    assert not any("batch=1" in file for file in log.read_spans(spans).inputFiles())


def test_concurrent_writers_get_separate_batches(spark, home):
    def append_batch(writer_id):
        return values(
            BatchLog(home, KEY_VALUE_SCHEMA).append(
                make_df(spark, [("writer", writer_id)], KEY_VALUE_SCHEMA)
            )
        )

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(append_batch, range(6))) == [
            [("writer", writer_id)] for writer_id in range(6)
        ]
    assert BatchLog(home, KEY_VALUE_SCHEMA).read().count() == 6


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = [node.children().apply(n) for n in range(node.children().size())]
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_status_lookup_shuffle_is_independent_of_fleet_size(spark, home, setting):
    def measure_shuffle(fleet_size):
        entries_df = spark.range(fleet_size, numPartitions=2).selectExpr(
            "string(id) vin", "'' status"
        )
        state = FleetState(home / str(fleet_size)).start_from(entries_df)
        for _ in range(2):
            state.speed_statuses.upsert(entries_df)
        return count_shuffled_rows(
            state.statuses(build_key_lookup(entries_df.filter("int(vin) < 100")))
        )

    setting("spark.sql.adaptive.enabled", False)
    assert 0 < measure_shuffle(100_000) == measure_shuffle(1_000) < 1_000


def test_versioned_table_replaces_all_rows_and_keeps_previous_version(spark, home):
    table = VersionedTable(home, KEY_VALUE_SCHEMA)
    previous_df = table.replace(make_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA))
    table.replace(previous_df.filter("key = 'b'"))
    assert values(table.read()) == [("b", 2)]
    assert values(previous_df) == [("a", 1), ("b", 2)]


def test_keyed_table_reads_are_consistent_across_snapshots(spark, home, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(home, KEY_VALUE_SCHEMA, ["key"])
    for batch_id, key in enumerate("abacada"):
        table.upsert(make_df(spark, [(key, -batch_id)], KEY_VALUE_SCHEMA), batch_id)
    assert values(table.read()) == [("a", -6), ("b", -1), ("c", -3), ("d", -5)]
    assert values(table.read(before=5)) == [("a", -4), ("b", -1), ("c", -3)]
    required_files = table.read().inputFiles() + table.read(before=5).inputFiles()
    assert len(table.superseded()) == 5
    assert not any(
        f"{folder}/" in file for folder in table.superseded() for file in required_files
    )


def test_writers_update_only_their_own_columns(spark, home):
    initial_rows = [(vin, 1.0, 1.0, at(10), 5, ["P1"], "", "kept") for vin in "ABC"]
    state = FleetState(home).start_from(make_df(spark, initial_rows, ENTRY_SCHEMA))
    state.crash_statuses.upsert(
        make_df(spark, [("A", "CRASHED", "help")], STATUS_SCHEMA)
    )
    position_updates = [
        ("A", 2.0, 2.0, at(10), 0),
        ("B", 3.0, 3.0, at(9), 0),
        ("D", 4.0, 4.0, at(0), 0),
    ]
    state.positions.upsert(make_df(spark, position_updates, ENTRY_SCHEMA))
    state.speed_statuses.upsert(
        make_df(spark, [("A", "SPEEDING"), ("B", "SPEEDING")], STATUS_SCHEMA)
    )
    assert values(state.read()) == [
        ("A", 2.0, 2.0, at(10), 0, None, "CRASHED", "help"),
        ("B", 1.0, 1.0, at(10), 5, ["P1"], "SPEEDING", "kept"),
        initial_rows[2],
        ("D", 4.0, 4.0, at(0), 0, None, None, None),
    ]


def test_only_console_can_clear_crashed_status(spark, home):
    state = FleetState(home)
    steps = [
        (state.crash_statuses, "CRASHED", "CRASHED"),
        (state.speed_statuses, "", "CRASHED"),
        (state.console_statuses, "SELECTED", "SELECTED"),
        (state.speed_statuses, "SPEEDING", "SPEEDING"),
    ]
    for writer, new_status, expected_status in steps:
        writer.upsert(make_df(spark, [("A", new_status)], STATUS_SCHEMA))
        assert values(state.statuses()) == [("A", expected_status)]


def test_last_write_wins_despite_clock_skew(spark, home, monkeypatch):
    FleetState(home).speed_statuses.upsert(
        make_df(spark, [("A", "SPEEDING")], STATUS_SCHEMA)
    )
    skewed_time_ns = fleet_state.time_ns() - 3 * 86_400 * 10**9
    monkeypatch.setattr(fleet_state, "time_ns", lambda: skewed_time_ns)
    FleetState(home).console_statuses.upsert(
        make_df(spark, [("A", "SELECTED")], STATUS_SCHEMA)
    )
    assert values(FleetState(home).statuses()) == [("A", "SELECTED")]
    FleetState(home).speed_statuses.upsert(make_df(spark, [("A", "")], STATUS_SCHEMA))
    assert values(FleetState(home).statuses()) == [("A", "")]


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = pin(spark.range(3))
    with scratch_scope(spark):
        scoped_folder = scratch_folder(spark).make_folder()
        assert scoped_folder.path.startswith(shared_root(spark).path)
    assert not scoped_folder.exists()
    assert outer_df.count() == 3


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Path
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_root(configured_session).path == "hdfs:///shared"
    assert Path(shared_root(make_stub_session("local[2]", {})).path).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn", {}))
