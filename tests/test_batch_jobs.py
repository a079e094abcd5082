"""Test batch entry points on real input files, checking output tables, logs and idempotency."""

import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader

from milepost.functions.predicates import PredicateError
from milepost.jobs import archive, console, loading, maintenance, state
from milepost.plans.state import rebuild_state_documents
from milepost.sources.registry import VEHICLES_SCHEMA, RegistryError, read_registry
from milepost.sources.tables import FleetTables
from milepost.storage.fleet_state import FleetState
from tests.building import make_df
from tests.comparing import collect_records, fetch_sql_rows, values


@pytest.fixture
def tables(spark, awkward_dir):
    return FleetTables(spark, awkward_dir)


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def test_loads_cities_across_multiple_input_splits(home, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 100)
    superseded_lines = [f"Mill,{degrees} 0 0,1 0 0" for degrees in range(30, 0, -1)]
    map_file = write_file(
        tmp_path / "map.csv",
        *superseded_lines,
        "",
        "Mill,broken",
        "Ford,-0 30 0,2 0 0, Mill",
    )
    assert values(loading.load_cities(map_file, home)) == [
        ("Ford", 33, -0.5, 2.0, ["Mill"]),
        ("Mill", 30, 1.0, 1.0, []),
    ]
    rejected = loading.rejected_lines_table(home, "cities").read()
    assert values(rejected, "line_id", "line", "reason") == [
        (32, "Mill,broken", "bad_shape")
    ]


def test_logs_notices_from_all_subdirectories(tables, home, tmp_path):
    write_file(
        tmp_path / "in" / "east" / "a.txt",
        "Num, Year, Make, Model, Note",
        "9, 2010, ØRSTED, Big Van, Oil",
    )
    write_file(
        tmp_path / "in" / "west" / "b.txt", "1234,2010,ørsted,big van,Belts, all", " "
    )
    maintenance.send_notices(str(tmp_path / "in"), tables.path("vehicles"), home)
    assert values(maintenance.notice_log(home).read()) == [
        ("MAINTENANCE NOTICE: 009 FOR IDLE (2010|ørsted|big van) -  Oil",),
        ("MAINTENANCE NOTICE: 1234 FOR IDLE (2010|ørsted|big van) - Belts, all",),
    ]
    rejected = values(loading.rejected_lines_table(home, "notices").read())
    assert [(line_id, file[-10:], reason) for line_id, _, file, reason in rejected] == [
        (1, "east/a.txt", "bad_value"),
        (4, "west/b.txt", "blank"),
    ]


def test_errors_identify_missing_inputs(tables, home, tmp_path):
    missing_path = str(tmp_path / "absent")
    with pytest.raises(ValueError, match="no map file"):
        loading.load_cities(None, home)
    with pytest.raises(FileNotFoundError, match="notice folder"):
        maintenance.send_notices(missing_path, tables.path("vehicles"), home)
    with pytest.raises(FileNotFoundError, match="vehicle source"):
        maintenance.send_notices(tables.path("notice_lines"), missing_path, home)


def test_default_areas_are_stored_without_vehicles(home):
    assert (
        values(loading.load_areas(None, home), "is_valid", "overlaps_with")
        == [(True, [])] * 3
    )
    assert values(loading.area_table(home).read(), "area_name", "vins") == [
        ("Charlotte", []),
        ("Indianapolis", []),
        ("Memphis", []),
    ]


def test_registry_upsert_is_idempotent(tables, home):
    loading.extract_registry(tables.path("vehicles"), home)
    first_run = values(loading.load_vin_file(tables.path("vin_lines"), home))
    second_run = values(loading.load_vin_file(tables.path("vin_lines"), home))
    assert {row[-1] for row in first_run} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert {row[-1] for row in second_run} == {"unchanged", "kept"}
    assert [row[:-1] for row in first_run] == [row[:-1] for row in second_run]


@pytest.mark.parametrize(
    ("rows", "schema", "complaint"),
    [
        ([("A", 1), ("A", 2)], VEHICLES_SCHEMA, "no key"),
        ([(None, 1)], VEHICLES_SCHEMA, "no key"),
        (
            [("A", "1")],
            VEHICLES_SCHEMA.replace("int", "string"),
            "model_year must be int",
        ),
    ],
)
def test_invalid_registry_does_not_overwrite_stored_table(
    spark, home, tmp_path, rows, schema, complaint
):
    source = str(tmp_path / "source")
    make_df(spark, rows, schema).write.parquet(source)
    with pytest.raises(RegistryError, match=complaint):
        loading.extract_registry(source, home)
    assert loading.vehicle_table(home).last_batch() == -1


def test_partitioned_jdbc_read_returns_all_rows(spark, tables, monkeypatch):
    source_df = tables["vehicles"].toDF("VIN", "YEAR", "MAKE", "MODEL")

    def fake_jdbc(_reader, _url, _table, predicates, properties):
        partitions = [values(source_df.filter(predicate)) for predicate in predicates]
        assert len(partitions) > 1 and properties is None
        return make_df(
            spark,
            [row for partition in partitions for row in partition],
            source_df.schema.toDDL(),
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert values(read_registry(spark, "jdbc:stand-in")) == values(tables["vehicles"])


def test_archive_rerun_overwrites_only_affected_partitions(tables, home):
    baseline = values(archive.archive_feeds(tables.feed_records(), home))
    assert "utc_day=2024-11-02" in (home / "archive" / "feed=beta").names()
    beta_records = tables.feed_records().filter("feed = 'beta'")
    assert values(archive.archive_feeds(beta_records, home)) == baseline


def test_quarantine_preserves_raw_text(tables, home):
    quarantined = values(
        archive.quarantine_feeds(tables.feed_records(), home), "reason", "raw"
    )
    assert {
        ("bad_body", "<html>"),
        ("bad_shape", '"text"'),
        ("bad_position", "A,NaN,2,3"),
    } < set(quarantined)


def test_backfill_is_idempotent(tables, home):
    first_run = values(
        archive.backfill_alpha(tables.alpha_pings(), tables["pings"], home)
    )
    assert (
        values(archive.backfill_alpha(tables.alpha_pings(), tables["pings"], home))
        == first_run
    )


def test_export_reports_vins_not_assigned_to_a_feed(spark, tables, home):
    archive.export_feeds(tables["pings"], home)
    assert values(spark.read.text((home / "unassigned").path)) == [("",), ("lower-x",)]


def test_merge_crashes_is_idempotent(tables, home):
    fleet = state.restore_state(tables.path("vehicle_entries"), home)
    state.merge_crashes(tables["pings"], tables.cities(), fleet)
    merged = values(fleet.read())
    state.merge_crashes(tables["pings"], tables.cities(), fleet)
    assert values(fleet.read()) == merged
    assert ("POLE1", *[None] * 7) in merged


def test_saved_state_is_restored_unchanged(tables, home):
    original = state.restore_state(tables.path("vehicle_entries"), home)
    state.save_state(home, (home / "saved").path)
    restored = state.restore_state((home / "saved").path, home / "second")
    assert values(restored.read()) == values(original.read())


def test_rebuilt_documents_match_latest_write_per_vehicle(spark, data_dir):
    query = """
        SELECT journal_no, vin, latitude, longitude, ping_time, seq, obd_codes,
            epoch_us(ping_time) AS micros
        FROM pings QUALIFY row_number() OVER (PARTITION BY vin ORDER BY journal_no DESC) = 1"""
    rebuilt = {
        row["vin"]: row
        for row in collect_records(rebuild_state_documents(spark, data_dir))
    }
    for ping in fetch_sql_rows("fixes", query, data_dir):
        micros = ping.pop("micros")
        ping |= {
            k: None
            for k, v in ping.items()
            if isinstance(v, float) and not math.isfinite(v)
        }
        row = rebuilt.pop(ping["vin"])
        doc = json.loads(row.pop("doc"), parse_float=Decimal)
        assert row == ping
        assert None not in doc.values()
        assert doc.pop("time", None) == (
            None if micros is None else Decimal(micros) / 10**6
        )
        assert doc.pop("sequence", None) == ping["seq"]
        assert {
            k: float(v) if isinstance(v, Decimal) else v for k, v in doc.items()
        }.items() <= ping.items()
    assert not rebuilt


def test_console_session_persists_status_and_reports_malformed_lines(tables, home):
    fleet = state.restore_state(tables.path("vehicle_entries"), home)
    other_fields = values(fleet.read().drop("status"))
    result = console.run_session(tables["console_lines"], home)
    assert values(fleet.read(), "vin", "status") == values(result, "vin", "status")
    assert values(fleet.read().drop("status")) == other_fields
    reason_counts = (
        loading.rejected_lines_table(home, "console").read().groupBy("reason").count()
    )
    assert values(reason_counts) == [("bad_value", 8), ("blank", 1)]


def test_rejected_predicate_has_no_side_effects(home):
    # The SQL injection payload is synthetic.
    with pytest.raises(PredicateError):
        console.update_selection(
            FleetState(home), "select", "latitude > 0; drop table vehicles"
        )
    assert not home.exists()
