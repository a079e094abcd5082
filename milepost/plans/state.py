"""Plans that query and update the persisted vehicle state."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import console
from milepost.jobs.state import merge_crashes, rebuild_documents
from milepost.operators import timeline
from milepost.operators.console import count_matches, parse_commands
from milepost.sources.entries import with_document_fields
from milepost.sources.tables import FleetTables
from milepost.storage.fleet_state import FleetState
from milepost.storage.scratch import scratch_folder
from milepost.streaming.dashboard import snapshot

# Default predicates for the console plans.
CAROLINAS_PREDICATE = "latitude between 35 and 37 and longitude between -84 and -80"
EASTERN_BAND_PREDICATE = "latitude between 35 and 37 and longitude > -88"


def adhoc_query(
    spark: SparkSession, data_dir: str, predicate: str = CAROLINAS_PREDICATE
) -> DataFrame:
    """Return the entries that match a user-supplied predicate."""
    matches = console.query(
        spark, FleetTables(spark, data_dir).path("vehicle_entries"), predicate
    )
    return matches.drop("obd_codes", "note")


def adhoc_select(
    spark: SparkSession, data_dir: str, predicate: str = CAROLINAS_PREDICATE
) -> DataFrame:
    """Mark entries that match ``predicate`` as selected and return the updated state."""
    return console.update_selection(
        _load_saved_state(FleetTables(spark, data_dir)), "select", predicate
    )


def adhoc_deselect(
    spark: SparkSession, data_dir: str, predicate: str = EASTERN_BAND_PREDICATE
) -> DataFrame:
    """Reset the status of entries that match ``predicate`` and return the updated state."""
    return console.update_selection(
        _load_saved_state(FleetTables(spark, data_dir)), "deselect", predicate
    )


def console_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a full console session and return each entry's final status."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    FleetState(home).start_from(tables.entries())
    return console.run_session(tables["console_lines"], home)


def console_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each console line is a valid command and how many entries it would match."""
    tables = FleetTables(spark, data_dir)
    return count_matches(parse_commands(tables["console_lines"]), tables.entries())


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial vehicle markers for the fleet map."""
    return snapshot(FleetTables(spark, data_dir).entries())


def crash_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the journal's crash events into the state and return the result."""
    tables = FleetTables(spark, data_dir)
    state = _load_saved_state(tables)
    merge_crashes(tables["pings"], tables.cities(), state)
    return state.read()


def rebuild_state_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one JSON document per vehicle from the journal and add its parsed fields."""
    pings = FleetTables(spark, data_dir)["pings"]
    return with_document_fields(rebuild_documents(pings, scratch_folder(spark)))


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle status change caused by speed, crashes or console commands."""
    tables = FleetTables(spark, data_dir)
    return timeline.status_timeline(
        tables["pings"], parse_commands(tables["console_lines"])
    )


def dashboard_recolourings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map marker colour and size updates caused by status changes."""
    tables = FleetTables(spark, data_dir)
    commands = parse_commands(tables["console_lines"])
    return timeline.detect_colour_changes(tables["pings"], commands, tables.entries())


def _load_saved_state(tables: FleetTables) -> FleetState:
    return FleetState(scratch_folder(tables.spark)).start_from(tables.entries())
