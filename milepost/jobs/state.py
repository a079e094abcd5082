"""Batch jobs that restore, save, rebuild or repair the vehicle state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.crashes import crash_statuses, get_first_crash_pings
from milepost.operators.journal import get_last_written_documents
from milepost.operators.nearest import CityIndex
from milepost.sources.entries import entry_to_json, read_entries
from milepost.storage.fleet_state import FleetState
from milepost.storage.location import Location
from milepost.storage.tables import VersionedTable


def restore_state(documents_path: str | None, home: Location) -> FleetState:
    """Initialise the fleet state at ``home`` from a saved table of JSON documents."""
    return FleetState(home).start_from(read_entries(home.spark, documents_path))


def save_state(home: Location, output_path: str) -> None:
    """Write the current fleet state to a new directory as a Parquet table of JSON documents."""
    FleetState(home).read().select("vin", entry_to_json().alias("doc")).write.parquet(
        output_path
    )


def rebuild_documents(pings: DataFrame, home: Location) -> DataFrame:
    """Overwrite the documents table with each vehicle's last written document and return it."""
    table = VersionedTable(
        home / "documents", "vin string, journal_no bigint, doc string"
    )
    return table.replace(get_last_written_documents(pings))


def merge_crashes(pings: DataFrame, cities: DataFrame, state: FleetState) -> None:
    """Upsert the status and note of vehicles whose crash is not yet recorded in the state.

    A crashed vehicle with no existing entry is inserted with only its VIN populated.
    """
    recorded_crashes = state.merged_crashes.read().unionByName(
        state.crash_statuses.read()
    )
    new_crashes = get_first_crash_pings(pings).join(
        recorded_crashes, "vin", "left_anti"
    )
    existing_entries = state.read().select("vin", F.lit(True).alias("has_entry"))
    updates = crash_statuses(CityIndex(cities).label(new_crashes)).join(
        existing_entries, "vin", "left"
    )
    update_cols = [
        F.when(F.col("has_entry"), F.col(name)).alias(name)
        for name in ("status", "note")
    ]
    state.merged_crashes.upsert(updates.select("vin", *update_cols))
