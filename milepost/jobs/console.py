"""Operator console commands for the vehicle state: query, select and deselect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.predicates import Predicate
from milepost.jobs.loading import quarantine_malformed_lines
from milepost.operators.console import STATUS_BY_VERB, parse_commands, replay_commands
from milepost.sources.entries import entry_to_json, read_entries
from milepost.storage.fleet_state import FleetState
from milepost.storage.location import Location, require_input
from milepost.storage.scratch import pin


def query(
    spark: SparkSession, state_location: str | None, predicate_text: str
) -> DataFrame:
    """Return the entries that match a predicate, each with its JSON ``doc``.

    The location is a home folder with live state, or a saved table of documents.
    """
    predicate = Predicate(predicate_text)
    path = require_input(spark, state_location, "vehicle state")
    live_state = FleetState(Location(spark, path))
    if live_state.folder.exists():
        entries = live_state.read().withColumn("doc", entry_to_json())
    else:
        entries = read_entries(spark, path)
    return entries.filter(predicate.holds())


def update_selection(state: FleetState, verb: str, predicate_text: str) -> DataFrame:
    """Run ``select`` or ``deselect``; return all entries after the update, with an ``is_match`` flag."""
    predicate = Predicate(predicate_text)
    status = F.lit(STATUS_BY_VERB[verb]).alias("status")
    matching = state.read().filter(predicate.holds())
    upserted = state.console_statuses.upsert(matching.select("vin", status))
    match_flags = upserted.select("vin", F.lit(True).alias("is_match"))
    return state.read().join(match_flags, "vin", "left").fillna(False, ["is_match"])


def run_session(lines: DataFrame, home: Location) -> DataFrame:
    """Apply console commands to the state in order, and return the outcome for each entry."""
    state = FleetState(home)
    commands = quarantine_malformed_lines(parse_commands(lines), home, "console")
    outcome = pin(replay_commands(commands, state.read()))
    state.console_statuses.upsert(outcome.filter(F.isnotnull("last_line_id")))
    return outcome
