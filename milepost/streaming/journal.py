"""Branches that monitor the journal: change data capture, deduplication and inactivity alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import period_index, add_seconds
from milepost.functions.text import format_message
from milepost.operators.joins import build_key_lookup, join_lookup
from milepost.operators.journal import with_change_columns
from milepost.operators.keyed import last_by_id
from milepost.operators.ordering import Ordering
from milepost.operators.tracks import (
    FIX_KEY,
    arrival_delay_s,
    deduplicate_pings,
    has_valid_time_and_position,
    is_on_time,
)
from milepost.sources.entries import ping_to_json
from milepost.sources.journal import PINGS_SCHEMA
from milepost.storage.location import Location
from milepost.storage.tables import BatchLog, KeyedTable, MessageLog
from milepost.streaming import views
from milepost.streaming.branch import (
    Branch,
    is_new,
    max_timestamp_literal,
    union_with_state,
)

_CHANGE_SCHEMA = (
    "journal_no bigint, vin string, change_type string, old_time timestamp, old_latitude double, "
    "old_longitude double, new_time timestamp, new_latitude double, new_longitude double, "
    "message string"
)
_LAST_WRITE_SCHEMA = "vin string, journal_no bigint, ping_time timestamp, latitude double, longitude double"
_SILENCE_SCHEMA = (
    "vin string, last_heard_at timestamp, alert_at timestamp, resumed_at timestamp"
)


class ChangeListener(Branch):
    """Emits a change event with the old and new values for each write.

    Writes that arrived before ``start_at`` are not emitted, but do provide old values. The journal
    should be read in order: a row that comes after a later write for the same vehicle may be a
    duplicate or a late arrival, and is quarantined in ``out_of_order`` instead of being emitted.
    """

    def __init__(self, home: Location, start_at: datetime | None = None):
        self.changes = BatchLog(home / "changes", _CHANGE_SCHEMA)
        self.log = MessageLog(home / "logs" / "changes")
        self.last_writes = KeyedTable(home / "last_writes", _LAST_WRITE_SCHEMA, ["vin"])
        self.out_of_order = BatchLog(home / "quarantine" / "changes", PINGS_SCHEMA)
        self._is_reported = (
            F.col("received_at") >= start_at if start_at else F.lit(True)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.last_writes.read(batch_id, build_key_lookup(batch_df))
        last_offsets = state_df.select("vin", F.col("journal_no").alias("reached"))
        joined_df = join_lookup(batch_df, last_offsets, ["vin"], "left")
        offset_delta = F.coalesce(F.col("journal_no") - F.col("reached"), F.lit(1))
        self.out_of_order.append(joined_df.filter(offset_delta < 0), batch_id)
        new_writes = joined_df.filter(offset_delta > 0).drop("reached")

        order = Ordering.fit(batch_df, by=["journal_no"], key="vin")
        writes = order.without_ties(
            union_with_state(state_df, new_writes), tiebreak="journal_no"
        )
        changes = with_change_columns(writes, order)
        message = format_message(rules.CHANGE_MESSAGE, "vin", ping_to_json())
        change_events = changes.filter(is_new() & self._is_reported).withColumn(
            "message", message
        )
        self.log.append(self.changes.append(change_events, batch_id), batch_id)
        self.last_writes.upsert(last_by_id(new_writes, ["vin"], "journal_no"), batch_id)


class PingLogger(Branch):
    """Logs every ping so that a job's input can be inspected."""

    def __init__(self, home: Location):
        self.log = MessageLog(home / "logs" / "pings")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(batch_df.select(ping_to_json().alias("message")), batch_id)


class PingCleaner(Branch):
    """Splits the journal into clean pings and quarantined pings with a rejection reason."""

    view = staticmethod(views.settled_writes)

    def __init__(self, home: Location):
        self.clean = BatchLog(home / "clean_pings", PINGS_SCHEMA)
        self.set_aside = BatchLog(
            home / "quarantine" / "pings", f"{PINGS_SCHEMA}, verdict string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        clean_pings = self.clean.append(
            deduplicate_pings(
                batch_df.filter(has_valid_time_and_position() & is_on_time())
            ),
            batch_id,
        )
        rejection_reason = (
            F.when(~has_valid_time_and_position(), "invalid")
            .when(arrival_delay_s() < 0, "early")
            .when(~is_on_time(), "late")
            .otherwise("repeat")
        )
        rejected_pings = batch_df.join(clean_pings, "journal_no", "left_anti")
        self.set_aside.append(
            rejected_pings.withColumn("verdict", rejection_reason), batch_id
        )

    def verdicts(self) -> DataFrame:
        """Return the validation result for every journal row."""
        clean_pings = self.clean.read().withColumn("verdict", F.lit("clean"))
        return clean_pings.unionByName(self.set_aside.read()).select(
            "journal_no", *FIX_KEY, "verdict"
        )


class SilenceAlerts(Branch):
    """Alerts when a vehicle stops sending pings, and records when it resumes.

    Inactivity is measured against the latest arrival time across the fleet.
    """

    def __init__(self, home: Location, silence_s: int = rules.SILENCE_THRESHOLD_S):
        keys = ["vin", "last_heard_at"]
        self.alerts = KeyedTable(
            home / "silence_alerts", _SILENCE_SCHEMA, keys, snapshots=False
        )
        last_seen_schema = "vin string, heard_until timestamp"
        self.last_heard = KeyedTable(
            home / "last_heard", last_seen_schema, ["vin"], ["heard_until"]
        )
        self._silence_s = silence_s

    def wanted(self, stream: DataFrame) -> DataFrame:
        return stream.select("vin", "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_versions = self.last_heard.versions(before=batch_id)
        previous_max = max_timestamp_literal(state_versions, "heard_until")
        batch_max = max_timestamp_literal(batch_df, "received_at")
        latest_arrival = F.greatest(previous_max, batch_max)
        previous_cutoff, cutoff = (
            add_seconds(time, -self._silence_s)
            for time in (previous_max, latest_arrival)
        )
        timeout_candidates = state_versions.filter(
            F.col("heard_until").between(previous_cutoff, cutoff)
        )
        affected_vins = build_key_lookup(
            batch_df.select("vin").union(timeout_candidates.select("vin"))
        )
        state_df = self.last_heard.read(batch_id, affected_vins)

        # A gap over the threshold cannot fit inside a threshold-sized bucket, so each bucket's
        # first and last arrival are enough. This leaves few rows per vehicle at any ping rate.
        buckets = batch_df.groupBy(
            "vin", period_index("received_at", self._silence_s).alias("period")
        ).agg(
            F.min("received_at").alias("heard_from"),
            F.max("received_at").alias("heard_until"),
        )
        arrival_window = Window.partitionBy("vin").orderBy("heard_from")
        gaps = union_with_state(state_df, buckets).select(
            "vin",
            is_new().alias("is_new"),
            F.max("heard_until").over(arrival_window).alias("last_heard_at"),
            F.lead("heard_from").over(arrival_window).alias("resumed_at"),
        )
        alert_at = F.col("alert_at")
        candidate_alerts = gaps.withColumn(
            "alert_at", add_seconds("last_heard_at", self._silence_s)
        )
        is_due = alert_at < F.coalesce("resumed_at", latest_arrival)
        is_new_or_updated = (
            F.col("is_new") | F.isnotnull("resumed_at") | (alert_at >= previous_max)
        )
        self.alerts.upsert(
            candidate_alerts.filter(is_due & is_new_or_updated), batch_id
        )

        last_seen = batch_df.groupBy("vin").agg(
            F.max("received_at").alias("heard_until")
        )
        self.last_heard.upsert(last_seen, batch_id)
