"""Streaming branches that track distance driven: odometers and trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import MICROS_PER_SECOND
from milepost.operators.joins import build_key_lookup
from milepost.operators.movement import is_trip_start
from milepost.operators.tracks import TIME_AND_POSITION_COLUMNS
from milepost.storage.location import Location
from milepost.storage.scratch import pin
from milepost.storage.tables import BatchLog, KeyedTable, VersionedTable
from milepost.streaming import views
from milepost.streaming.branch import Branch, build_incremental_tracks

# A driving segment: its latest fix and the running totals up to that fix.
_SEGMENT_SCHEMA = (
    "vin string, ping_time timestamp, latitude double, longitude double, fixes bigint, "
    "metres double"
)
_TRIP_SCHEMA = (
    "vin string, started_at timestamp, ended_at timestamp, fixes bigint, metres double"
)


class Odometers(Branch):
    """Maintains the total distance driven by each vehicle."""

    view = staticmethod(views.settled_fixes)

    def __init__(self, home: Location):
        self.totals = KeyedTable(home / "odometers", _SEGMENT_SCHEMA, ["vin"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        legs = build_incremental_tracks(
            self.totals.read(batch_id, build_key_lookup(batch_df)), batch_df
        ).legs()
        self.totals.upsert(
            legs.groupBy("vin").agg(*_segment_aggregates(F.col("leg_m"))), batch_id
        )

    def readings(self) -> DataFrame:
        """Return each vehicle's fix count, latest fix time and total distance in metres."""
        last_time = F.col("ping_time").alias("last_time")
        return self.totals.read().select("vin", "fixes", last_time, "metres")


class Trips(Branch):
    """Sessionizes tracks into trips.

    A trip is written once fleet-wide event time is five minutes past its last fix. State is one
    row per open trip, whereas a session window would have to buffer every fix to compute distance.
    """

    view = staticmethod(views.settled_fixes)

    def __init__(self, home: Location):
        self.closed = BatchLog(home / "trips", _TRIP_SCHEMA)
        self.open = VersionedTable(
            home / "open_trips", f"{_SEGMENT_SCHEMA}, started_at timestamp"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tracks = build_incremental_tracks(self.open.read(before=batch_id), batch_df)
        trip_legs = tracks.order.with_run_start(
            tracks.legs(), "run_start", is_trip_start()
        )
        trip_totals = trip_legs.groupBy("vin", "run_start").agg(
            F.coalesce(F.min("started_at"), "run_start").alias("started_at"),
            *_segment_aggregates(F.when(~is_trip_start(), F.col("leg_m"))),
        )
        max_event_micros = batch_df.agg(F.max(F.unix_micros("ping_time"))).first()[0]
        is_closed = (
            F.unix_micros("ping_time")
            <= max_event_micros - rules.TRIP_GAP_S * MICROS_PER_SECOND
        )
        trips = pin(trip_totals)
        self._close(trips.filter(is_closed), batch_id)
        self.open.replace(trips.filter(~is_closed), batch_id)

    def finish(self) -> None:
        self._close(self.open.read(), self.open.last_batch() + 1)

    def _close(self, trips: DataFrame, batch_id: int) -> None:
        self.closed.append(trips.withColumnRenamed("ping_time", "ended_at"), batch_id)


def _segment_aggregates(leg_m: Column) -> list[Column]:
    """Return aggregate expressions that merge new fixes into the stored segment, if any."""
    return [
        *[
            F.max_by(name, "ping_time").alias(name)
            for name in TIME_AND_POSITION_COLUMNS
        ],
        F.sum(F.coalesce("fixes", F.lit(1))).alias("fixes"),
        F.sum(F.coalesce("metres", leg_m, F.lit(0.0))).alias("metres"),
    ]
