"""The monitor's branches: crash dispatch, speeder detection, geofencing and mileage limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import local_date, add_seconds
from milepost.functions.text import format_message
from milepost.operators import crashes, geofence, mileage, speed
from milepost.operators.joins import LookupTable, build_key_lookup
from milepost.operators.keyed import last_per_key
from milepost.operators.nearest import CityIndex
from milepost.operators.tracks import (
    TIME_AND_POSITION_COLUMNS,
    Tracks,
    order_by_vehicle_and_time,
)
from milepost.storage.fleet_state import FleetState
from milepost.storage.location import Location
from milepost.storage.scratch import pin
from milepost.storage.tables import BatchLog, KeyedTable, MessageLog, VersionedTable
from milepost.streaming import views
from milepost.streaming.branch import (
    Branch,
    build_incremental_tracks,
    is_new,
    max_timestamp_literal,
    union_with_state,
)

_CRASH_SCHEMA = (
    "vin string, journal_no bigint, crashed_at timestamp, city_name string, distance_m double, "
    "message string, precedence array<bigint>, is_correction boolean"
)
_STATUS_CHANGE_SCHEMA = "vin string, window_end timestamp, speed_mps double, old_status string, new_status string"
_PENDING_FIX_SCHEMA = (
    "vin string, journal_no bigint, ping_time timestamp, latitude double, longitude double, "
    "judged_until timestamp"
)
_AREA_EVENT_SCHEMA = (
    "vin string, ping_time timestamp, old_area string, new_area string, event_type string, "
    "journal_no bigint"
)
_CURRENT_AREA_SCHEMA = "vin string, ping_time timestamp, area_name string"
_MILEAGE_ALERT_SCHEMA = (
    "vin string, local_day date, reached_at timestamp, metres double"
)
_DAILY_MILEAGE_SCHEMA = (
    "vin string, ping_time timestamp, latitude double, longitude double, metres double"
)


class VehicleRegistrar(Branch):
    """Registers each newly seen vehicle in the fleet state."""

    def __init__(self, home: Location):
        self.seen = FleetState(home).seen

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        known_vins = self.seen.read(batch_id, build_key_lookup(batch_df))
        self.seen.upsert(
            batch_df.select("vin").distinct().join(known_vins, "vin", "left_anti"),
            batch_id,
        )


class CrashDispatch(Branch):
    """Dispatches help from the nearest city, once per vehicle, and marks the vehicle as crashed.

    Each vehicle's crash record is its crash ping with the lowest ``precedence`` values, which must
    be integers. If a lower one arrives later, the record is corrected without a second alert.
    """

    is_urgent = True

    def __init__(
        self,
        home: Location,
        cities: DataFrame,
        precedence: Sequence[Column | str] = ("journal_no",),
    ):
        self.known = KeyedTable(home / "crashes", _CRASH_SCHEMA, ["vin"])
        self.log = MessageLog(home / "logs" / "crashes")
        self.statuses = FleetState(home).crash_statuses
        self._cities = CityIndex(cities)
        self._precedence = F.array(*precedence).cast("array<bigint>")

    def wanted(self, stream: DataFrame) -> DataFrame:
        return crashes.filter_crash_pings(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        crash_pings = self.wanted(batch_df).withColumn("precedence", self._precedence)
        if crash_pings.isEmpty():
            return
        state_df = self.known.read(batch_id, build_key_lookup(crash_pings))
        stored_precedence = state_df.select("vin", F.col("precedence").alias("known"))
        joined_df = crashes.get_first_crash_pings(crash_pings, ["precedence"]).join(
            stored_precedence, "vin", "left"
        )
        updates = joined_df.filter(
            F.isnull("known") | (F.col("precedence") < F.col("known"))
        )
        detail_columns = {
            "crashed_at": F.col("ping_time"),
            "message": format_message(rules.CRASH_MESSAGE, "vin", "city_name"),
            "is_correction": F.isnotnull("known"),
        }
        upserted_crashes = self.known.upsert(
            self._cities.label(updates).withColumns(detail_columns), batch_id
        )
        self.log.append(
            upserted_crashes.filter(~F.col("is_correction") & F.isnotnull("message")),
            batch_id,
        )
        self.statuses.upsert(crashes.crash_statuses(upserted_crashes), batch_id)

    def dispatches(self) -> DataFrame:
        """Return each crashed vehicle with the city that dispatched help."""
        return self.known.read().drop("precedence", "is_correction")


class SpeederDetection(Branch):
    """Sets and clears ``SPEEDING``, writing only when a vehicle's status changes.

    A window closes once any vehicle has a finalized fix at or after the window's end. Only fixes
    in open windows are carried over to the next batch, so windows use no space in the state store.
    """

    view = staticmethod(views.settled_fixes)

    def __init__(self, home: Location, limit_mps: float = rules.SPEED_LIMIT_MPS):
        self._state = FleetState(home)
        self.changes = BatchLog(home / "speed_changes", _STATUS_CHANGE_SCHEMA)
        self.open_fixes = VersionedTable(home / "open_speed_fixes", _PENDING_FIX_SCHEMA)
        self.statuses = self._state.speed_statuses
        self._limit_mps = limit_mps

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_fixes = self.open_fixes.read(before=batch_id)
        max_event_time = max_timestamp_literal(batch_df, "ping_time")
        fixes = batch_df.unionByName(pending_fixes, allowMissingColumns=True)
        closed_windows = _compute_pending_window_speeds(fixes, pending_fixes).filter(
            F.col("window_end") <= max_event_time
        )
        self._judge(closed_windows, build_key_lookup(fixes), batch_id)
        retained_fixes = fixes.filter(
            F.col("ping_time") > add_seconds(max_event_time, -rules.SPEED_WINDOW_S)
        )
        self.open_fixes.replace(
            retained_fixes.withColumn("judged_until", max_event_time), batch_id
        )

    def apply_settled(self, fixes: DataFrame, speeds: DataFrame, batch_id: int) -> None:
        self._judge(speeds, build_key_lookup(speeds), batch_id)

    def finish(self) -> None:
        pending_fixes = self.open_fixes.read()
        batch_id = self.open_fixes.last_batch() + 1
        if not pending_fixes.isEmpty():
            self._judge(
                _compute_pending_window_speeds(pending_fixes, pending_fixes),
                build_key_lookup(pending_fixes),
                batch_id,
            )

    def _judge(self, speeds: DataFrame, vehicles: LookupTable, batch_id: int) -> None:
        changes = speed.status_changes(
            speeds, self._state.statuses(vehicles), self._limit_mps
        )
        stored_changes = self.changes.append(changes, batch_id)
        latest_statuses = stored_changes.groupBy("vin").agg(
            F.max_by("new_status", "window_end").alias("status")
        )
        self.statuses.upsert(latest_statuses, batch_id)


class Geofence(Branch):
    """Emits area entry and exit events, and tracks each vehicle's current area.

    Area membership is stored as one row per vehicle, so any number can enter or leave at once.
    """

    view = staticmethod(views.settled_fixes)

    def __init__(self, home: Location, areas: DataFrame):
        self.events = BatchLog(home / "area_events", _AREA_EVENT_SCHEMA)
        self.log = MessageLog(home / "logs" / "areas")
        self.whereabouts = KeyedTable(
            home / "whereabouts", _CURRENT_AREA_SCHEMA, ["vin"]
        )
        self._areas = areas
        self._index = geofence.AreaIndex(areas)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = union_with_state(
            self.whereabouts.read(batch_id, build_key_lookup(batch_df)),
            self._index.label(batch_df),
        )
        changes = geofence.area_events(
            history, order_by_vehicle_and_time(batch_df)
        ).filter(is_new())
        events = self.events.append(changes, batch_id)

        leave_message = format_message(rules.LEAVE_MESSAGE, "vin", "old_area")
        enter_message = format_message(rules.ENTER_MESSAGE, "vin", "new_area")
        messages = events.select(
            F.explode(F.array(leave_message, enter_message)).alias("message")
        ).dropna()
        self.log.append(messages, batch_id)
        area_updates = events.select(
            "vin", "ping_time", F.col("new_area").alias("area_name")
        )
        self.whereabouts.upsert(
            last_per_key(area_updates, ["vin"], ["ping_time"]), batch_id
        )

    def start_after(self, fixes: DataFrame) -> None:
        latest_fixes = last_per_key(
            fixes.select("vin", *TIME_AND_POSITION_COLUMNS), ["vin"], ["ping_time"]
        )
        # Drop the timestamp so that the initial area sorts before every future fix.
        self.whereabouts.start_from(self._index.label(latest_fixes).drop("ping_time"))

    def roster(self) -> DataFrame:
        """Return every area with the vehicles currently in it."""
        return geofence.roster(self.whereabouts.read(), self._areas)


class MileageLimits(Branch):
    """Alerts once per local day when a vehicle of the rule's make reaches the mileage limit."""

    view = staticmethod(views.settled_fixes)

    def __init__(
        self,
        home: Location,
        vehicles: DataFrame,
        rule: rules.MileageRule = rules.PREMIUM_LIMIT,
    ):
        self.alerts = BatchLog(home / "mileage_alerts", _MILEAGE_ALERT_SCHEMA)
        self.log = MessageLog(home / "logs" / "mileage")
        self.totals = KeyedTable(home / "daily_totals", _DAILY_MILEAGE_SCHEMA, ["vin"])
        self._limited = LookupTable(
            mileage.get_vins_by_make(vehicles, rule.make), ["vin"]
        )
        self._rule = rule

    def wanted(self, stream: DataFrame) -> DataFrame:
        return self._limited.narrow(stream) if self._limited.is_small else stream

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        fixes = self._limited.join_to_batch(batch_df, "left_semi")
        tracks = build_incremental_tracks(
            self.totals.read(batch_id, build_key_lookup(fixes)), fixes
        )
        daily_mileage = pin(self._days(tracks))
        new_alerts = daily_mileage.filter("reached.is_new").select(
            "vin", "local_day", "reached.*"
        )
        alerts = self.alerts.append(new_alerts, batch_id)

        message = format_message(
            rules.MILEAGE_MESSAGE, "vin", F.col("local_day").cast("string"), "metres"
        )
        self.log.append(alerts.withColumn("message", message), batch_id)
        latest_totals = last_per_key(
            daily_mileage.select("vin", "last.*"), ["vin"], ["ping_time"]
        )
        self.totals.upsert(latest_totals.filter("is_new"), batch_id)

    def _days(self, tracks: Tracks) -> DataFrame:
        """Return the ``last`` fix and the first that ``reached`` the limit, per vehicle and day."""
        legs = tracks.legs().withColumn(
            "local_day", local_date("ping_time", self._rule.zone)
        )
        # A fix read from state holds the cumulative distance for its day.
        distance_m = F.coalesce("metres", mileage.leg_metres())
        totals = tracks.order.with_running_sum(
            legs, "total_m", distance_m, within=["local_day"]
        )
        reading_columns = [F.col("total_m").alias("metres"), is_new().alias("is_new")]
        limit_crossing = F.struct(
            F.col("ping_time").alias("reached_at"), *reading_columns
        )
        return totals.groupBy("vin", "local_day").agg(
            F.min(F.when(F.col("total_m") >= self._rule.limit_m, limit_crossing)).alias(
                "reached"
            ),
            F.max(F.struct(*TIME_AND_POSITION_COLUMNS, *reading_columns)).alias("last"),
        )


def _compute_pending_window_speeds(
    fixes: DataFrame, pending_fixes: DataFrame
) -> DataFrame:
    """Compute speeds for the windows that had not yet closed when ``pending_fixes`` was saved."""
    is_evaluated = F.col("window_end") <= max_timestamp_literal(
        pending_fixes, "judged_until"
    )
    return speed.window_speeds(fixes).filter(~is_evaluated.eqNullSafe(True))
