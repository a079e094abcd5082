"""Write speed, geofence and mileage alerts to a single log using per-vehicle event time."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.operators.joins import build_key_lookup
from milepost.operators.speed import window_speeds
from milepost.storage.location import Location
from milepost.storage.scratch import pin, scratch_folder
from milepost.storage.tables import BatchLog
from milepost.streaming.monitor import Geofence, MileageLimits, SpeederDetection
from milepost.streaming.vehicle_clocks import (
    VehicleWatermarkDispatcher,
    dispatch_to_branches,
)

_ALERT_COLUMNS = ["vin", "kind", "alert_at", "detail"]
_ALERT_LOG_SCHEMA = (
    "vin string, kind string, alert_at timestamp, detail string, is_withdrawal boolean"
)


class DrivingAlerts(VehicleWatermarkDispatcher):
    """Runs speeder detection, geofencing and mileage limits, and logs each of their alerts once.

    A vehicle normally reports on one feed. If the other delivers late pings behind the vehicle's
    watermark, its full track is reprocessed when the stream ends: missed alerts are appended,
    and alerts that are no longer valid get a retraction record.
    """

    def __init__(
        self,
        home: Location,
        areas: DataFrame,
        vehicles: DataFrame,
        rule: rules.MileageRule = rules.PREMIUM_LIMIT,
    ):
        self.log = BatchLog(home / "logs" / "driving_alerts", _ALERT_LOG_SCHEMA)
        self._settings = areas, vehicles, rule
        self.speeders, self.geofence, self.mileage = create_driving_branches(
            home, *self._settings
        )
        super().__init__(home, "monitor", [self.speeders, self.geofence, self.mileage])

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        super().apply(batch_df, batch)
        self.log.append(_read_batch_alerts(*self._branches, batch), batch)

    def finish(self) -> None:
        super().finish()
        batch = self.kept.last_batch() + 1
        self.log.append(_read_batch_alerts(*self._branches, batch), batch)
        fixes = pin(self.overtaken_fixes())
        if not fixes.isEmpty():
            self.log.append(self._corrections(fixes, before=batch + 1), batch + 1)

    def alerts(self) -> DataFrame:
        """Return the logged alerts that have not been retracted."""
        entries = self.log.read()
        retracted = entries.filter("is_withdrawal").select(_ALERT_COLUMNS)
        return (
            entries.filter(F.isnull("is_withdrawal"))
            .select(_ALERT_COLUMNS)
            .exceptAll(retracted)
        )

    def _corrections(self, fixes: DataFrame, before: int) -> DataFrame:
        replay_branches = create_driving_branches(
            scratch_folder(fixes.sparkSession), *self._settings
        )
        dispatch_to_branches(replay_branches, fixes, window_speeds(fixes), batch=0)
        recomputed = _read_batch_alerts(*replay_branches, batch=0)
        logged = (
            build_key_lookup(fixes)
            .join_to(self.log.read(before), "left_semi", _ALERT_COLUMNS)
            .select(_ALERT_COLUMNS)
        )
        retractions = logged.exceptAll(recomputed).withColumn(
            "is_withdrawal", F.lit(True)
        )
        return retractions.unionByName(
            recomputed.exceptAll(logged), allowMissingColumns=True
        )


def create_driving_branches(
    home: Location, areas: DataFrame, vehicles: DataFrame, rule: rules.MileageRule
) -> tuple[SpeederDetection, Geofence, MileageLimits]:
    """Create the branches that require each vehicle's GPS fixes in event-time order."""
    return (
        SpeederDetection(home),
        Geofence(home, areas),
        MileageLimits(home, vehicles, rule),
    )


def _read_batch_alerts(
    speeders: SpeederDetection, geofence: Geofence, mileage: MileageLimits, batch: int
) -> DataFrame:
    alert_sources = {
        "speed": (speeders.changes, "window_end", "new_status"),
        "area": (geofence.events, "ping_time", "new_area"),
        "mileage": (mileage.alerts, "reached_at", F.lit(None).cast("string")),
    }
    alerts = [
        log.read_batches([batch]).select("vin", F.lit(kind), time_col, detail_col)
        for kind, (log, time_col, detail_col) in alert_sources.items()
    ]
    return reduce(DataFrame.union, alerts).toDF(*_ALERT_COLUMNS)
