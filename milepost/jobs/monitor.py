"""Streaming jobs that read the journal: the vehicle monitor (four alert types) and the consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.jobs.loading import extract_registry, load_cities
from milepost.sources.areas import read_areas
from milepost.sources.registry import VehicleSource
from milepost.storage.fleet_state import FleetState
from milepost.storage.location import Location
from milepost.streaming import views
from milepost.streaming.alerts import DrivingAlerts, create_driving_branches
from milepost.streaming.driving import Odometers, Trips
from milepost.streaming.journal import (
    ChangeListener,
    PingCleaner,
    PingLogger,
    SilenceAlerts,
)
from milepost.streaming.journal_job import JournalJob, JournalSource
from milepost.streaming.monitor import CrashDispatch, VehicleRegistrar
from milepost.streaming.traffic import GridTraffic
from milepost.streaming.vehicle_clocks import VehicleWatermarkDispatcher

JOURNAL_CONSUMERS = {
    "trips": Trips,
    "odometers": Odometers,
    "silences": SilenceAlerts,
    "traffic": GridTraffic,
    "clean-pings": PingCleaner,
    "changes": ChangeListener,
}


class VehicleMonitor(JournalJob):
    """Runs crash dispatch, speeding detection, geofencing and mileage checks on the journal.

    The registry and the map are loaded at construction, which fails if either is missing.
    """

    def __init__(
        self,
        journal: JournalSource,
        vehicle_source: VehicleSource,
        map_file: str | None,
        home: Location,
        area_source: str | None = None,
        mileage_rule: rules.MileageRule = rules.PREMIUM_LIMIT,
        log_pings: bool = False,
    ):
        self.state = FleetState(home)
        vehicles = extract_registry(vehicle_source, home)
        self.crashes = CrashDispatch(home, load_cities(map_file, home))
        driving_args = home, read_areas(home.spark, area_source), vehicles, mileage_rule
        if journal.is_ingested:
            driving_branches = [alerts := DrivingAlerts(*driving_args)]
            self.geofence = alerts.geofence
            self.mileage = alerts.mileage
        else:
            _, self.geofence, self.mileage = driving_branches = create_driving_branches(
                *driving_args
            )
        logging_branches = [PingLogger(home)] if log_pings else []
        super().__init__(
            home,
            "monitor",
            journal,
            [
                self.crashes,
                *driving_branches,
                VehicleRegistrar(home),
                *logging_branches,
            ],
        )

    def overview(self) -> DataFrame:
        """Return each vehicle's status, note, current area and days over the mileage limit."""
        areas = self.geofence.whereabouts.read().select("vin", "area_name")
        alert_counts = (
            self.mileage.alerts.read()
            .groupBy("vin")
            .agg(F.count("*").cast("int").alias("alert_days"))
        )
        statuses = self.state.read().select("vin", "status", "note")
        joined = statuses.join(areas, "vin", "left").join(alert_counts, "vin", "left")
        return joined.fillna({"status": rules.NORMAL, "alert_days": 0})


def build_consumer_job(name: str, journal: JournalSource, home: Location) -> JournalJob:
    """Build a job for one of the :data:`JOURNAL_CONSUMERS`; each starts and stops independently."""
    branch = JOURNAL_CONSUMERS[name](home)
    if journal.is_ingested and isinstance(branch, Odometers):
        branch = VehicleWatermarkDispatcher(home, name, [branch])
    if journal.is_ingested and isinstance(branch, Trips):
        # Trips close on fleet-wide event time, so they cannot wait for per-vehicle watermarks.
        branch.view = views.fixes_by_event_time
    return JournalJob(home, name, journal, [branch])
