"""Plans for the streaming jobs that consume the ping journal."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs.loading import load_cities
from milepost.jobs.monitor import VehicleMonitor
from milepost.session import get_shuffle_partitions, with_shuffle_partitions
from milepost.sources.cities import CITIES_SCHEMA
from milepost.sources.journal import stream_journal
from milepost.sources.tables import SCHEMAS, FleetTables
from milepost.storage.fleet_state import FleetState
from milepost.storage.location import Location
from milepost.storage.scratch import scratch_folder
from milepost.streaming.branch import Branch
from milepost.streaming.dashboard import LiveFeed, PositionPatches
from milepost.streaming.departures import departure_job
from milepost.streaming.driving import Odometers, Trips
from milepost.streaming.job import BranchingJob
from milepost.streaming.journal import (
    ChangeListener,
    PingCleaner,
    PingLogger,
    SilenceAlerts,
)
from milepost.streaming.journal_job import JournalJob, JournalSource
from milepost.streaming.monitor import (
    CrashDispatch,
    Geofence,
    MileageLimits,
    SpeederDetection,
)
from milepost.streaming.replay import (
    FailureInjector,
    Replay,
    land_parquet,
    planned_outage,
    replay_all,
    replay_next,
)
from milepost.streaming.traffic import GridTraffic

# Default start time of the change listener.
LISTEN_FROM = datetime(2024, 11, 3, tzinfo=UTC)
# In the redeploy plan, pings received before this time are already in the journal at first startup.
MONITOR_FROM = datetime(2024, 11, 2, tzinfo=UTC)


def vehicle_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor job and return each vehicle's status, area and mileage alerts."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    journal_replay = _build_journal_replay(tables, home)
    vehicles_path, map_path, areas_path = map(
        tables.path, ["vehicles", "city_lines", "areas"]
    )
    monitor = VehicleMonitor(
        JournalSource(journal_replay.inbox), vehicles_path, map_path, home, areas_path
    )
    replay_all(monitor, journal_replay)
    return monitor.overview()


def monitor_redeploy_from_snapshot(
    spark: SparkSession, data_dir: str, start_at: datetime = MONITOR_FROM
) -> DataFrame:
    """Return area and crash alerts from a monitor that skips history and is redeployed mid-run."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    pings = tables["pings"]
    is_live = F.col("received_at") >= start_at
    live_replay = Replay.in_order_of(
        "received_at", pings.filter(is_live), home / "journal"
    )
    land_parquet(pings.filter(~is_live), live_replay.inbox)
    source = JournalSource(live_replay.inbox, from_end=True)
    dispatch = CrashDispatch(home, spark.createDataFrame([], CITIES_SCHEMA))
    geofence = Geofence(home, tables["areas"])

    initial_job = JournalJob(home, "monitor", source, [dispatch, geofence])
    initial_job.state_partitions = live_replay.state_partitions()
    replay_next(initial_job)
    replay_next(initial_job, live_replay)
    initial_job.cancel()
    snapshot = initial_job.export_snapshot(home / "snapshots" / "before-logging")
    redeployed_job = JournalJob(
        home, "monitor", source, [dispatch, geofence, PingLogger(home)]
    )
    redeployed_job.resume_from(snapshot)
    replay_all(redeployed_job, live_replay)

    area_alerts = geofence.events.read().withColumn("kind", F.lit("area"))
    crash_alerts = dispatch.dispatches().withColumn("kind", F.lit("crash"))
    alerts = area_alerts.unionByName(crash_alerts, allowMissingColumns=True)
    return alerts.select("journal_no", "kind", "vin", "old_area", "new_area")


def crash_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's first crash and the nearest city, from which help was dispatched."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    dispatch = CrashDispatch(home, load_cities(tables.path("city_lines"), home))
    _run_branch(dispatch, tables, home, arrival="journal_no")
    return dispatch.dispatches()


def speeder_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows in which speed detection changed a vehicle's status."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    FleetState(home).start_from(tables.entries())
    detector = SpeederDetection(home)
    _run_branch(detector, tables, home)
    return detector.changes.read()


def geofence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle entry and exit events for the areas of interest."""
    return _build_geofence(spark, data_dir).events.read().drop("journal_no")


def geofence_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles inside each area of interest at the end of the journal."""
    return _build_geofence(spark, data_dir).roster()


def mileage_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which premium vehicles reached their daily mileage limit."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    limits = MileageLimits(home, tables["vehicles"])
    _run_branch(limits, tables, home)
    return limits.alerts.read()


def monitor_failover_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance per vehicle after a mid-run failure and a restart with different parallelism."""
    home = scratch_folder(spark)
    journal_replay = _build_journal_replay(FleetTables(spark, data_dir), home)
    odometers = Odometers(home)
    pings = stream_journal(spark, journal_replay.inbox)
    with planned_outage():
        replay_all(
            BranchingJob(
                home, "odometers", pings, [odometers, FailureInjector(after=odometers)]
            ),
            journal_replay,
        )

    num_partitions = get_shuffle_partitions(spark)
    rescaled_home = Location(
        with_shuffle_partitions(spark, num_partitions // 2 or 2), home.path
    )
    pings = stream_journal(rescaled_home.spark, journal_replay.inbox)
    replay_all(
        BranchingJob(rescaled_home, "odometers", pings, [Odometers(rescaled_home)]),
        journal_replay,
    )
    return odometers.readings()


def trip_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pings into trips using a five-minute inactivity gap."""
    home = scratch_folder(spark)
    trips = Trips(home)
    _run_branch(trips, FleetTables(spark, data_dir), home)
    return trips.closed.read()


def silent_vehicle_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping gap longer than ten minutes and when the vehicle resumed reporting."""
    home = scratch_folder(spark)
    detector = SilenceAlerts(home)
    _run_branch(detector, FleetTables(spark, data_dir), home)
    return detector.alerts.read()


def grid_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per grid cell and 15-minute window, corrected for late pings."""
    home = scratch_folder(spark)
    traffic = GridTraffic(home)
    _run_branch(traffic, FleetTables(spark, data_dir), home, arrival="journal_no")
    return traffic.counts.read()


def ping_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each journal row as clean, invalid, early, late or duplicate."""
    home = scratch_folder(spark)
    cleaner = PingCleaner(home)
    _run_branch(cleaner, FleetTables(spark, data_dir), home)
    return cleaner.verdicts()


def change_listener(
    spark: SparkSession, data_dir: str, start_at: datetime = LISTEN_FROM
) -> DataFrame:
    """Return every write from ``start_at`` onwards, with its old and new values."""
    home = scratch_folder(spark)
    listener = ChangeListener(home, start_at)
    _run_branch(listener, FleetTables(spark, data_dir), home, arrival="journal_no")
    return listener.changes.read().drop("message")


def dashboard_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position per second for each vehicle on the map."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    patches = PositionPatches(home, tables.entries())
    _run_branch(patches, tables, home)
    return patches.feed.read()


def dashboard_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle marker's position, colour and size for every second in which they change."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    live_feed = LiveFeed(home, tables.entries())
    _run_branch(live_feed, tables, home)
    return live_feed.feed.read()


def plan_departures_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each planned drive started within 15 minutes."""
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    journal_replay = _build_journal_replay(tables, home)
    plans_replay = Replay.in_order_of(
        "leave_at", tables["route_plans"], home / "route_plans"
    )
    pings = stream_journal(spark, journal_replay.inbox)
    plans = spark.readStream.schema(SCHEMAS["route_plans"]).parquet(plans_replay.inbox)
    job = departure_job(home, plans, pings)
    replay_all(job, journal_replay, plans_replay)
    return job.read()


def _build_geofence(spark: SparkSession, data_dir: str) -> Geofence:
    tables = FleetTables(spark, data_dir)
    home = scratch_folder(spark)
    geofence = Geofence(home, tables["areas"])
    _run_branch(geofence, tables, home)
    return geofence


def _build_journal_replay(
    tables: FleetTables, home: Location, arrival: str = "received_at"
) -> Replay:
    return Replay.in_order_of(arrival, tables["pings"], home / "journal")


def _run_branch(
    branch: Branch, tables: FleetTables, home: Location, arrival: str = "received_at"
) -> None:
    """Replay the journal through one branch, ordered by the ``arrival`` column that it relies on."""
    journal_replay = _build_journal_replay(tables, home, arrival)
    pings = stream_journal(home.spark, journal_replay.inbox)
    replay_all(BranchingJob(home, "replay", pings, [branch]), journal_replay)
