"""Driving behaviour analytics over the full journal history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.models.anomalies import score_days
from milepost.operators import crashes, mileage, movement, speed
from milepost.operators.nearest import CityIndex
from milepost.operators.simplify import simplify
from milepost.operators.tracks import Tracks, extract_fixes, filter_valid_pings
from milepost.session import estimate_num_tasks
from milepost.sources.tables import FleetTables


def window_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's speed over a four-minute window sliding every fifteen seconds."""
    pings = FleetTables(spark, data_dir)["pings"]
    num_tasks = estimate_num_tasks(pings)
    tracks = Tracks.of_pings(pings, num_tasks)
    partition_columns = ["vin", tracks.order.slice_column]
    speeds = speed.window_speeds(
        tracks.fixes, clustered_by=partition_columns, tasks=num_tasks
    )
    return speeds.drop("block", "window_end")


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sliding-window speeds into continuous speeding episodes."""
    speeds = speed.window_speeds(
        filter_valid_pings(FleetTables(spark, data_dir)["pings"])
    )
    return speed.speeding_episodes(speeds)


def top_speeders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vehicles per day by time above the speed limit."""
    tables = FleetTables(spark, data_dir)
    return speed.top_speeders(
        speed.window_speeds(filter_valid_pings(tables["pings"])), tables["vehicles"]
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate driving speed quantiles per make."""
    tables = FleetTables(spark, data_dir)
    return speed.speed_quantiles(Tracks.of_pings(tables["pings"]), tables["vehicles"])


def odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix with the distance from the previous fix and the vehicle's running total."""
    return mileage.compute_odometer(_load_tracks(spark, data_dir))


def daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance per vehicle and the excess over the limit for premium vehicles."""
    tables = FleetTables(spark, data_dir)
    return mileage.compute_daily_mileage(
        Tracks.of_pings(tables["pings"]), tables["vehicles"]
    )


def stop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicle stops, with their locations and durations."""
    return movement.detect_stops(_load_tracks(spark, data_dir))


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent stop locations as candidates for new areas of interest."""
    return movement.find_stop_hotspots(_load_tracks(spark, data_dir))


def city_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips between cities."""
    tables = FleetTables(spark, data_dir)
    return movement.city_trip_matrix(
        Tracks.of_pings(tables["pings"]), CityIndex(tables.cities())
    )


def fleet_positions_at_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's end-of-day position, forward-filling days without pings."""
    return movement.get_end_of_day_positions(
        extract_fixes(FleetTables(spark, data_dir)["pings"])
    )


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPS glitches that would cause false speeding and mileage alerts."""
    return movement.position_spikes(_load_tracks(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all vehicle positions to a common 30-second time grid."""
    return movement.resample(_load_tracks(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a tolerance of 0.05 miles."""
    return simplify(_load_tracks(spark, data_dir))


def crash_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize speed and engine codes just before each crash, and movement after it."""
    return crashes.crash_context(FleetTables(spark, data_dir)["pings"])


def crash_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other fleet vehicles that were nearby around the time of each crash."""
    return crashes.crash_witnesses(FleetTables(spark, data_dir)["pings"])


def driving_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle-day for anomalies in distance, speed, hours, locations and engine codes."""
    tables = FleetTables(spark, data_dir)
    return score_days(tables["pings"], tables["vehicles"])


def _load_tracks(spark: SparkSession, data_dir: str) -> Tracks:
    return Tracks.of_pings(FleetTables(spark, data_dir)["pings"])
