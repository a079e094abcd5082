"""Plans for the vehicle registry, maintenance, engine codes and repairs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs import loading
from milepost.jobs.maintenance import send_notices
from milepost.models import repair_risk
from milepost.operators import faults, maintenance, mileage, registry
from milepost.operators.nearest import CityIndex
from milepost.operators.tracks import Tracks
from milepost.sources.tables import FleetTables
from milepost.storage.scratch import pin, scratch_folder

# Cutoff for the repair model: train on inspections before it and score those at or after it.
SCORE_INSPECTIONS_FROM = datetime(2024, 11, 16, tzinfo=UTC)


def vehicle_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the registry to a stored table with each vehicle's type key."""
    source_path = FleetTables(spark, data_dir).path("vehicles")
    return loading.extract_registry(source_path, scratch_folder(spark))


def load_vin_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new registry file and return the updated registry."""
    tables = FleetTables(spark, data_dir)
    scratch_dir = scratch_folder(spark)
    return loading.load_vin_file(
        tables.path("vin_lines"), scratch_dir, tables.path("vehicles")
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that are unregistered, not reporting, or whose state lags the journal."""
    tables = FleetTables(spark, data_dir)
    return registry.reconcile(tables["vehicles"], tables.entries(), tables["pings"])


def fleet_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet size, usage, distance and crashes by model, by make and in total."""
    tables = FleetTables(spark, data_dir)
    return mileage.compute_usage_rollup(
        Tracks.of_pings(tables["pings"]), tables["vehicles"]
    )


def maintenance_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one message per maintenance notice and affected vehicle."""
    tables = FleetTables(spark, data_dir)
    return send_notices(
        tables.path("notice_lines"), tables.path("vehicles"), scratch_folder(spark)
    )


def notice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles matching each maintenance notice, including notices with no matches."""
    tables = FleetTables(spark, data_dir)
    return maintenance.compute_notice_coverage(tables.notices(), tables["vehicles"])


def notice_workload_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute workshop load per city, assigning each notified vehicle to its nearest city."""
    tables = FleetTables(spark, data_dir)
    return maintenance.compute_workload_by_city(
        tables.notices(),
        tables["vehicles"],
        tables.entries(),
        CityIndex(tables.cities()),
    )


def fault_code_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each engine code was raised and cleared."""
    return faults.find_code_episodes(FleetTables(spark, data_dir)["pings"])


def fault_rates_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each engine code per vehicle type."""
    tables = FleetTables(spark, data_dir)
    return faults.compute_fault_rates_by_type(tables["pings"], tables["vehicles"])


def fault_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of engine codes that frequently co-occur in the same vehicle."""
    return faults.find_frequent_code_sets(FleetTables(spark, data_dir)["pings"])


def repair_risk_model(
    spark: SparkSession, data_dir: str, score_from: datetime = SCORE_INSPECTIONS_FROM
) -> DataFrame:
    """Train a repair risk model on inspections before ``score_from`` and score the later ones."""
    tables = FleetTables(spark, data_dir)
    model_path = scratch_folder(spark).path
    features = pin(
        repair_risk.build_features(
            tables["inspections"], tables["pings"], tables["vehicles"]
        )
    )
    is_training = F.col("inspected_at") < score_from
    repair_risk.train(features.filter(is_training), model_path)
    return repair_risk.score(features.filter(~is_training), model_path)
