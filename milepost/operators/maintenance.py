"""Match maintenance notices to vehicles by vehicle type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.text import format_message
from milepost.operators.joins import join_lookup
from milepost.operators.nearest import CityIndex
from milepost.operators.registry import with_type_key
from milepost.session import get_shuffle_partitions


def issue_notices(notices: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build one message for each notice line and vehicle of the matching type."""
    vehicle_types = with_type_key(vehicles).select("vin", "type_key")
    # The fleet is skewed towards a few types, and the join output is far larger than either input.
    # Repartition by VIN first to distribute the output across all tasks.
    repartitioned = vehicle_types.repartition(
        get_shuffle_partitions(vehicles.sparkSession), "vin"
    )
    notice_lines = notices.select("line_id", "notice_num", "type_key", "note")
    matched = join_lookup(repartitioned, notice_lines, ["type_key"], spread_by=["vin"])
    message = format_message(
        rules.NOTICE_MESSAGE, "notice_num", "vin", "type_key", "note"
    )
    return matched.select(
        "line_id", "vin", "notice_num", "type_key", "note", message.alias("message")
    )


def compute_notice_coverage(notices: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count lines, types and vehicles per notice number, aggregating before the join."""
    vehicle_counts = (
        with_type_key(vehicles).groupBy("type_key").agg(F.count("*").alias("vehicles"))
    )
    line_counts = notices.groupBy("notice_num", "type_key").agg(
        F.count("*").alias("lines")
    )
    return (
        line_counts.join(vehicle_counts, "type_key", "left")
        .groupBy("notice_num")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("type_count"),
            F.count_if(F.isnull("vehicles")).alias("unmatched_types"),
            F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles"),
        )
    )


def compute_workload_by_city(
    notices: DataFrame, vehicles: DataFrame, entries: DataFrame, city_index: CityIndex
) -> DataFrame:
    """Count affected vehicles and tasks per nearest city (null for vehicles with no position)."""
    task_counts = notices.groupBy("type_key").agg(
        F.count_distinct("notice_num").alias("tasks")
    )
    affected = join_lookup(
        with_type_key(vehicles), task_counts, ["type_key"], spread_by=["vin"]
    )
    positions = entries.select("vin", "latitude", "longitude")
    with_positions = affected.select("vin", "tasks").join(positions, "vin", "left")
    return (
        city_index.label(with_positions)
        .groupBy("city_name")
        .agg(F.count("*").alias("vehicles"), F.sum("tasks").alias("tasks"))
    )
