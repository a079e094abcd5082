"""Distance driven per fix, per day and per model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import local_date
from milepost.functions.text import normalise_text
from milepost.functions.vehicles import has_crash_code
from milepost.operators.tracks import Tracks
from milepost.rules import PREMIUM_LIMIT, MileageRule


def leg_metres() -> Column:
    """Return the distance in metres from the previous fix, or 0 for a vehicle's first fix."""
    return F.coalesce("leg_m", F.lit(0.0))


def get_vins_by_make(vehicles: DataFrame, make: str) -> DataFrame:
    """Return the VINs of the given make, ignoring case and surrounding whitespace."""
    return vehicles.filter(
        normalise_text("make") == normalise_text(F.lit(make))
    ).select("vin")


def compute_odometer(tracks: Tracks) -> DataFrame:
    """Return each fix with its leg distance and the vehicle's cumulative distance."""
    legs = tracks.legs().withColumn("leg_m", leg_metres())
    totals = tracks.order.with_running_sum(legs, "total_m", F.col("leg_m"))
    return totals.select("vin", "ping_time", "leg_m", "total_m")


def compute_daily_mileage(
    tracks: Tracks, vehicles: DataFrame, rule: MileageRule = PREMIUM_LIMIT
) -> DataFrame:
    """Sum distance per vehicle and local day, with the excess over the limit for the rule's make.

    A leg that crosses midnight counts towards the day on which it ends.
    """
    daily_totals = (
        tracks.legs()
        .groupBy("vin", local_date("ping_time", rule.zone).alias("local_day"))
        .agg(F.count("*").alias("fixes"), F.sum(leg_metres()).alias("metres"))
    )
    limited_vins = get_vins_by_make(vehicles, rule.make).withColumn(
        "is_limited", F.lit(True)
    )
    excess = F.when(
        F.col("is_limited"), F.greatest(F.col("metres") - rule.limit_m, F.lit(0.0))
    )
    return daily_totals.join(limited_vins, "vin", "left").select(
        *daily_totals.columns, excess.alias("excess_m")
    )


def compute_usage_rollup(tracks: Tracks, vehicles: DataFrame) -> DataFrame:
    """Roll up distance and registered, active and crashed vehicles by model, make and fleet."""
    vehicle_usage = (
        tracks.legs()
        .groupBy("vin")
        .agg(
            F.sum(leg_metres()).alias("metres"),
            F.bool_or(has_crash_code()).alias("crashed"),
        )
    )
    fleet = vehicles.select(
        "vin",
        normalise_text("make").alias("make"),
        normalise_text("model").alias("model"),
    )
    grain = F.when(F.grouping("make") == 1, "fleet").when(
        F.grouping("model") == 1, "make"
    )
    # A rollup of empty input has no grand total. This row forces one without affecting any metric.
    placeholder_row = vehicles.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("crashed")
    )
    fleet_usage = fleet.join(vehicle_usage, "vin", "left").unionByName(
        placeholder_row, allowMissingColumns=True
    )
    rollup = fleet_usage.rollup("make", "model").agg(
        grain.otherwise("model").alias("grain"),
        F.count("vin").alias("vehicles"),
        F.count("metres").alias("active_vehicles"),
        F.count_if("crashed").alias("crashed_vehicles"),
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("metres"),
    )
    groups = rollup.filter((F.col("vehicles") > 0) | (F.col("grain") == "fleet"))
    return groups.select("grain", *groups.drop("grain").columns)
