"""Route plan operators: endpoint lookup, expected positions and route deviation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import (
    SECONDS_PER_HOUR,
    period_index,
    add_seconds,
    seconds_between,
)
from milepost.functions.geo import (
    planar_distance_miles,
    haversine_m,
    interpolate,
    distance_to_segment_miles,
    point_from_columns,
)
from milepost.operators.joins import join_lookup
from milepost.operators.keyed import first_by_id
from milepost.operators.tracks import filter_valid_pings
from milepost.storage.scratch import pin

MIN_SPEED_MPH = 1
MAX_SPEED_MPH = 200
ENDPOINT_COLUMNS = ["from_latitude", "from_longitude", "to_latitude", "to_longitude"]


def with_endpoint_coordinates(plans: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the ``from_`` and ``to_`` coordinates, which are null when no city matches."""
    city_coords = pin(cities.select("city_name", "latitude", "longitude"))
    for prefix in ("from", "to"):
        lookup = city_coords.toDF(
            f"{prefix}_city", f"{prefix}_latitude", f"{prefix}_longitude"
        )
        plans = join_lookup(
            plans, lookup, [f"{prefix}_city"], "left", spread_by=["plan_id"]
        )
    return plans


def compute_plan_distances(plans: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each plan's endpoint coordinates and their great-circle distance in metres."""
    distance_m = haversine_m(
        point_from_columns("from_"), point_from_columns("to_")
    ).alias("metres")
    return with_endpoint_coordinates(plans, cities).select(
        "plan_id", *ENDPOINT_COLUMNS, distance_m
    )


def feasible_plans(plans: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep plans with known endpoints, a valid speed and a departure time; add planar ``miles``."""
    valid_plans = plans.filter(
        F.col("mph").between(MIN_SPEED_MPH, MAX_SPEED_MPH) & F.isnotnull("leave_at")
    )
    geocoded = with_endpoint_coordinates(valid_plans, cities).dropna(
        subset=ENDPOINT_COLUMNS
    )
    return geocoded.withColumn(
        "miles",
        planar_distance_miles(point_from_columns("from_"), point_from_columns("to_")),
    )


def nominal_seconds() -> Column:
    """Return the duration of a feasible plan at its planned speed, in seconds."""
    return SECONDS_PER_HOUR * F.col("miles") / F.col("mph")


def densify(plans: DataFrame, step_s: int = rules.PING_INTERVAL_S) -> DataFrame:
    """Interpolate each feasible plan from origin to destination, one position per time step."""
    num_steps = F.floor(
        SECONDS_PER_HOUR * F.col("miles") / (step_s * F.col("mph"))
    ).cast("int")
    plan_steps = plans.withColumn("steps", num_steps).withColumn(
        "step_no", F.explode(F.sequence(F.lit(0), "steps"))
    )
    fraction = F.col("step_no") / F.greatest("steps", F.lit(1))
    position = interpolate(
        point_from_columns("from_"), point_from_columns("to_"), fraction
    )
    return plan_steps.select(
        "plan_id",
        "step_no",
        add_seconds("leave_at", F.col("step_no") * step_s).alias("due_at"),
        position.latitude.alias("latitude"),
        position.longitude.alias("longitude"),
    )


def join_pings_to_plans(
    pings: DataFrame,
    plans: DataFrame,
    duration_s: Column,
    period_s: int = 900,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Range-join pings to their vehicle's plans that started at most ``duration_s`` earlier.

    Plans are exploded into the time buckets they span, so a ping is compared only with the plans
    in its bucket rather than all plans for its vehicle. ``also_on`` lists additional join keys.
    """
    time_bounds = (F.col("leave_at"), add_seconds("leave_at", F.ceil(duration_s)))
    periods = F.sequence(*[period_index(bound, period_s) for bound in time_bounds])
    bucketed_plans = plans.filter(F.isnotnull("vin")).withColumn(
        "period", F.explode(periods)
    )
    bucketed_pings = pings.withColumn("period", period_index("ping_time", period_s))
    joined = join_lookup(bucketed_pings, bucketed_plans, ["vin", "period", *also_on])
    return joined.filter(
        seconds_between("leave_at", "ping_time").between(0, duration_s)
    )


def compute_route_deviation(plans: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the fix count and maximum distance from the straight route during each feasible plan."""
    plans = pin(plans.drop("from_city", "to_city"))
    deviation = distance_to_segment_miles(
        point_from_columns(), point_from_columns("from_"), point_from_columns("to_")
    )
    matched_pings = join_pings_to_plans(
        filter_valid_pings(pings), plans, nominal_seconds()
    )
    ping_deviations = matched_pings.select(
        "plan_id", "ping_time", "journal_no", deviation.alias("off_miles")
    )
    # Deduplicate only the pings matched to a plan, rather than the whole journal.
    fixes = first_by_id(ping_deviations, ["plan_id", "ping_time"], "journal_no")
    plan_stats = fixes.groupBy("plan_id").agg(
        F.count("*").alias("fixes"), F.max("off_miles").alias("max_off_miles")
    )
    return (
        plans.select("plan_id").join(plan_stats, "plan_id", "left").fillna(0, ["fixes"])
    )
