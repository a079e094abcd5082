"""Travel time prediction for planned drives."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import local_hour, seconds_between
from milepost.functions.geo import (
    planar_distance_miles,
    is_valid_position,
    point_from_columns,
)
from milepost.operators.joins import join_lookup
from milepost.operators.routes import join_pings_to_plans, nominal_seconds
from milepost.operators.tiles import TILE_KEY, explode_to_bbox_tiles, with_tile
from milepost.storage.scratch import pin

ARRIVAL_RADIUS_MILES = 0.6
MAX_DRIVE_S = 7_200

# Clip log(actual / planned time) so the model does not fit outliers like detours and breakdowns.
_MAX_LOG_FACTOR = 1.0
# The number of drives at which a per-vehicle effect gets half weight.
_SHRINKAGE_PRIOR_DRIVES = 2


def observed_drives(plans: DataFrame, pings: DataFrame) -> DataFrame:
    """Return feasible intercity plans with ``nominal_s`` and, if known, ``actual_s``."""
    intercity_plans = plans.filter(F.col("from_city") != F.col("to_city"))
    drives = pin(intercity_plans.withColumn("nominal_s", nominal_seconds()))

    # Join each drive only to pings in the map tiles around its destination.
    destinations = drives.select(
        "plan_id", "vin", "leave_at", "to_latitude", "to_longitude"
    )
    destinations = explode_to_bbox_tiles(
        destinations,
        point_from_columns("to_"),
        point_from_columns("to_"),
        ARRIVAL_RADIUS_MILES,
    )
    tiled_pings = with_tile(pings.filter(is_valid_position(point_from_columns())))
    joined = join_pings_to_plans(
        tiled_pings, destinations, F.lit(MAX_DRIVE_S), MAX_DRIVE_S, also_on=TILE_KEY
    )
    elapsed = seconds_between("leave_at", "ping_time")
    arrival_pings = joined.filter(
        (elapsed > 0)
        & (
            planar_distance_miles(point_from_columns(), point_from_columns("to_"))
            <= ARRIVAL_RADIUS_MILES
        )
    )
    arrivals = arrival_pings.groupBy("plan_id").agg(F.min(elapsed).alias("actual_s"))
    return drives.join(arrivals, "plan_id", "left")


@dataclass(frozen=True)
class TravelTimeModel:
    """A regression of log(actual / planned duration), plus a per-vehicle effect (``habits``).

    Predictions use only the plan and past drives, never the pings of the drive being predicted.
    """

    log_factor: Column
    habits: DataFrame

    @classmethod
    def fit(cls, drives: DataFrame) -> "TravelTimeModel":
        """Fit on completed drives. If there are none, the model predicts the planned duration."""
        label = _clip_log_factor(F.log(F.col("actual_s") / _planned_duration_s()))
        completed = drives.filter(F.isnotnull("actual_s"))
        examples = completed.withColumns({**_features(), "label": label})
        log_factor = F.lit(0.0)
        if not examples.isEmpty():
            assembler = VectorAssembler(
                inputCols=list(_features()), outputCol="features"
            )
            model = LinearRegression(regParam=0.01).fit(assembler.transform(examples))
            terms = zip(_features().values(), model.coefficients.toArray().tolist())
            log_factor = sum(
                (value * weight for value, weight in terms), F.lit(model.intercept)
            )
        vehicle_effect = F.sum(F.col("label") - log_factor) / (
            F.count("*") + _SHRINKAGE_PRIOR_DRIVES
        )
        return cls(
            log_factor, examples.groupBy("vin").agg(vehicle_effect.alias("habit"))
        )

    def predict(self, drives: DataFrame) -> DataFrame:
        """Add ``predicted_s``, which is always positive."""
        joined = join_lookup(
            drives, self.habits, ["vin"], "left", spread_by=["plan_id"]
        )
        factor = F.exp(
            _clip_log_factor(self.log_factor + F.coalesce("habit", F.lit(0.0)))
        )
        return joined.withColumn("predicted_s", _planned_duration_s() * factor).drop(
            "habit"
        )


def _planned_duration_s() -> Column:
    """Return the nominal duration plus half a ping interval.

    Arrival is only observed at the next ping, so even a zero-length drive takes time.
    """
    return F.col("nominal_s") + rules.PING_INTERVAL_S / 2


def _features() -> dict[str, Column]:
    time_of_day = local_hour("leave_at", rules.FLEET_TIME_ZONE) * (2 * math.pi / 24)
    return {
        "log_mph": F.log("mph"),
        "log_miles": F.log1p("miles"),
        "shortness": 1 / (1 + F.col("miles")),
        "morning": F.sin(time_of_day),
        "night": F.cos(time_of_day),
    }


def _clip_log_factor(log_factor: Column) -> Column:
    return F.greatest(
        F.least(log_factor, F.lit(_MAX_LOG_FACTOR)), F.lit(-_MAX_LOG_FACTOR)
    )
