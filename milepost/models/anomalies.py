"""Anomaly scoring of each vehicle-day against a peer group of comparable vehicles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import local_date, local_hour
from milepost.functions.geo import to_grid_cell, point_from_columns
from milepost.functions.text import normalise_text
from milepost.functions.vehicles import active_codes
from milepost.operators.joins import join_lookup
from milepost.operators.movement import (
    MAX_PLAUSIBLE_SPEED_MPS,
    STATIONARY_THRESHOLD_MPS,
)
from milepost.operators.tracks import Tracks, filter_valid_pings
from milepost.storage.scratch import pin

# Minimum spread for each signal. Many signals are zero on most days, so without this floor
# any non-zero value would get an infinite z-score.
SIGNALS = {
    "kilometres": 5.0,
    "speeding_minutes": 5.0,
    "night_minutes": 10.0,
    "place_rarity": 0.5,
    "code_rarity": 4.0,
}
ANOMALY_THRESHOLD = 5.0
NIGHT_END_HOUR = 5
MIN_PEER_DAYS = 50

_VEHICLE_DAY_KEYS = ["vin", "local_day"]
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def score_days(
    pings: DataFrame, vehicles: DataFrame, time_zone: str = rules.FLEET_TIME_ZONE
) -> DataFrame:
    """Return the signals, anomaly ``score`` and ``main_signal`` for each vehicle and local day.

    Each signal becomes a robust z-score, floored at zero, against the median of the same make, or
    of the fleet if the make has too few days. The score is the Euclidean norm of these z-scores.
    """
    makes = vehicles.select(
        "vin", normalise_text("make").alias("make"), F.lit(True).alias("is_registered")
    )
    vehicle_days = pin(
        _compute_daily_signals(pings, time_zone)
        .join(makes, "vin", "left")
        .fillna(False, ["is_registered"])
    )
    z_scores = {name: _positive_robust_z_score(name) for name in SIGNALS}
    score = F.sqrt(sum(value**2 for value in z_scores.values()))
    contributions = [
        F.struct(z_scores[name].alias("excess"), F.lit(name).alias("name"))
        for name in SIGNALS
    ]
    return _with_peer_quartiles(vehicle_days).select(
        *_VEHICLE_DAY_KEYS,
        "is_registered",
        *SIGNALS,
        score.alias("score"),
        F.when(score > 0, F.greatest(*contributions)["name"]).alias("main_signal"),
        (score >= ANOMALY_THRESHOLD).alias("is_anomalous"),
    )


def _with_peer_quartiles(vehicle_days: DataFrame) -> DataFrame:
    """Add ``peers``: each signal's quartiles for the make, falling back to the whole fleet."""
    quartiles = F.struct(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in SIGNALS]
    )
    peer_quartiles = F.when(F.count("*") >= MIN_PEER_DAYS, quartiles).alias("peers")
    joined = join_lookup(
        vehicle_days,
        vehicle_days.groupBy("make").agg(peer_quartiles),
        ["make"],
        "left",
        ["vin"],
    )
    return joined.withColumn(
        "peers", F.coalesce("peers", vehicle_days.agg(quartiles).scalar())
    )


def _positive_robust_z_score(signal: str) -> Column:
    quartiles = F.col("peers")[signal]
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(SIGNALS[signal])
    )
    return F.greatest((F.col(signal) - quartiles[1]) / spread, F.lit(0.0))


def _compute_daily_signals(pings: DataFrame, time_zone: str) -> DataFrame:
    day = local_date("ping_time", time_zone).alias("local_day")
    leg_signals = _leg_signal_columns(time_zone)
    grid_cell = F.struct(*to_grid_cell(point_from_columns())).alias("square")
    sums = [F.sum(signal).alias(name) for name, signal in leg_signals.items()]
    legs = Tracks.of_pings(pings).legs()
    visits = pin(
        legs.groupBy("vin", day, grid_cell).agg(F.count("*").alias("fixes"), *sums)
    )

    fleet_size = visits.select("vin").distinct().count()
    visits_with_idf = _with_idf(visits, "square", fleet_size)
    driving_signals = visits_with_idf.groupBy(_VEHICLE_DAY_KEYS).agg(
        *[F.sum(name).alias(name) for name in leg_signals],
        (F.sum(F.col("rarity") * F.col("fixes")) / F.sum("fixes")).alias(
            "place_rarity"
        ),
    )
    codes = filter_valid_pings(pings).select(
        "vin", day, F.explode(active_codes()).alias("code")
    )
    codes_with_idf = _with_idf(pin(codes.distinct()), "code", fleet_size)
    fault_signals = codes_with_idf.groupBy(_VEHICLE_DAY_KEYS).agg(
        F.sum("rarity").alias("code_rarity")
    )
    return driving_signals.join(fault_signals, _VEHICLE_DAY_KEYS, "left").fillna(
        0.0, list(SIGNALS)
    )


def _leg_signal_columns(time_zone: str) -> dict[str, Column]:
    """Return per-leg signal expressions, ignoring GPS glitches and legs spanning reporting gaps."""
    mps = F.col("leg_m") / F.col("leg_s")
    minutes = F.col("leg_s") / 60
    is_plausible = mps.between(STATIONARY_THRESHOLD_MPS, MAX_PLAUSIBLE_SPEED_MPS)
    is_driving = is_plausible & (F.col("leg_s") <= rules.TRIP_GAP_S)
    is_night = local_hour("ping_time", time_zone) < NIGHT_END_HOUR
    return {
        "kilometres": F.when(is_driving, F.col("leg_m") / 1000),
        "speeding_minutes": F.when(is_driving & (mps > rules.SPEED_LIMIT_MPS), minutes),
        "night_minutes": F.when(is_driving & is_night, minutes),
    }


def _with_idf(df: DataFrame, column: str, fleet_size: int) -> DataFrame:
    """Add ``rarity``, the IDF of ``column``: log(fleet size / vehicles sharing the value)."""
    idf = F.log(F.lit(fleet_size) / F.count_distinct("vin")).alias("rarity")
    return join_lookup(df, df.groupBy(column).agg(idf), [column], spread_by=["vin"])
