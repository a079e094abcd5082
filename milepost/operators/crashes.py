"""Crash detection for emergency dispatch and post-crash analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import MICROS_PER_SECOND, seconds_between
from milepost.functions.geo import (
    haversine_m,
    is_valid_position,
    point_from_columns,
    to_ecef,
)
from milepost.functions.text import format_message
from milepost.functions.vehicles import active_codes, has_crash_code
from milepost.operators.joins import LookupTable, join_lookup
from milepost.operators.keyed import first_per_key
from milepost.operators.tracks import (
    FIX_KEY,
    TIME_AND_POSITION_COLUMNS,
    extract_fixes,
    filter_valid_pings,
)
from milepost.storage.scratch import pin

APPROACH_WINDOW_S = 240
WITNESS_RADIUS_M = 1_000.0
WITNESS_WINDOW_S = 120


def filter_crash_pings(pings: DataFrame) -> DataFrame:
    """Return pings with a crash code and a valid position. Supports streaming input."""
    return pings.filter(has_crash_code() & is_valid_position(point_from_columns()))


def get_first_crash_pings(
    pings: DataFrame, order_by: Sequence[str] = ("journal_no",)
) -> DataFrame:
    """Return each vehicle's first crash ping, in arrival order by default."""
    return first_per_key(filter_crash_pings(pings), ["vin"], order_by)


def crash_statuses(dispatched: DataFrame) -> DataFrame:
    """Build the status and note for crashes labelled with a ``city_name``."""
    note = format_message(rules.CRASH_NOTE, "city_name")
    return dispatched.select(
        "vin", F.lit(rules.CRASHED).alias("status"), note.alias("note")
    )


def get_first_crash_fixes(pings: DataFrame) -> DataFrame:
    """Return ``crashed_at`` and the ``crash_`` position of each vehicle's first airbag-code fix.

    To avoid deduplicating the whole journal, only pings that share a VIN and timestamp with a
    crash ping are deduplicated.
    """
    crash_keys = pin(
        filter_valid_pings(pings).filter(has_crash_code()).select(FIX_KEY).distinct()
    )
    candidates = extract_fixes(
        join_lookup(pings, crash_keys, FIX_KEY, "left_semi", spread_by=["journal_no"])
    )
    crashes = candidates.filter(has_crash_code()).select(
        "vin", *TIME_AND_POSITION_COLUMNS
    )
    earliest = first_per_key(crashes, ["vin"], ["ping_time"])
    return pin(earliest.toDF("vin", "crashed_at", "crash_latitude", "crash_longitude"))


def crash_context(pings: DataFrame, window_s: int = APPROACH_WINDOW_S) -> DataFrame:
    """Summarize speed and engine codes before each crash, and the distance moved after it."""
    crashes = get_first_crash_fixes(pings)
    time_to_crash_s = seconds_between("ping_time", "crashed_at")
    context_pings = join_lookup(filter_valid_pings(pings), crashes, ["vin"]).filter(
        time_to_crash_s <= window_s
    )
    fixes = extract_fixes(context_pings).select(
        "vin",
        "crashed_at",
        time_to_crash_s.alias("before_s"),
        haversine_m(point_from_columns(), point_from_columns("crash_")).alias("away_m"),
        F.explode_outer(F.when(time_to_crash_s >= 0, active_codes())).alias("code"),
    )
    approach_duration_s = F.max("before_s")
    prior_codes = F.array_remove(F.sort_array(F.collect_set("code")), rules.CRASH_CODE)
    return fixes.groupBy("vin", "crashed_at").agg(
        F.try_divide(F.max_by("away_m", "before_s"), approach_duration_s).alias(
            "speed_mps"
        ),
        prior_codes.alias("prior_codes"),
        F.max(F.when(F.col("before_s") < 0, F.col("away_m"))).alias("moved_m"),
    )


def crash_witnesses(
    pings: DataFrame,
    radius_m: float = WITNESS_RADIUS_M,
    window_s: int = WITNESS_WINDOW_S,
) -> DataFrame:
    """Find other vehicles with fixes within ``radius_m`` and ``window_s`` of a crash.

    Position and time are bucketed into cells to turn the range join into an equi-join. Each crash
    is replicated to every cell in range, while each fix maps to a single cell.
    """
    tolerances = {"x": radius_m, "y": radius_m, "z": radius_m, "t": window_s}

    def get_coordinates(prefix: str, time_col: str) -> dict[str, Column]:
        return dict(
            zip(
                tolerances,
                [
                    *to_ecef(point_from_columns(prefix)),
                    F.unix_micros(time_col) / MICROS_PER_SECOND,
                ],
            )
        )

    def to_cell_index(axis: str, value: Column) -> Column:
        return F.floor(value / (4 * tolerances[axis]))

    crash_cells = get_first_crash_fixes(pings).withColumnRenamed("vin", "crashed_vin")
    for axis, value in get_coordinates("crash_", "crashed_at").items():
        margin = tolerances[axis] + 1
        cell_range = F.sequence(
            to_cell_index(axis, value - margin), to_cell_index(axis, value + margin)
        )
        crash_cells = crash_cells.withColumn(axis, F.explode(cell_range))
    cell_cols = {
        axis: to_cell_index(axis, value)
        for axis, value in get_coordinates("", "ping_time").items()
    }

    # Deduplicate only pings that share a VIN and timestamp with a ping near a crash.
    crash_lookup = LookupTable(crash_cells, list(tolerances))
    nearby_pings = crash_lookup.join_to(
        filter_valid_pings(pings).withColumns(cell_cols), "left_semi"
    )
    nearby_keys = pin(nearby_pings.select(FIX_KEY).distinct())
    candidates = extract_fixes(
        join_lookup(pings, nearby_keys, FIX_KEY, "left_semi", spread_by=["journal_no"])
    )
    sightings = (
        crash_lookup.join_to(candidates.withColumns(cell_cols))
        .filter(F.col("vin") != F.col("crashed_vin"))
        .filter(F.abs(seconds_between("crashed_at", "ping_time")) <= window_s)
        .withColumn(
            "away_m", haversine_m(point_from_columns("crash_"), point_from_columns())
        )
        .filter(F.col("away_m") <= radius_m)
    )
    return sightings.groupBy(
        "crashed_vin", F.col("vin").alias("witness_vin"), "crashed_at"
    ).agg(F.count("*").alias("sightings"), F.min("away_m").alias("closest_m"))
