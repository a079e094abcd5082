"""Build vehicle tracks, made up of fixes and legs, from raw pings.

A *fix* is a ping with a timestamp and valid coordinates, deduplicated by vehicle and timestamp to
keep the first arrival. A *leg* connects a vehicle's previous fix to its current one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import seconds_between
from milepost.functions.geo import haversine_m, is_valid_position, point_from_columns
from milepost.operators.keyed import first_by_id
from milepost.operators.ordering import Ordering

FIX_KEY = ["vin", "ping_time"]
TIME_AND_POSITION_COLUMNS = ["ping_time", "latitude", "longitude"]


def has_valid_time_and_position() -> Column:
    """Check whether a ping has a timestamp and valid coordinates. The result is never null."""
    return F.col("ping_time").isNotNull() & is_valid_position(
        point_from_columns()
    ).eqNullSafe(True)


def arrival_delay_s() -> Column:
    """Return the delay in seconds between a ping's device timestamp and its arrival."""
    return seconds_between("ping_time", "received_at")


def is_on_time() -> Column:
    """Check whether a ping's arrival delay is non-negative and within the allowed lateness."""
    return arrival_delay_s().between(0, rules.ALLOWED_LATENESS_S)


def filter_valid_pings(pings: DataFrame) -> DataFrame:
    """Keep pings with a timestamp and valid coordinates, without deduplicating."""
    return pings.filter(
        F.col("ping_time").isNotNull() & is_valid_position(point_from_columns())
    )


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Deduplicate pings by vehicle and timestamp, keeping the lowest ``journal_no``."""
    return first_by_id(pings, FIX_KEY, "journal_no")


def extract_fixes(pings: DataFrame) -> DataFrame:
    """Return the valid, deduplicated journal pings."""
    return deduplicate_pings(filter_valid_pings(pings))


def order_by_vehicle_and_time(df: DataFrame) -> Ordering:
    """Build a per-vehicle ordering by ``ping_time``, splitting skewed vehicles into slices."""
    return Ordering.fit(df, by=["ping_time"], key="vin")


@dataclass(frozen=True)
class Tracks:
    """Fixes and their per-vehicle time ordering."""

    fixes: DataFrame
    order: Ordering

    @classmethod
    def of_pings(cls, pings: DataFrame, num_tasks: int | None = None) -> "Tracks":
        """Build tracks from journal pings, deduplicating and ordering them in the same shuffle."""
        order = order_by_vehicle_and_time(pings)
        return cls(
            order.without_ties(filter_valid_pings(pings), "journal_no", num_tasks),
            order,
        )

    def legs(self) -> DataFrame:
        """Add ``prev_`` time and position, ``leg_m`` and ``leg_s``; null for a track's first fix."""
        with_previous = self.order.with_neighbours(
            self.fixes, previous=TIME_AND_POSITION_COLUMNS
        )
        return with_previous.withColumns(
            {
                "leg_m": haversine_m(point_from_columns("prev_"), point_from_columns()),
                "leg_s": seconds_between("prev_ping_time", "ping_time"),
            }
        )
