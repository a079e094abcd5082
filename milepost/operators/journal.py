"""Analyze the journal as a write log: change data capture, latest values, lateness and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import MICROS_PER_SECOND, utc_date
from milepost.functions.vehicles import get_feed_for_vin
from milepost.operators.keyed import first_per_key, last_by_id
from milepost.operators.ordering import Ordering
from milepost.operators.tracks import (
    FIX_KEY,
    TIME_AND_POSITION_COLUMNS,
    arrival_delay_s,
    filter_valid_pings,
)
from milepost.sources.entries import ping_to_json

LATENESS_BUDGETS_S = (2, 5, 10, 20, 60, 300, 3_600)


def get_last_written_documents(pings: DataFrame) -> DataFrame:
    """Return each vehicle's last write as a JSON ``doc``, regardless of event time or position."""
    last_writes = last_by_id(pings, ["vin"], "journal_no")
    return last_writes.select("vin", "journal_no", ping_to_json().alias("doc"))


def with_change_columns(writes: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``change_type`` and the ``old_`` and ``new_`` value columns to deduplicated writes."""
    with_previous = ordering.with_neighbours(
        writes, previous=["journal_no", *TIME_AND_POSITION_COLUMNS]
    )
    change_type = F.when(F.isnull("prev_journal_no"), "ADDED").otherwise("UPDATED")
    value_cols = {
        f"{version}_{name.removeprefix('ping_')}": F.col(f"{prefix}{name}")
        for version, prefix in (("old", "prev_"), ("new", ""))
        for name in TIME_AND_POSITION_COLUMNS
    }
    return with_previous.withColumns({"change_type": change_type, **value_cols})


def audit_lateness(
    pings: DataFrame, allowed_lateness_s: int = rules.ALLOWED_LATENESS_S
) -> DataFrame:
    """Report how far each vehicle's pings lag the fleet-wide maximum event time on arrival."""
    ordering = Ordering.fit(pings, by=["journal_no"])
    writes = ordering.without_ties(
        pings.filter(F.isnotnull("ping_time")), tiebreak="vin"
    )
    with_max_time = ordering.with_running_max(writes, "newest", F.col("ping_time"))
    lag_us = F.unix_micros("newest") - F.unix_micros("ping_time")
    return with_max_time.groupBy("vin").agg(
        F.count("*").alias("pings"),
        F.count_if(lag_us > allowed_lateness_s * MICROS_PER_SECOND).alias("late_pings"),
        F.max(lag_us).alias("max_lag_us"),
    )


def find_missing_from_journal(alpha_pings: DataFrame, pings: DataFrame) -> DataFrame:
    """Return file feed pings missing from the journal, deduplicated by vehicle and time."""
    line_id = F.col("record_id").alias("line_id")
    feed_pings = alpha_pings.select(*FIX_KEY, line_id, "latitude", "longitude")
    candidates = first_per_key(feed_pings, FIX_KEY, ["line_id"])
    return candidates.join(pings.select(FIX_KEY).distinct(), FIX_KEY, "left_anti")


def find_heavy_hitters(
    pings: DataFrame, min_share: float = 0.015, num_counters: int = 4_096
) -> DataFrame:
    """Find units whose estimated share of a day's pings is at least ``min_share``.

    Uses one fixed-size frequent-items sketch per day. The estimation error is below
    3.5 / ``num_counters`` of the day's pings, or under 0.1% by default.
    """
    k = F.lit(int(2 / min_share))
    top_units = F.call_function("approx_top_k", F.col("vin"), k, F.lit(num_counters))
    daily_stats = pings.groupBy(utc_date("received_at").alias("utc_day")).agg(
        F.count("*").alias("day_pings"), top_units.alias("units")
    )
    unit_counts = daily_stats.select(
        "utc_day", F.inline("units").alias("vin", "pings"), "day_pings"
    )
    return unit_counts.filter(F.col("pings") >= min_share * F.col("day_pings"))


def evaluate_lateness_budgets(
    pings: DataFrame, budgets_s: Sequence[int] = LATENESS_BUDGETS_S
) -> DataFrame:
    """Count the fixes each lateness budget would drop, and the vehicles affected, per feed."""
    valid_pings = filter_valid_pings(pings).filter(arrival_delay_s() >= 0)
    min_delays = valid_pings.groupBy(FIX_KEY).agg(
        F.min(arrival_delay_s()).alias("delay_s")
    )
    late_counts = [
        F.struct(F.lit(budget), F.count_if(F.col("delay_s") > budget))
        for budget in budgets_s
    ]
    vehicle_stats = min_delays.groupBy("vin").agg(
        F.count("*").alias("fixes"), F.array(*late_counts).alias("losses")
    )
    per_budget = vehicle_stats.select(
        "*", F.inline("losses").alias("allowed_s", "lost")
    )
    return per_budget.groupBy(
        get_feed_for_vin(F.col("vin")).alias("feed"), "allowed_s"
    ).agg(
        F.sum("fixes").alias("fixes"),
        F.sum("lost").alias("lost_fixes"),
        F.count_if(F.col("lost") > 0).alias("affected_vehicles"),
    )
