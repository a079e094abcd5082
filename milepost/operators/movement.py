"""Movement analysis on vehicle tracks: stops, trips, position spikes and resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import (
    MICROS_PER_SECOND,
    local_date,
    period_index,
    period_start,
    seconds_between,
)
from milepost.functions.geo import (
    GRID_CELL_COLUMNS,
    to_grid_cell,
    haversine_m,
    interpolate,
    point_from_columns,
)
from milepost.operators.graphs import find_connected_components
from milepost.operators.joins import join_lookup
from milepost.operators.keyed import last_by_id
from milepost.operators.nearest import CityIndex
from milepost.operators.ordering import compute_exact_medians
from milepost.operators.tracks import TIME_AND_POSITION_COLUMNS, Tracks
from milepost.storage.scratch import pin

STATIONARY_THRESHOLD_MPS = 1.0
MIN_STOP_S = 180
MAX_PLAUSIBLE_SPEED_MPS = 100.0
HOTSPOT_CELLS_PER_DEGREE = 512


def is_stationary_leg() -> Column:
    """Return whether the vehicle was stationary since its previous fix, with no reporting gap."""
    is_slow = F.col("leg_m") / F.col("leg_s") < STATIONARY_THRESHOLD_MPS
    return F.coalesce((F.col("leg_s") <= rules.TRIP_GAP_S) & is_slow, F.lit(False))


def is_trip_start() -> Column:
    """Return whether a fix is the vehicle's first or follows a long reporting gap."""
    return F.coalesce(F.col("leg_s") >= rules.TRIP_GAP_S, F.lit(True))


def detect_stops(tracks: Tracks, min_duration_s: int = MIN_STOP_S) -> DataFrame:
    """Return runs of stationary legs lasting at least ``min_duration_s``, with mean positions."""
    runs = tracks.order.with_run_start(
        tracks.legs(), "started_at", ~is_stationary_leg()
    )
    run_stats = runs.groupBy("vin", "started_at").agg(
        F.max("ping_time").alias("ended_at"),
        F.count("*").alias("fixes"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    return run_stats.filter(seconds_between("started_at", "ended_at") >= min_duration_s)


def find_stop_hotspots(tracks: Tracks, min_fixes_per_cell: int = 2) -> DataFrame:
    """Cluster adjacent grid cells where vehicles stop, keying each cluster by its first cell."""
    stationary_legs = tracks.legs().filter(is_stationary_leg())
    visits = pin(
        stationary_legs.groupBy(
            "vin", *to_grid_cell(point_from_columns(), HOTSPOT_CELLS_PER_DEGREE)
        ).count()
    )
    cell_counts = visits.groupBy(F.struct(*GRID_CELL_COLUMNS).alias("dst")).agg(
        F.sum("count").alias("count")
    )
    dense_cells = pin(
        cell_counts.filter(F.col("count") >= min_fixes_per_cell).select("dst")
    )

    # Undirected edges need only four of the eight directions; (0, 0) keeps isolated cells.
    adjacent_cells = [
        F.struct(
            (F.col("src.grid_row") + row_offset).alias("grid_row"),
            (F.col("src.grid_col") + col_offset).alias("grid_col"),
        )
        for row_offset, col_offset in [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
    ]
    edges = (
        dense_cells.toDF("src")
        .withColumn("dst", F.explode(F.array(*adjacent_cells)))
        .join(dense_cells, "dst")
    )
    clusters = find_connected_components(edges)

    cluster_visits = join_lookup(
        visits,
        clusters.select("node.*", "component"),
        GRID_CELL_COLUMNS,
        spread_by=["vin"],
    )
    usage = cluster_visits.groupBy("component").agg(
        F.sum("count").alias("still_fixes"), F.count_distinct("vin").alias("vehicles")
    )
    sizes = clusters.groupBy("component").agg(F.count("*").alias("squares"))
    hotspots = sizes.join(usage, "component")
    return hotspots.select("component.*", "squares", "still_fixes", "vehicles")


def city_trip_matrix(tracks: Tracks, city_index: CityIndex) -> DataFrame:
    """Return trip count, distinct vehicles and median duration per origin-destination city pair."""
    runs = tracks.order.with_run_start(tracks.legs(), "started_at", is_trip_start())
    trips = runs.groupBy("vin", "started_at").agg(
        (F.unix_micros(F.max("ping_time")) - F.unix_micros("started_at")).alias(
            "micros"
        ),
        *[
            F.min_by(name, "ping_time").alias(name)
            for name in ("latitude", "longitude")
        ],
        *[
            F.max_by(name, "ping_time").alias(f"last_{name}")
            for name in ("latitude", "longitude")
        ],
    )
    with_origin = city_index.label(trips.filter(F.col("micros") > 0)).select(
        "vin",
        "micros",
        F.col("city_name").alias("from_city"),
        F.col("last_latitude").alias("latitude"),
        F.col("last_longitude").alias("longitude"),
    )
    with_destination = city_index.label(with_origin).withColumnRenamed(
        "city_name", "to_city"
    )
    pair_key = ["from_city", "to_city"]
    flows = pin(
        with_destination.select(
            "vin", *pair_key, "micros", F.to_json(F.array(*pair_key)).alias("flow")
        )
    )
    counts = flows.groupBy("flow", *pair_key).agg(
        F.count("*").alias("trips"), F.count_distinct("vin").alias("vehicles")
    )
    return counts.join(compute_exact_medians(flows, "flow", "micros"), "flow").select(
        *pair_key,
        "trips",
        "vehicles",
        (F.col("median") / MICROS_PER_SECOND).alias("median_s"),
    )


def position_spikes(
    tracks: Tracks, max_speed_mps: float = MAX_PLAUSIBLE_SPEED_MPS
) -> DataFrame:
    """Find fixes with implausible speeds in and out, where skipping the fix is plausible."""
    fixes = tracks.order.with_neighbours(
        tracks.fixes, TIME_AND_POSITION_COLUMNS, TIME_AND_POSITION_COLUMNS
    )

    def exceeds_max_speed(start_prefix: str, end_prefix: str) -> Column:
        seconds = seconds_between(f"{start_prefix}ping_time", f"{end_prefix}ping_time")
        return (
            haversine_m(
                point_from_columns(start_prefix), point_from_columns(end_prefix)
            )
            / seconds
            > max_speed_mps
        )

    spikes = fixes.filter(
        exceeds_max_speed("prev_", "")
        & exceeds_max_speed("", "next_")
        & ~exceeds_max_speed("prev_", "next_")
    )
    return spikes.select(
        "vin",
        "ping_time",
        "journal_no",
        haversine_m(point_from_columns("prev_"), point_from_columns()).alias("in_m"),
        haversine_m(point_from_columns(), point_from_columns("next_")).alias("out_m"),
    )


def resample(tracks: Tracks, interval_s: int = rules.PING_INTERVAL_S) -> DataFrame:
    """Resample positions to a shared time grid, interpolating except across long reporting gaps."""
    legs = tracks.legs()
    last_tick = period_index("ping_time", interval_s)
    can_interpolate = F.col("leg_s") <= rules.TRIP_GAP_S
    is_on_tick = period_start(last_tick, interval_s) == F.col("ping_time")
    first_tick = F.when(
        can_interpolate, period_index("prev_ping_time", interval_s) + 1
    ).when(is_on_tick, last_tick)
    tick_indices = F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
    ticks = legs.withColumn("tick_no", F.explode(tick_indices))
    ticks = ticks.withColumn("tick", period_start(F.col("tick_no"), interval_s))

    is_observed = F.col("tick") == F.col("ping_time")
    fraction = seconds_between("prev_ping_time", "tick") / F.col("leg_s")
    interpolated = interpolate(
        point_from_columns("prev_"), point_from_columns(), fraction
    )
    return ticks.select(
        "vin",
        "tick",
        F.when(is_observed, F.col("latitude"))
        .otherwise(interpolated.latitude)
        .alias("latitude"),
        F.when(is_observed, F.col("longitude"))
        .otherwise(interpolated.longitude)
        .alias("longitude"),
        is_observed.alias("is_observed"),
    )


def get_end_of_day_positions(
    fixes: DataFrame, time_zone: str = rules.FLEET_TIME_ZONE
) -> DataFrame:
    """Return each vehicle's end-of-day position, forward-filled over days with fleet activity."""
    epoch_day = F.unix_date(local_date("ping_time", time_zone)).alias("fix_day")
    dated_fixes = fixes.select("vin", epoch_day, *TIME_AND_POSITION_COLUMNS)
    last_fixes = pin(last_by_id(dated_fixes, ["vin", "fix_day"], "ping_time"))

    # The collected list and each window partition stay small: at most one entry per calendar day.
    fleet_days = last_fixes.agg(F.collect_set("fix_day")).first()[0]
    next_day = F.lead("fix_day").over(Window.partitionBy("vin").orderBy("fix_day"))
    valid_days = F.filter(
        F.lit(fleet_days).cast("array<int>"),
        lambda day: (day >= F.col("fix_day"))
        & F.coalesce(day < F.col("next_day"), F.lit(True)),
    )
    forward_filled = last_fixes.withColumn("next_day", next_day).withColumn(
        "day", F.explode(valid_days)
    )
    return forward_filled.select(
        F.date_from_unix_date("day").alias("local_day"),
        "vin",
        *TIME_AND_POSITION_COLUMNS,
        (F.col("day") - F.col("fix_day")).alias("days_silent"),
    )
