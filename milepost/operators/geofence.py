"""Geofencing: match positions to areas and track entries, visits and exits.

Areas are rectangles with exclusive bounds, so a position on an edge is outside. Where areas
overlap, a position is assigned to the area whose name sorts first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import seconds_between
from milepost.functions.geo import (
    GRID_CELL_COLUMNS,
    to_grid_cell,
    is_valid_position,
    point_from_columns,
)
from milepost.operators.joins import LookupTable
from milepost.operators.ordering import Ordering
from milepost.operators.tracks import Tracks
from milepost.storage.scratch import pin

_AXES = ("latitude", "longitude")


def is_valid_area() -> Column:
    """Check that a rectangle has valid coordinates and a positive height and width."""
    min_corner = point_from_columns("min_")
    max_corner = point_from_columns("max_")
    has_extent = (min_corner.latitude < max_corner.latitude) & (
        min_corner.longitude < max_corner.longitude
    )
    return (
        is_valid_position(min_corner) & is_valid_position(max_corner) & has_extent
    ).eqNullSafe(True)


def explode_areas_to_cells(areas: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Return one row for each valid ``area`` and grid cell it touches."""

    def explode_axis(axis: str) -> Column:
        bounds = [
            F.floor(F.col(f"{bound}_{axis}") * cells_per_degree)
            for bound in ("min", "max")
        ]
        return F.explode(F.sequence(*bounds).cast("array<int>"))

    area_cells = (
        areas.filter(is_valid_area())
        .withColumn("grid_row", explode_axis("latitude"))
        .withColumn("grid_col", explode_axis("longitude"))
    )
    return area_cells.select(*GRID_CELL_COLUMNS, F.struct(*areas.columns).alias("area"))


class AreaIndex:
    """Spatial index of valid areas that tests each position only against areas in its grid cell."""

    def __init__(self, areas: DataFrame, cells_per_degree: int = 1):
        areas_by_cell = explode_areas_to_cells(areas, cells_per_degree).groupBy(
            GRID_CELL_COLUMNS
        )
        self._nearby = LookupTable(
            areas_by_cell.agg(F.collect_list("area").alias("nearby")), GRID_CELL_COLUMNS
        )
        self._cells_per_degree = cells_per_degree

    def label(self, fixes: DataFrame) -> DataFrame:
        """Add ``area_name`` and ``area_count``, the number of areas containing the position."""
        with_cells = fixes.select(
            "*", *to_grid_cell(point_from_columns(), self._cells_per_degree)
        )
        area_names = F.filter("nearby", _contains_position)["area_name"]
        joined = self._nearby.join_to(with_cells, "left").withColumn(
            "names", area_names
        )
        return joined.select(
            *fixes.columns,
            F.array_min("names").alias("area_name"),
            F.coalesce(F.array_size("names"), F.lit(0)).alias("area_count"),
        )


def audit_areas(areas: DataFrame) -> DataFrame:
    """Report whether each area is valid and which valid areas it overlaps."""
    area_cells = explode_areas_to_cells(areas)
    area, other = F.col("area"), F.col("other")
    lat_overlaps, lon_overlaps = [
        (area[f"min_{axis}"] < other[f"max_{axis}"])
        & (other[f"min_{axis}"] < area[f"max_{axis}"])
        for axis in _AXES
    ]
    overlaps = (
        area_cells.join(
            area_cells.withColumnRenamed("area", "other"), GRID_CELL_COLUMNS
        )
        .filter(lat_overlaps & lon_overlaps & (area["area_name"] != other["area_name"]))
        .groupBy(area["area_name"].alias("area_name"))
        .agg(F.collect_set(other["area_name"]).alias("overlaps_with"))
    )
    return areas.join(overlaps, "area_name", "left").select(
        "area_name",
        is_valid_area().alias("is_valid"),
        _sorted_or_empty("overlaps_with"),
    )


def area_events(labelled_fixes: DataFrame, ordering: Ordering) -> DataFrame:
    """Emit an enter, leave or move event whenever ``area_name`` differs from the previous fix."""
    with_previous = ordering.with_neighbours(
        labelled_fixes, previous=["area_name"]
    ).withColumnsRenamed({"prev_area_name": "old_area", "area_name": "new_area"})
    event_type = F.when(F.isnull("old_area"), "enter").when(
        F.isnull("new_area"), "leave"
    )
    changes = with_previous.filter(~F.col("old_area").eqNullSafe(F.col("new_area")))
    return changes.withColumn("event_type", event_type.otherwise("move"))


def roster(vehicle_areas: DataFrame, areas: DataFrame) -> DataFrame:
    """Return every area with a sorted list and count of the vehicles assigned to it."""
    in_area = vehicle_areas.filter(F.col("area_name").isNotNull())
    vins_by_area = in_area.groupBy("area_name").agg(F.collect_list("vin").alias("vins"))
    rosters = areas.join(vins_by_area, "area_name", "left").select(
        "area_name", _sorted_or_empty("vins")
    )
    return rosters.withColumn("vehicle_count", F.size("vins").cast("bigint"))


def find_area_visits(tracks: Tracks, areas: DataFrame) -> DataFrame:
    """Sessionize each vehicle's fixes into area visits with exit time, next area and dwell time."""
    labelled_fixes = AreaIndex(areas).label(tracks.fixes)
    with_neighbours = tracks.order.with_neighbours(
        labelled_fixes, previous=["area_name"], following=["ping_time", "area_name"]
    )
    is_entry = ~F.col("prev_area_name").eqNullSafe(F.col("area_name"))
    in_area = with_neighbours.filter(F.col("area_name").isNotNull())
    runs = tracks.order.with_run_start(in_area, "entered_at", is_entry)
    visits = runs.groupBy("vin", "entered_at", "area_name").agg(
        F.count("*").alias("fixes"),
        F.max_by("next_ping_time", "ping_time").alias("left_at"),
        F.max_by("next_area_name", "ping_time").alias("next_area"),
    )
    return visits.withColumn("dwell_s", seconds_between("entered_at", "left_at"))


def compute_area_flows(tracks: Tracks, areas: DataFrame) -> DataFrame:
    """Aggregate journeys between areas, timed from the last fix in one to the first in the next."""
    in_area = AreaIndex(areas).label(tracks.fixes).filter(F.isnotnull("area_name"))
    with_previous = tracks.order.with_neighbours(
        in_area, previous=["ping_time", "area_name"]
    )
    area_pairs = with_previous.withColumnsRenamed(
        {"prev_area_name": "from_area", "area_name": "to_area"}
    )
    journeys = area_pairs.filter(F.col("from_area") != F.col("to_area"))
    return journeys.groupBy("from_area", "to_area").agg(
        F.count("*").alias("journeys"),
        F.count_distinct("vin").alias("vehicles"),
        F.min(seconds_between("prev_ping_time", "ping_time")).alias("quickest_s"),
    )


def compute_peak_occupancy(tracks: Tracks, areas: DataFrame) -> DataFrame:
    """Compute each area's peak occupancy, when it was first reached, and distinct visitor count."""
    events = area_events(AreaIndex(areas).label(tracks.fixes), tracks.order)
    deltas = F.stack(F.lit(2), "old_area", F.lit(-1), "new_area", F.lit(1))
    crossings = pin(
        events.select("vin", "ping_time", deltas.alias("area_name", "change")).dropna()
    )
    net_changes = crossings.groupBy("area_name", "ping_time").agg(
        F.sum("change").alias("change")
    )
    ordering = Ordering.fit(crossings, by=["ping_time"], key="area_name")
    occupancy = ordering.with_running_sum(net_changes, "level", F.col("change"))
    peaks = occupancy.groupBy("area_name").agg(
        F.max("level").alias("peak_vehicles"),
        F.min(F.struct(-F.col("level"), "ping_time"))["ping_time"].alias("peak_at"),
    )
    visitor_counts = crossings.groupBy("area_name").agg(
        F.count_distinct("vin").alias("visitors")
    )
    area_stats = peaks.join(visitor_counts, "area_name")
    return areas.select("area_name").join(area_stats, "area_name", "left").fillna(0)


def _contains_position(area: Column) -> Column:
    in_lat_range, in_lon_range = [
        (F.col(axis) > area[f"min_{axis}"]) & (F.col(axis) < area[f"max_{axis}"])
        for axis in _AXES
    ]
    return in_lat_range & in_lon_range


def _sorted_or_empty(column: str) -> Column:
    return F.coalesce(F.sort_array(column), F.array().cast("array<string>")).alias(
        column
    )
