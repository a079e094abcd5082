"""Coordinates, distances and map grids."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import parse_double

# Metres use a spherical earth model; miles use a planar approximation for the fleet's latitudes.
EARTH_RADIUS_M = 6_371_000.0
MILES_PER_DEGREE_LATITUDE = 69.0
MILES_PER_DEGREE_LONGITUDE = 54.0

GRID_CELL_COLUMNS = ["grid_row", "grid_col"]


class Point(NamedTuple):
    """A position in decimal degrees."""

    latitude: Column
    longitude: Column


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from the columns ``<prefix>latitude`` and ``<prefix>longitude``."""
    return Point(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


def is_valid_position(point: Point) -> Column:
    """Check whether both coordinates are in range. Never true for null or NaN."""
    return point.latitude.between(-90, 90) & point.longitude.between(-180, 180)


def haversine_m(start: Point, end: Point) -> Column:
    """Return the great-circle distance in metres; null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(end.longitude - start.longitude) / 2)
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    half_chord = F.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    # For antipodes the half chord can exceed 1 by a rounding error, which makes asin NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(half_chord), F.pi() / 2)


def planar_offset_miles(start: Point, end: Point) -> tuple[Column, Column]:
    """Return the planar (north, east) offset from start to end in miles."""
    return (
        (end.latitude - start.latitude) * MILES_PER_DEGREE_LATITUDE,
        (end.longitude - start.longitude) * MILES_PER_DEGREE_LONGITUDE,
    )


def planar_distance_miles(start: Point, end: Point) -> Column:
    """Return the Euclidean distance in miles, using the planar approximation."""
    north, east = planar_offset_miles(start, end)
    return F.sqrt(north**2 + east**2)


def interpolate(start: Point, end: Point, fraction: Column) -> Point:
    """Linearly interpolate each coordinate between start (fraction 0) and end (fraction 1)."""
    return Point(
        *(first + (last - first) * fraction for first, last in zip(start, end))
    )


def distance_to_segment_miles(point: Point, start: Point, end: Point) -> Column:
    """Return the planar distance in miles from a point to a segment, which may have zero length."""
    north, east = planar_offset_miles(start, point)
    seg_north, seg_east = planar_offset_miles(start, end)
    projection = F.try_divide(
        north * seg_north + east * seg_east, seg_north**2 + seg_east**2
    )
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.sqrt(
        (north - fraction * seg_north) ** 2 + (east - fraction * seg_east) ** 2
    )


def to_grid_cell(point: Point, cells_per_degree: Column | int = 1) -> list[Column]:
    """Return a point's ``grid_row`` and ``grid_col``, rounded towards negative infinity."""
    return [
        F.floor(point.latitude * cells_per_degree).cast("int").alias("grid_row"),
        F.floor(point.longitude * cells_per_degree).cast("int").alias("grid_col"),
    ]


def to_ecef(point: Point) -> tuple[Column, Column, Column]:
    """Convert to earth-centred (ECEF) coordinates in metres, continuous at the poles and date line."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return (
        axis_distance * F.cos(longitude),
        axis_distance * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )


def parse_dms(text: Column) -> Column:
    """Parse trimmed ``D M S`` text into decimal degrees; null unless it is exactly three numbers.

    The sign is read from the text, so ``-0 30 0`` is -0.5.
    """
    parts = F.split(text, "[ \t]+")
    degrees, minutes, seconds = (
        parse_double(F.get(parts, index)) for index in range(3)
    )
    sign = F.when(text.startswith("-"), -1.0).otherwise(1.0)
    return F.when(
        F.size(parts) == 3, sign * (F.abs(degrees) + minutes / 60 + seconds / 3600)
    )
