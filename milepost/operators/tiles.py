"""A planar grid of square tiles for expressing proximity joins as equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import (
    Point,
    planar_distance_miles,
    planar_offset_miles,
    interpolate,
    point_from_columns,
)

TILE_KEY = ["tile_north", "tile_east"]

_TILE_MILES = 4.0


def with_tile(df: DataFrame) -> DataFrame:
    """Add the key of the tile containing each row's position."""
    return df.withColumns(
        {
            axis: F.floor(coord)
            for axis, coord in _to_tile_coordinates(point_from_columns()).items()
        }
    )


def explode_to_bbox_tiles(
    df: DataFrame, start: Point, end: Point, buffer_miles: float
) -> DataFrame:
    """Explode each row to the tiles covering the buffered bounding box of two points."""
    margin = buffer_miles / _TILE_MILES + 1e-6
    start_coords = _to_tile_coordinates(start)
    end_coords = _to_tile_coordinates(end)
    for axis in TILE_KEY:
        low = F.least(start_coords[axis], end_coords[axis])
        high = F.greatest(start_coords[axis], end_coords[axis])
        tile_range = F.sequence(F.floor(low - margin), F.floor(high + margin))
        df = df.withColumn(axis, F.explode(tile_range))
    return df


def explode_to_segment_tiles(
    df: DataFrame, start: Point, end: Point, buffer_miles: float
) -> DataFrame:
    """Explode each distinct row to the tiles covering a buffered line segment.

    The segment is subdivided so the tile count scales with its length, not its bounding box area.
    """
    subsegments = df.withColumn(
        "pieces", F.floor(planar_distance_miles(start, end) / _TILE_MILES) + 1
    )
    subsegments = subsegments.withColumn(
        "piece", F.explode(F.sequence(F.lit(1), "pieces"))
    )
    endpoints = [
        interpolate(start, end, (F.col("piece") - offset) / F.col("pieces"))
        for offset in (1, 0)
    ]
    return (
        explode_to_bbox_tiles(subsegments, *endpoints, buffer_miles)
        .select(*df.columns, *TILE_KEY)
        .distinct()
    )


def _to_tile_coordinates(point: Point) -> dict[str, Column]:
    offset_miles = planar_offset_miles(Point(F.lit(0.0), F.lit(0.0)), point)
    return {
        axis: distance / _TILE_MILES for axis, distance in zip(TILE_KEY, offset_miles)
    }
