"""Traffic aggregates per grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import utc_date
from milepost.functions.geo import to_grid_cell, point_from_columns
from milepost.operators.tracks import filter_valid_pings

ZOOM_LEVELS = (1, 8, 64)
VEHICLE_SKETCHES_SCHEMA = "grid_row int, grid_col int, utc_day date, sketch binary"

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_cell_activity(
    fixes: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count fixes and distinct vehicles per cell at each zoom level (cells per degree)."""
    with_zoom = fixes.withColumn(
        "cells_per_degree", F.explode(F.lit(list(zoom_levels)))
    )
    by_cell = with_zoom.groupBy(
        "cells_per_degree",
        *to_grid_cell(point_from_columns(), F.col("cells_per_degree"))
    )
    return by_cell.agg(
        F.count("*").alias("fixes"), F.count_distinct("vin").alias("vehicles")
    )


def build_daily_vehicle_sketches(pings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of vehicles for each one-degree cell and UTC day."""
    by_cell_day = filter_valid_pings(pings).groupBy(
        *to_grid_cell(point_from_columns()), utc_date("ping_time").alias("utc_day")
    )
    # Hash the VIN first because the sketch would otherwise skip empty strings.
    return by_cell_day.agg(
        F.hll_sketch_agg(F.xxhash64("vin"), _HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per cell from the sketches, for each day and for ``all`` days."""
    spans = F.explode(F.array(F.col("utc_day").cast("string"), F.lit("all")))
    by_cell_span = sketches.withColumn("span", spans).groupBy(
        "grid_row", "grid_col", "span"
    )
    return by_cell_span.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles")
    )
