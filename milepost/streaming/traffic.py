"""Streaming traffic counts per grid cell and 15-minute window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import period_index, period_start
from milepost.functions.geo import GRID_CELL_COLUMNS, to_grid_cell, point_from_columns
from milepost.operators.joins import join_lookup
from milepost.operators.tracks import (
    FIX_KEY,
    arrival_delay_s,
    deduplicate_pings,
    filter_valid_pings,
)
from milepost.storage.location import Location
from milepost.storage.tables import KeyedTable, RangeLog
from milepost.streaming.branch import Branch

PERIOD_S = 900

_CELL_KEY = ["period", *GRID_CELL_COLUMNS]
_COUNTED_FIX_SCHEMA = "vin string, ping_time timestamp, period bigint, grid_row int, grid_col int, is_late boolean"
_COUNTS_SCHEMA = (
    "window_start timestamp, grid_row int, grid_col int, fixes bigint, vehicles bigint, "
    "late_fixes bigint"
)


class GridTraffic(Branch):
    """Recomputes counts for the grid cells and windows a batch affects, however old they are.

    With unbounded lateness the state store could never evict a fix. Counted fixes are stored in a
    table instead, and only the affected windows are read back.
    """

    def __init__(self, home: Location):
        folder = home / "grid_traffic"
        self.counted = RangeLog(folder / "fixes", _COUNTED_FIX_SCHEMA, F.col("period"))
        keys = ["window_start", *GRID_CELL_COLUMNS]
        self.counts = KeyedTable(
            folder / "counts", _COUNTS_SCHEMA, keys, snapshots=False
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pings = filter_valid_pings(batch_df).withColumn(
            "period", period_index("ping_time", PERIOD_S)
        )
        period_spans = self.counted.spans_of(pings)
        is_late = (arrival_delay_s() > rules.ALLOWED_LATENESS_S).alias("is_late")
        fixes = deduplicate_pings(pings).select(
            *FIX_KEY, "period", *to_grid_cell(point_from_columns()), is_late
        )
        existing_fixes = self.counted.read_spans(period_spans, before=batch_id)
        new_fixes = self.counted.append(
            fixes.join(existing_fixes, FIX_KEY, "left_anti"), batch_id, period_spans
        )

        period_fixes = self.counted.read_spans(period_spans, before=batch_id + 1)
        affected_fixes = join_lookup(
            period_fixes, new_fixes.select(_CELL_KEY).distinct(), _CELL_KEY, "left_semi"
        )
        counts = affected_fixes.groupBy(_CELL_KEY).agg(
            period_start(F.col("period"), PERIOD_S).alias("window_start"),
            F.count("*").alias("fixes"),
            F.count_distinct("vin").alias("vehicles"),
            F.count_if("is_late").alias("late_fixes"),
        )
        self.counts.upsert(counts, batch_id)
