"""Track simplification using the Douglas-Peucker algorithm (1973).

A segment connects two retained fixes, initially the track's endpoints, and is split at the fix
furthest from it. Segments too large for a single task are split by distributed aggregation, one
pass per recursion level; the rest are simplified locally within tasks. Both paths use the same
split rule, so they produce the same result.

On a zigzag track, each split may remove only one fix. To bound the number of passes, splits beyond
a depth that typical tracks do not reach prefer the middle half of the segment's time range.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import (
    MILES_PER_DEGREE_LATITUDE,
    MILES_PER_DEGREE_LONGITUDE,
    distance_to_segment_miles,
    point_from_columns,
)
from milepost.operators.joins import LookupTable, join_lookup
from milepost.operators.tracks import Tracks
from milepost.storage.scratch import pin

TOLERANCE_MILES = 0.05
FIXES_PER_CHUNK = 200_000

_BALANCED_FROM_DEPTH = 32
# Quantization steps per mile for ranking errors, so floating-point noise cannot break a tie.
_RANK_SCALE = 1e9
_SEGMENT_KEY = ["vin", "segment"]
_FIX_COLUMNS = ["micros", "latitude", "longitude"]


def simplify(
    tracks: Tracks,
    tolerance_miles: float = TOLERANCE_MILES,
    piece_fixes: int = FIXES_PER_CHUNK,
) -> DataFrame:
    """Simplify tracks so that every dropped fix is within the tolerance of the resulting line.

    ``piece_fixes`` is the maximum number of fixes in a segment processed by a single task.
    """
    micros = F.unix_micros("ping_time").alias("micros")
    root_segment_id = F.lit(-(2**63))
    fixes = pin(
        tracks.fixes.select(
            "vin", root_segment_id.alias("segment"), micros, *_FIX_COLUMNS[1:]
        )
    )
    endpoints = F.min(F.struct(*_FIX_COLUMNS)).alias("first"), F.max(
        F.struct(*_FIX_COLUMNS)
    ).alias("last")
    chunks = []
    for depth in count():
        segment_stats = fixes.groupBy(_SEGMENT_KEY).agg(
            *endpoints, F.count("*").alias("fixes")
        )
        large_segments = pin(segment_stats.filter(F.col("fixes") > max(2, piece_fixes)))
        large_segment_lookup = LookupTable(large_segments, _SEGMENT_KEY)
        small_segment_fixes = large_segment_lookup.join_to(
            fixes, "left_anti", spread_by=["micros"]
        )
        chunks.append(small_segment_fixes.withColumn("depth", F.lit(depth)))
        if large_segments.isEmpty():
            break
        large_segment_fixes = large_segment_lookup.join_to(fixes, spread_by=["micros"])
        fixes = pin(_split_segments(large_segment_fixes, depth, tolerance_miles))

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _simplify_batch(batch, tolerance_miles)
            for batch in _rebatch_by_segment(batches)
        )

    repartitioned = reduce(DataFrame.unionByName, chunks).repartition(*_SEGMENT_KEY)
    simplified = repartitioned.sortWithinPartitions(*_SEGMENT_KEY, "micros").mapInArrow(
        simplify_partition, repartitioned.schema
    )
    # A segment's ID is the timestamp of its split point, which the preceding segment also retains.
    deduplicated = simplified.filter(F.col("micros") != F.col("segment"))
    return deduplicated.select(
        "vin", F.timestamp_micros("micros").alias("ping_time"), *_FIX_COLUMNS[1:]
    )


def douglas_peucker_mask(
    points: np.ndarray,
    times: np.ndarray,
    is_endpoint: np.ndarray,
    depths: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of the points (complex numbers) to keep, always including segment endpoints.

    Each iteration splits all segments that still have a point outside the tolerance.
    """
    keep_mask = is_endpoint.copy()
    pending = np.flatnonzero(~is_endpoint)
    iteration = 0
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        segment_ids = anchors.searchsorted(pending)
        start = anchors[segment_ids - 1]
        end = anchors[segment_ids]
        errors = _distance_to_segment(points[pending], points[start], points[end])
        is_preferred = _is_midway(times[pending], times[start], times[end])
        is_preferred &= depths[pending] + iteration >= _BALANCED_FROM_DEPTH
        ranks = (errors > tolerance) * (
            np.rint(errors * _RANK_SCALE) + is_preferred * 2**50
        )

        offsets = np.flatnonzero(np.diff(segment_ids, prepend=0))
        sizes = np.diff(offsets, append=len(segment_ids))
        max_ranks = np.maximum.reduceat(ranks, offsets)
        max_indices = np.flatnonzero(ranks == max_ranks.repeat(sizes))
        keep_mask[
            pending[max_indices[max_indices.searchsorted(offsets[max_ranks > 0])]]
        ] = True
        pending = pending[(max_ranks > 0).repeat(sizes) & ~keep_mask[pending]]
        iteration = iteration + 1
    return keep_mask


def _split_segments(fixes: DataFrame, depth: int, tolerance: float) -> DataFrame:
    """Split each segment at its highest-ranked fix, including that fix in both halves.

    Segments already within the tolerance are reduced to their endpoints.
    """
    time = F.col("micros")
    start = F.col("first.micros")
    end = F.col("last.micros")
    error = distance_to_segment_miles(
        point_from_columns(), point_from_columns("first."), point_from_columns("last.")
    )
    is_preferred = _is_midway(time, start, end) & F.lit(depth >= _BALANCED_FROM_DEPTH)
    rank = F.when(
        error > tolerance, F.struct(is_preferred, F.rint(error * _RANK_SCALE), -time)
    )
    split_points = pin(
        fixes.groupBy(_SEGMENT_KEY).agg(F.max_by(time, rank).alias("corner"))
    )
    split_time = F.col("corner")
    left_segment_id = F.when(
        F.coalesce(time <= split_time, time.isin(start, end)), F.col("segment")
    )
    segment_ids = F.explode(
        F.array_compact(
            F.array(left_segment_id, F.when(time >= split_time, split_time))
        )
    )
    joined = join_lookup(fixes, split_points, _SEGMENT_KEY, spread_by=["micros"])
    return joined.select("vin", segment_ids.alias("segment"), *_FIX_COLUMNS)


def _is_midway(time, start, end):
    """Check whether ``time`` is in the middle half of the range. Accepts columns or arrays."""
    return (4 * (time - start) >= end - start) & (4 * (end - time) >= end - start)


def _simplify_batch(batch: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    times, latitude, longitude, depths = (
        batch[name].to_numpy() for name in (*_FIX_COLUMNS, "depth")
    )
    points = (
        longitude * MILES_PER_DEGREE_LONGITUDE
        + 1j * latitude * MILES_PER_DEGREE_LATITUDE
    )
    is_start = _segment_start_mask(batch)
    is_endpoint = is_start | np.roll(is_start, -1)
    return batch.filter(
        douglas_peucker_mask(points, times, is_endpoint, depths, tolerance)
    )


def _distance_to_segment(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offset, direction = points - start, end - start
    projection = np.divide(
        offset, direction, out=np.zeros_like(offset), where=direction != 0
    ).real
    return np.abs(offset - np.clip(projection, 0, 1) * direction)


def _segment_start_mask(fixes: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        pc.not_equal(fixes[name][1:], fixes[name][:-1]) for name in _SEGMENT_KEY
    ]
    return np.concatenate([[True], np.any(key_changes, axis=0)])


def _rebatch_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches to segment boundaries so that no segment spans multiple batches."""
    buffer = []
    for batch in batches:
        fixes = pa.concat_batches([*buffer, batch])
        last_start = np.flatnonzero(_segment_start_mask(fixes))[-1]
        buffer = [fixes[last_start:]]
        if last_start:
            yield fixes[:last_start]
    yield from buffer
