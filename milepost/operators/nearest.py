"""Exact nearest-city search for positions, with no distance limit."""

import math
from collections.abc import Iterator
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import (
    EARTH_RADIUS_M,
    Point,
    haversine_m,
    is_valid_position,
    point_from_columns,
    to_ecef,
)
from milepost.operators.joins import collect_if_small, join_lookup
from milepost.storage.scratch import pin

_POSITION_COLUMNS = ["latitude", "longitude"]
_NEAREST_CITY_SCHEMA = "city_name string, distance_m double"
_INITIAL_RADIUS_M = 4_000.0
_CELL_SIZE_DEGREES = 0.25
# Central angle of a cell's diagonal at the equator, which is an upper bound for all cells.
_CELL_DIAGONAL_RADIANS = math.sqrt(2) * math.radians(_CELL_SIZE_DEGREES)
_MAX_CACHED_CELLS = 50_000
_MAX_DISTANCES_PER_BATCH = 2_000_000


class CityIndex:
    """A reusable index for nearest-city lookups.

    A city table within the broadcast limit is broadcast and searched without a shuffle.
    A larger one is searched with joins on progressively coarser grids.
    """

    def __init__(self, cities: DataFrame):
        self._cities = cities.select("city_name", *_POSITION_COLUMNS)
        self._broadcast = None
        rows = collect_if_small(self._cities)
        self._is_empty = rows == []
        if rows:
            # Broadcast plain lists because executors cannot unpickle classes from this package.
            columns = [list(column) for column in zip(*sorted(rows))]
            self._broadcast = cities.sparkSession.sparkContext.broadcast(columns)

    def label(self, positions: DataFrame) -> DataFrame:
        """Add the nearest city's ``city_name`` and ``distance_m``, breaking ties by smallest name.

        Both are null if the row has no valid position or there are no cities.
        """
        if self._is_empty:
            null_result = F.lit(None).cast(f"struct<{_NEAREST_CITY_SCHEMA}>")
            return positions.withColumn("nearest", null_result).select(
                *positions.columns, "nearest.*"
            )
        if self._broadcast is None:
            valid_positions = positions.select(_POSITION_COLUMNS).filter(
                is_valid_position(point_from_columns())
            )
            nearest = _find_nearest_distributed(valid_positions, self._cities)
            return join_lookup(
                positions,
                nearest,
                _POSITION_COLUMNS,
                "left",
                spread_by=positions.columns,
            )
        broadcast_cities = self._broadcast

        @F.arrow_udf(_NEAREST_CITY_SCHEMA)
        def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            return starmap(_LocalCityIndex(*broadcast_cities.value).nearest, batches)

        valid_coords = [
            F.when(is_valid_position(point_from_columns()), F.col(name))
            for name in _POSITION_COLUMNS
        ]
        return positions.withColumn("nearest", search(*valid_coords)).select(
            *positions.columns, "nearest.*"
        )


class _LocalCityIndex:
    """An in-memory index of cities sorted by name, queried one Arrow batch at a time."""

    def __init__(
        self, names: list[str], latitudes: list[float], longitudes: list[float]
    ):
        self._names = pa.array(names, pa.string())
        self._places = np.array([latitudes, longitudes])
        self._directions = _directions(self._places)
        self._known_squares: dict[tuple, np.ndarray] = {}

    def nearest(self, latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        positions = np.array(
            [axis.fill_null(0.0).to_numpy() for axis in (latitude, longitude)]
        )
        grid_rows, grid_cols = np.floor(positions / _CELL_SIZE_DEGREES)
        cells, cell_indices = np.unique(grid_rows + 1j * grid_cols, return_inverse=True)
        candidates = [self._contenders((cell.real, cell.imag)) for cell in cells]
        candidates_by_cell = pa.array(candidates, pa.list_(pa.int64()))
        chunk_size = max(1, _MAX_DISTANCES_PER_BATCH // max(map(len, candidates)))
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(cell_indices), chunk_size)
        ]
        chunk_results = [
            self._best(
                positions[:, chunk], candidates_by_cell.take(cell_indices[chunk])
            )
            for chunk in chunks
        ]
        city_indices, distances_m = map(np.concatenate, zip(*chunk_results))
        fields = {
            "city_name": self._names.take(city_indices),
            "distance_m": pa.array(distances_m),
        }
        return pa.StructArray.from_arrays(
            fields.values(), list(fields), mask=latitude.is_null()
        )

    def _best(self, positions: np.ndarray, candidates: pa.ListArray) -> tuple:
        """Return each position's nearest candidate and its distance, taking the first on a tie."""
        counts = candidates.value_lengths().to_numpy()
        city_indices = candidates.flatten().to_numpy()
        offsets = counts.cumsum() - counts
        distances_m = _haversine_m(
            positions.repeat(counts, axis=1), self._places[:, city_indices]
        )
        min_distances_m = np.minimum.reduceat(distances_m, offsets)
        min_indices = np.flatnonzero(distances_m == min_distances_m.repeat(counts))
        return (
            city_indices[min_indices[min_indices.searchsorted(offsets)]],
            min_distances_m,
        )

    def _contenders(self, cell: tuple) -> np.ndarray:
        """Return the candidate city indices for a grid cell, pruned by the triangle inequality."""
        if cell not in self._known_squares:
            if len(self._known_squares) >= _MAX_CACHED_CELLS:
                self._known_squares.clear()
            cosines = (
                _directions((np.array(cell) + 0.5) * _CELL_SIZE_DEGREES)
                @ self._directions
            )
            max_angle = (
                math.acos(min(1, max(-1, cosines.max()))) + _CELL_DIAGONAL_RADIANS
            )
            is_candidate = cosines >= math.cos(min(max_angle, math.pi)) - 1e-12
            self._known_squares[cell] = np.flatnonzero(is_candidate)
        return self._known_squares[cell]


def _directions(positions: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(positions)
    cos_lat = np.cos(latitude)
    return np.array(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)]
    )


def _haversine_m(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sin_half_dlat, sin_half_dlon = (
        np.sin(np.radians(end_deg - start_deg) / 2)
        for start_deg, end_deg in zip(start, end)
    )
    cos_lat_product = np.cos(np.radians(start[0])) * np.cos(np.radians(end[0]))
    half_chord = np.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chord, 1))


def _find_nearest_distributed(positions: DataFrame, cities: DataFrame) -> DataFrame:
    """Search the 27 ECEF grid cubes around each position, retrying unmatched ones on larger cubes.

    These cubes contain every city within one edge length of the position, so the nearest city
    within that radius is the nearest overall. The largest cube size exceeds the size of the earth.
    """
    cities = pin(cities.toDF("city_name", "city_latitude", "city_longitude"))
    unmatched = pin(positions.distinct())
    matched = None
    radius_m = _INITIAL_RADIUS_M
    offsets = F.explode(
        F.lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    )
    while True:
        search_cubes = unmatched.withColumn(
            "cube", _cube_key(point_from_columns(), radius_m)
        ).withColumn("shift", offsets)
        search_cubes = search_cubes.withColumn(
            "cube", F.zip_with("cube", "shift", lambda a, b: a + b)
        )
        pairs = search_cubes.join(
            cities.withColumn("cube", _cube_key(point_from_columns("city_"), radius_m)),
            "cube",
        )
        candidate = F.struct(
            haversine_m(point_from_columns(), point_from_columns("city_")).alias(
                "distance_m"
            ),
            "city_name",
        )
        nearest = pairs.groupBy(_POSITION_COLUMNS).agg(F.min(candidate).alias("best"))
        new_matches = pin(
            nearest.filter(F.col("best.distance_m") <= radius_m).select(
                *_POSITION_COLUMNS, "best.city_name", "best.distance_m"
            )
        )
        matched = new_matches if matched is None else matched.unionByName(new_matches)
        unmatched = pin(unmatched.join(new_matches, _POSITION_COLUMNS, "left_anti"))
        if (
            radius_m > math.pi * EARTH_RADIUS_M
            or unmatched.isEmpty()
            or cities.isEmpty()
        ):
            return matched
        radius_m *= 8


def _cube_key(point: Point, edge_m: float) -> Column:
    return F.array(*[F.floor(axis / edge_m) for axis in to_ecef(point)])
