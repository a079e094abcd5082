"""Skew-tolerant window functions for partitions that are too large for one task.

``Window.partitionBy("vin")`` sends all of a vehicle's rows to one task, and an unpartitioned window
does so with the entire input. An :class:`Ordering` samples the input, range-partitions each hot key
into slices of similar size, and evaluates the window per slice. Values needed from other slices,
such as an adjacent row or a subtotal, come from an aggregate with one row per slice. Keys that are
not skewed are not split and incur none of this overhead.

Sampling affects only the slice boundaries, never the result.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from milepost.operators.joins import join_lookup
from milepost.operators.keyed import first_by_id
from milepost.session import MIN_SLICE_ROWS, get_shuffle_partitions, get_tuning_value

_TARGET_SLICE_ROWS = 5_000_000
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 20


class _Direction(NamedTuple):
    """The columns and functions used for a lag or lead lookup."""

    name: str
    columns: Sequence[str]
    shift: Callable[..., Column]
    facing_edge: Callable[[Column], Column]


@dataclass(frozen=True)
class Ordering:
    """A row ordering on the ``by`` columns, optionally partitioned by ``key``.

    The ordering columns must be strings, integers or timestamps. An ordering can be fitted on raw
    input and applied to any derived DataFrame that retains these columns. Its methods leave a
    slice column in their output so that chained calls share one shuffle.
    """

    by: tuple[str, ...]
    key: str | None = None
    cuts: tuple[tuple, ...] = ()
    cut_type: StructType | None = None
    has_crowded_ties: bool = False
    slice_column: str = field(default_factory=lambda: f"slice_{uuid.uuid4().hex[:8]}")

    @classmethod
    def fit(
        cls, df: DataFrame, by: Sequence[str], key: str | None = None
    ) -> "Ordering":
        """Choose slice boundaries from a sample of at most about 330,000 sort keys."""
        unsliced = cls(tuple(by), key)
        row_count = df.count()
        target_slices = max(
            4 * get_shuffle_partitions(df.sparkSession), row_count // _TARGET_SLICE_ROWS
        )
        num_slices = min(
            target_slices,
            _MAX_SLICES,
            row_count // get_tuning_value(df.sparkSession, MIN_SLICE_ROWS),
        )
        if num_slices < 2:
            return unsliced
        sort_keys = df.select(unsliced._position(df)).dropna()
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        sample = sorted(map(tuple, sort_keys.sample(fraction, seed=0).collect()))
        step = max(1, len(sample) // num_slices)
        boundaries = sorted(set(sample[step::step]))
        if key:
            key_counts = Counter(sort_key[0] for sort_key in sample)
            boundaries = [
                boundary for boundary in boundaries if key_counts[boundary[0]] > step
            ]
        has_hot_sort_key = max(Counter(sample).values(), default=0) > max(1, step // 4)
        return cls(
            tuple(by), key, tuple(boundaries), sort_keys.schema, has_hot_sort_key
        )

    def without_ties(
        self, df: DataFrame, tiebreak: str, num_partitions: int | None = None
    ) -> DataFrame:
        """Deduplicate on the key and ordering columns, keeping the smallest ``tiebreak``.

        This normally reuses the shuffle and sort that the other methods need. Rows with the same
        sort key cannot be split across slices, so if the sample shows a hot sort key, duplicates
        are first removed by aggregation. Otherwise ``num_partitions`` optionally sizes the shuffle.
        """
        if self.has_crowded_ties:
            return self._sliced(first_by_id(df, [*self._keys(), *self.by], tiebreak))
        sort_key = F.struct(*self.by)
        window = Window.partitionBy(*self._partition()).orderBy(*self.by, tiebreak)
        is_first = ~F.lag(sort_key).over(window).eqNullSafe(sort_key)
        sliced = self._sliced(df)
        sliced = (
            sliced.repartition(num_partitions, *self._partition())
            if num_partitions
            else sliced
        )
        flagged = sliced.withColumn("is_first", is_first)
        return flagged.filter("is_first").drop("is_first")

    def with_neighbours(
        self, df: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``prev_<name>`` (lag) and ``next_<name>`` (lead). Sort keys must be unique."""
        directions = [
            _Direction("prev", previous, F.lag, F.max),
            _Direction("next", following, F.lead, F.min),
        ]
        directions = [direction for direction in directions if direction.columns]
        sliced = self._sliced(df)
        window = self._inside_slice()
        with_adjacent = sliced.withColumns(
            {
                direction.name: direction.shift(F.struct(*direction.columns)).over(
                    window
                )
                for direction in directions
            }
        )
        neighbours = {direction.name: F.col(direction.name) for direction in directions}
        if self.cuts:
            boundary_neighbours = F.broadcast(
                self._neighbours_over_cuts(sliced, directions)
            )
            with_adjacent = with_adjacent.join(
                boundary_neighbours, self._partition(), "left"
            )
            neighbours = {
                name: F.coalesce(name, f"over_cut.{name}") for name in neighbours
            }
        flat_columns = {
            f"{direction.name}_{column}": neighbours[direction.name][column]
            for direction in directions
            for column in direction.columns
        }
        return with_adjacent.withColumns(flat_columns).drop("over_cut", *neighbours)

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_running_sum(df, output_col, F.lit(1))

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the running sum of a non-null value, including the current row.

        ``within`` lists additional columns to partition the sum by.
        """
        return self._with_running(
            df,
            output_col,
            F.sum(value),
            F.sum,
            lambda a, b: F.coalesce(a + b, b),
            within,
        )

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the running maximum, including the current row and ignoring nulls."""
        return self._with_running(
            df, output_col, F.max(value), F.max, F.greatest, within
        )

    def with_run_start(
        self,
        df: DataFrame,
        output_col: str,
        is_start: Column,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Label each run of rows with the first ordering column of its ``is_start`` row."""
        return self.with_running_max(
            df, output_col, F.when(is_start, F.col(self.by[0])), within
        )

    def _neighbours_over_cuts(
        self, sliced: DataFrame, directions: Sequence[_Direction]
    ) -> DataFrame:
        """Return one row per slice of a split key, with the boundary rows of adjacent slices."""
        boundary_aggs = []
        neighbour_columns = []
        window = self._across_slices()
        for direction in directions:
            sortable_row = F.struct(*self.by, F.struct(*direction.columns).alias("row"))
            boundary_aggs.append(
                direction.facing_edge(sortable_row).alias(direction.name)
            )
            neighbour_columns.append(
                direction.shift(f"{direction.name}.row")
                .over(window)
                .alias(direction.name)
            )
        boundary_rows = self._per_cut_slice(sliced).agg(*boundary_aggs)
        return boundary_rows.select(
            *self._partition(), F.struct(*neighbour_columns).alias("over_cut")
        )

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        aggregate: Column,
        merge: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        within: Sequence[str],
    ) -> DataFrame:
        sliced = self._sliced(df)
        running_window = self._inside_slice(within).rowsBetween(
            Window.unboundedPreceding, 0
        )
        partial_results = sliced.withColumn(output_col, aggregate.over(running_window))
        if not self.cuts:
            return partial_results
        prefix_window = self._across_slices(within).rowsBetween(
            Window.unboundedPreceding, -1
        )
        subtotals = self._per_cut_slice(sliced, within).agg(aggregate.alias("subtotal"))
        prefix_totals = subtotals.select(
            *self._partition(within),
            merge("subtotal").over(prefix_window).alias("carried"),
        )
        # One row per slice is safe to broadcast; ``within`` removes that bound, so let Spark choose.
        joined = partial_results.join(
            prefix_totals if within else F.broadcast(prefix_totals),
            self._partition(within),
            "left",
        )
        return joined.withColumn(
            output_col, combine(F.col("carried"), F.col(output_col))
        ).drop("carried")

    def _keys(self) -> list[str]:
        return [self.key] if self.key else []

    def _partition(self, within: Sequence[str] = ()) -> list[str]:
        return [*self._keys(), self.slice_column, *within]

    def _inside_slice(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self._partition(within)).orderBy(*self.by)

    def _across_slices(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self._keys(), *within).orderBy(self.slice_column)

    def _per_cut_slice(
        self, sliced: DataFrame, within: Sequence[str] = ()
    ) -> GroupedData:
        if self.key:
            sliced = sliced.filter(
                F.col(self.key).isin(sorted({boundary[0] for boundary in self.cuts}))
            )
        return sliced.groupBy(*self._partition(within))

    def _position(self, df: DataFrame) -> list[Column]:
        dtypes = dict(df.dtypes)
        return [
            (F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)).alias(
                name
            )
            for name in (*self._keys(), *self.by)
        ]

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID: the number of boundaries at or before the row's sort key.

        The ID is computed by a binary search unrolled into one projection per bit, which keeps
        it within Spark's generated code.
        """
        if self.slice_column in df.columns:
            return df
        slice_id = F.col(self.slice_column)
        sort_key = F.struct(*self._position(df))
        df = df.withColumn(self.slice_column, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            pivots_json = json.dumps(
                [dict(zip(self.cut_type.names, boundary)) for boundary in pivots]
            )
            pivot = F.get(
                F.from_json(F.lit(pivots_json), ArrayType(self.cut_type)), slice_id
            )
            is_upper_half = F.when(pivot <= sort_key, 1).otherwise(0)
            df = df.withColumn(self.slice_column, 2 * slice_id + is_upper_half)
        return df


def compute_exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key.

    For an even count, the two middle values are averaged. Values are selected by rank because the
    built-in exact median holds each group in one task's memory.
    """
    value_counts = df.groupBy(key, value_col).agg(F.count("*").alias("tally"))
    ranked = Ordering.fit(df, [value_col], key).with_running_sum(
        value_counts, "upto", F.col("tally")
    )
    midpoints = df.groupBy(key).agg((F.count("*") / 2).alias("half"))
    middle_values = join_lookup(ranked, midpoints, [key], spread_by=[value_col]).filter(
        F.col("half").between(F.col("upto") - F.col("tally"), F.col("upto"))
    )
    return middle_values.groupBy(key).agg(F.avg(value_col).alias("median"))
