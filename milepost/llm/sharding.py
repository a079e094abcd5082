"""Sharding along a Hilbert curve through the rows' metadata, with built-in functions only.

Rows that are close in every dimension end up in the same run of the curve. Each file then covers
a narrow range of all dimensions at once, and a filter on any of them skips most files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.columns import unpack_row, pack_row
from milepost.operators.joins import join_lookup
from milepost.operators.ordering import Ordering
from milepost.storage.scratch import pin


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    shards: int,
    weight: Column | None = None,
    bits: int = 8,
    tiebreak: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (a run of the curve) and ``slot`` (gapless from 0 in each).

    Each dimension, a string, integer or timestamp, is quantised by exact rank to ``2 ** bits``
    cells of similar row counts. Without a ``weight`` the shards' row counts differ by one at
    most. With one, each shard's sum is within the heaviest row's weight of the mean.

    A null dimension falls in the first cell, and a null or smaller weight counts as 1. Rows in
    one cell go by a hash of ``tiebreak``; a crowded cell, like any run of repeated rows, is cut
    wherever balance requires. Texts of any length are only carried along. With fewer rows than
    shards some stay empty, and an empty table gives an empty result.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "needs at least one shard, and 1 to 63 bits over all dimensions"
        )
    axes = [f"axis_{number}" for number in range(len(dimensions))]
    load = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    tie = F.xxhash64(*tiebreak, *dimensions, load)
    described = docs.select(pack_row(), load.cast("long"), tie, *dimensions)
    rows = described.toDF("row", "load", "tie", *axes)
    metadata = pin(rows.select("load", *axes))
    count, total = metadata.agg(F.count("*"), F.sum("load")).first()
    for axis in axes:
        scale = _quantise_by_rank(metadata.select(axis), count, bits)
        rows = join_lookup(rows, scale, [axis], "left", spread_by=["tie"])
        rows = rows.withColumn(axis, F.coalesce("cell", F.lit(0))).drop("cell")

    indexed = rows.withColumn("curve_index", hilbert_index(axes, bits)).drop(*axes)
    placed = pin(indexed.withColumn("repeat", F.monotonically_increasing_id()))
    along_curve = Ordering.fit(placed, ["curve_index", "tie", "repeat"])
    loaded = along_curve.with_running_sum(placed, "upto", F.col("load"))
    shard = _midpoint_bucket(F.col("upto"), F.col("load"), total or 1, shards).cast(
        "int"
    )
    numbered = along_curve.with_running_sum(
        loaded.withColumn("shard", shard), "slot", F.lit(1), within=["shard"]
    )
    return unpack_row(
        numbered.withColumn("slot", F.col("slot") - 1), "curve_index", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new folder per shard, in which every file holds consecutive slots."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_file_stats(stored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per ``file`` of a table, its ``n_rows`` and each dimension's ``min`` and ``max``."""
    ranges = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    file = F.col("_metadata.file_path").alias("file")
    return stored.groupBy(file).agg(F.count("*").alias("n_rows"), *ranges)


def hilbert_index(axes: Sequence[str], bits: int) -> Column:
    """The place on the Hilbert curve of a cell with integer coordinates below ``2 ** bits``.

    This is the transform of Skilling, "Programming the Hilbert curve" (2004), as two folds over
    the digits of all coordinates, most significant first.
    """
    digits = F.lit(
        [[2**bit, axis] for bit in reversed(range(bits)) for axis in range(len(axes))]
    )

    def is_set(cell: Column, digit: Column) -> Column:
        return F.get(cell, digit[1].cast("int")).bitwiseAND(digit[0]) != 0

    def turned(cell: Column, digit: Column) -> Column:
        """Mirror the first axis's lower bits if the digit is set, else swap them with its own."""
        below, axis = digit[0] - 1, digit[1].cast("int")
        swap = cell[0].bitwiseXOR(F.get(cell, axis)).bitwiseAND(below)
        mirrored = _flip_bits(cell, below, 0)
        swapped = _flip_bits(cell, swap, 0, axis)
        return F.when(is_set(cell, digit), mirrored).otherwise(swapped)

    def gray_decoded(cell: Column) -> Column:
        def extended(index: Column, digit: Column) -> Column:
            return 2 * index + (index % 2).bitwiseXOR(is_set(cell, digit).cast("long"))

        return F.aggregate(digits, F.lit(0).cast("long"), extended)

    return F.aggregate(digits, F.array(*axes).cast("array<long>"), turned, gray_decoded)


def _flip_bits(cell: Column, mask: Column, *axes: Column | int) -> Column:
    """The cell with the mask's bits inverted on some axes."""
    return F.transform(
        cell, lambda x, n: F.when(n.isin(*axes), x.bitwiseXOR(mask)).otherwise(x)
    )


def _quantise_by_rank(values: DataFrame, count: int, bits: int) -> DataFrame:
    """Each distinct value of a single column, with the ``cell`` in which its middle rank falls."""
    (axis,) = values.columns
    tallies = pin(values.dropna().groupBy(axis).agg(F.count("*").alias("tally")))
    ranked = Ordering.fit(tallies, [axis]).with_running_sum(
        tallies, "upto", F.col("tally")
    )
    cell = _midpoint_bucket(F.col("upto"), F.col("tally"), count or 1, 2**bits)
    return pin(ranked.select(axis, cell.alias("cell")))


def _midpoint_bucket(end: Column, length: Column, total: int, parts: int) -> Column:
    """Which of the equal parts of a line holds the middle of the stretch that ends at ``end``."""
    return F.call_function(
        "div", (2 * end - length).cast("decimal(20)") * parts, F.lit(2 * total)
    )
