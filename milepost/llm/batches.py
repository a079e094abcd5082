"""Working on Arrow batches inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from milepost.llm.columns import unpack_row, pack_row

_CHUNK_BYTES = 2 * 2**20


def map_text_batches(
    docs: DataFrame,
    text: str | Column,
    schema: str,
    compute: Callable[[pa.StringArray], Sequence],
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns for a chunk of texts.

    Only the texts travel to Python, null ones as empty. Nothing is shuffled or joined, so null
    and repeated ids need no care.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def as_struct(columns: Sequence) -> pa.StructArray:
        typed = [
            pa.array(column, field.type) for column, field in zip(columns, arrow_fields)
        ]
        return pa.StructArray.from_arrays(typed, fields=arrow_fields)

    def results(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [as_struct(compute(chunk)) for chunk in iter_text_chunks(texts)]
        )

    # Otherwise a later filter on a result would be pushed down and compute it a second time.
    once = F.arrow_udf(results, fields).asNondeterministic()
    readable = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    computed = docs.select(pack_row(), once(readable).alias("results"))
    return unpack_row(computed.select("row", "results.*"), *fields.names)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Consecutive whole texts, about two megabytes at a time."""
    sizes = pc.binary_length(texts).to_numpy()
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // _CHUNK_BYTES)
    ):
        yield texts[start:end].cast(pa.string())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by numeric keys so that no group is divided; with the groups' bounds.

    This spares small groups the cost of a Python call each. Groups must be of bounded size.
    """
    held = None
    for batch in batches:
        batch = batch if held is None else pa.concat_batches([held, batch])
        bounds = find_run_offsets(*[batch[key].to_numpy() for key in keys])
        if len(bounds) > 2:
            yield batch[: bounds[-2]], bounds[:-1]
        held = batch[bounds[-2] :]
    if held:
        yield held, np.array([0, len(held)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, starting anew for each of consecutive runs."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two neighbouring bounds; 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[bounds])


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of lists of numbers, and each list's bounds among them."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """At least one list of numbers, all equally long, as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`ragged`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
