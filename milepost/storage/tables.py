"""Idempotent batch sinks that are safe to retry after a failure.

Each batch is one directory, ``batch=<number>``. It is written to a hidden staging directory and
committed by an atomic rename, which streaming checkpoints also require of the file system.
Existing batches are skipped and nothing is overwritten. Writers that let the table assign the
batch ID can run concurrently: each takes the next available ID.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.clock import floor_div
from milepost.operators.joins import LookupTable
from milepost.operators.keyed import last_per_key
from milepost.session import estimate_num_tasks
from milepost.storage.location import Location

BATCH = "batch"
CHANGES_PER_SNAPSHOT = 16
MAX_CHANGES_PER_SNAPSHOT = 256

_MAX_SPANS = 64


class BatchLog:
    """An append-only table.

    With ``ordered_by``, a stream that limits its files per trigger reads a batch's files in order.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        file_format: str = "parquet",
        ordered_by: str | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self._format = file_format
        self._ordered_by = ordered_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = self.folder.numbered(f"{BATCH}=")
        return [batch for batch in batch_ids if before is None or batch < before]

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Write a batch, using the next ID by default, and return it as stored.

        Only columns in the table schema are written. Columns missing from ``df`` are omitted
        from the files and read as null, which lets the schema evolve by adding columns.
        """
        if batch is None:
            output_dir = self._write_hidden(df)
            while batch is None or output_dir != self.folder_of(batch):
                batch = self.last_batch() + 1
                output_dir = output_dir.try_rename_to(self.folder_of(batch))
        elif not self.folder_of(batch).exists():
            self._write_hidden(df).try_rename_to(self.folder_of(batch))
        return self.read_batches([batch]).drop(BATCH)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``."""
        return self.read_batches(self.batches(before)).drop(BATCH)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        spark = self.folder.spark
        schema = f"{self.schema}, {BATCH} bigint"
        if not batches:
            return spark.createDataFrame([], schema).limit(0)
        reader = (
            spark.read.format(self._format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        return reader.load([self.folder_of(batch).path for batch in batches])

    def stream(self) -> DataFrame:
        """Read the table as a stream that picks up each batch once it is committed."""
        reader = self.folder.spark.readStream.format(self._format).schema(self.schema)
        return reader.load(self.folder.make_folder().path, recursiveFileLookup=True)

    def folder_of(self, batch: int) -> Location:
        """Return the partition directory of a batch."""
        return self.folder / f"{BATCH}={batch}"

    def _write_hidden(self, df: DataFrame) -> Location:
        columns = [
            name for name in StructType.fromDDL(self.schema).names if name in df.columns
        ]
        staging_dir = self.folder / f"_writing-{uuid.uuid4().hex}"
        df = df.orderBy(self._ordered_by) if self._ordered_by else df
        df.select(columns).write.format(self._format).save(staging_dir.path)
        if self._ordered_by:
            staging_dir.date_files_by_name()
        return staging_dir


class MessageLog(BatchLog):
    """An append-only directory of text files with one message per line."""

    def __init__(self, folder: Location):
        super().__init__(folder, "message string", "text")


class RangeLog(BatchLog):
    """A log that supports range queries on an integer value, such as a time or sequence number.

    Each batch's value ranges are encoded in marker names, so reads prune non-overlapping batches
    regardless of the log's size. Values up to about ``gap`` apart share a range. An outlier gets
    its own range, so queries for the values in between can still skip the batch.
    """

    def __init__(self, folder: Location, schema: str, value_col: Column, gap: int = 1):
        super().__init__(folder, schema)
        self._value = value_col
        self._gap = gap
        self._markers = folder / "_ranges"

    def spans_of(self, df: DataFrame) -> list[range]:
        """Compute at most 64 ascending ranges that cover the values in ``df``."""
        values = df.select(self._value.alias("value")).dropna()
        gap = self._gap
        while True:
            buckets = values.groupBy(floor_div(F.col("value"), gap))
            bucket_bounds = buckets.agg(F.min("value"), F.max("value")).take(
                _MAX_SPANS**2 + 1
            )
            ranges: list[range] = []
            for _, low, high in sorted(bucket_bounds):
                if ranges and low - ranges[-1].stop < gap:
                    low = ranges.pop().start
                ranges.append(range(low, high + 1))
            if len(bucket_bounds) <= _MAX_SPANS**2 and len(ranges) <= _MAX_SPANS:
                return ranges
            gap *= 16

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        ranges: Sequence[range] | None = None,
    ) -> DataFrame:
        """Write a batch. Pass ``ranges`` that cover its values to avoid an extra scan."""
        batch = self.last_batch() + 1 if batch is None else batch
        for span in self.spans_of(df) if ranges is None else ranges:
            (self._markers / f"{batch}_{span.start}_{span.stop}").make_folder()
        return super().append(df, batch)

    def read_spans(
        self, ranges: Sequence[range], before: int | None = None
    ) -> DataFrame:
        """Read rows with a value in ``ranges``, optionally from batches earlier than ``before``."""
        batch_ranges = (map(int, name.split("_")) for name in self._markers.names())
        overlapping = {
            batch
            for batch, low, high in batch_ranges
            if any(low < span.stop and span.start < high for span in ranges)
        }
        df = self.read_batches(
            [batch for batch in self.batches(before) if batch in overlapping]
        )
        predicates = [self._value.between(span.start, span.stop - 1) for span in ranges]
        return df.filter(reduce(or_, predicates, F.lit(False))).drop(BATCH)


class VersionedTable:
    """A table that is fully replaced on each write. Readers of older versions are unaffected."""

    def __init__(self, folder: Location, schema: str):
        self.folder = folder
        self._versions = BatchLog(folder, schema)

    def last_batch(self) -> int:
        """Return the batch ID of the current version, or -1 if there is none."""
        return self._versions.last_batch()

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Write ``df`` as a new version of the table and return it as stored."""
        return self._versions.append(df, batch)

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with its initial rows. Subsequent calls are no-ops."""
        self._versions.append(df, -1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the last version before the given batch."""
        return self._versions.read_batches(self._versions.batches(before)[-1:]).drop(
            BATCH
        )


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert only appends its rows to a change log, which readers merge with the latest snapshot.
    Rows are deduplicated by key, keeping the one with the greatest ``precedence`` values; by
    default the last write wins.

    Changes are compacted into a snapshot once they reach a quarter of the previous snapshot's size
    or ``MAX_CHANGES_PER_SNAPSHOT`` batches. A table whose key includes a time grows without bound;
    with ``snapshots=False`` it is never rewritten.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        snapshots: bool = True,
    ):
        self.folder = folder
        self.changes = BatchLog(folder / "changes", schema)
        self._snapshots = BatchLog(folder / "snapshots", schema)
        self._takes_snapshots = snapshots
        self._keys = keys
        self._precedence = [*precedence, BATCH]

    def last_batch(self) -> int:
        """Return the batch ID of the latest upsert, or -1 if there is none."""
        return self.changes.last_batch()

    def upsert(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return it as stored."""
        stored = self.changes.append(df, batch)
        snapshot_ids, change_ids = self._current_parts(None)
        if self._takes_snapshots and self._is_worth_a_snapshot(
            snapshot_ids, change_ids
        ):
            self._snapshots.append(self.read(before=change_ids[-1] + 1), change_ids[-1])
        return stored

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with its initial rows. Subsequent calls are no-ops."""
        self._snapshots.append(df, -1)

    def read(
        self, before: int | None = None, only: LookupTable | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before the given batch.

        ``only`` filters keys during the scan, so other rows are never shuffled. Tables without
        snapshots keep growing, so their merge parallelism scales with the data volume.
        """
        df = self.versions(before)
        df = only.narrow(df) if only else df
        if sum(map(len, self._current_parts(before))) > 1:
            if not self._takes_snapshots:
                df = df.repartition(estimate_num_tasks(df), *self._keys)
            df = last_per_key(df, self._keys, self._precedence)
        return df.drop(BATCH)

    def versions(self, before: int | None = None) -> DataFrame:
        """Return current and some superseded rows with their ``batch``, without a shuffle."""
        snapshot_ids, change_ids = self._current_parts(before)
        df = self.changes.read_batches(change_ids)
        return (
            df.unionByName(self._snapshots.read_batches(snapshot_ids))
            if snapshot_ids
            else df
        )

    def superseded(self) -> list[str]:
        """List directories that readers no longer need, for a retention policy to expire."""
        snapshot_ids = self._snapshots.batches()
        if len(snapshot_ids) < 2:
            return []
        # Retain the second-latest snapshot because a replayed batch reads from it.
        retained_id = snapshot_ids[-2]
        change_dirs = [
            self.changes.folder_of(batch)
            for batch in self.changes.batches(retained_id + 1)
        ]
        snapshot_dirs = [
            self._snapshots.folder_of(batch) for batch in snapshot_ids[:-2]
        ]
        return [folder.path for folder in change_dirs + snapshot_dirs]

    def _is_worth_a_snapshot(
        self, snapshot_ids: list[int], change_ids: list[int]
    ) -> bool:
        if len(change_ids) >= MAX_CHANGES_PER_SNAPSHOT:
            return True
        if not change_ids or len(change_ids) % CHANGES_PER_SNAPSHOT:
            return False
        change_bytes = sum(self.changes.folder_of(batch).size() for batch in change_ids)
        return 4 * change_bytes >= sum(
            self._snapshots.folder_of(batch).size() for batch in snapshot_ids
        )

    def _current_parts(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches(before)[-1:]
        last_compacted = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch for batch in self.changes.batches(before) if batch > last_compacted
        ]
