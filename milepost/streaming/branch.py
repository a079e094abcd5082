"""Base class and helpers for the processing branches of a streaming job."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.tracks import Tracks, order_by_vehicle_and_time
from milepost.storage.location import Location
from milepost.storage.tables import BatchLog, KeyedTable, VersionedTable
from milepost.streaming import views


class Branch(ABC):
    """Processes each micro-batch of one view of the stream and updates its output tables.

    Per-vehicle state is stored in those tables instead of a per-key state function, which would
    send all pings from a high-volume device to one task. With a table, batch operators can split
    hot keys, and parallelism can change between runs. A branch uses ``only`` to read state for
    just the vehicles in its batch, so shuffle size does not grow with the fleet.

    A batch may be replayed. To stay idempotent, branches read their tables as they were
    ``before`` the batch, and the tables skip batches that are already committed.
    """

    view = staticmethod(views.as_received)
    is_urgent = False

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Process a micro-batch, which is guaranteed to be non-empty."""

    def apply_settled(self, fixes: DataFrame, speeds: DataFrame, batch: int) -> None:
        """Process GPS fixes and speed windows finalized by an external watermark."""
        self.apply(fixes, batch)

    def wanted(self, stream: DataFrame) -> DataFrame:
        """Pre-filter the stream to the rows this branch needs, or a superset of them."""
        return stream

    def start_after(self, fixes: DataFrame) -> None:
        """Initialize state from fixes that precede the job's start, without emitting output."""
        return None

    def finish(self) -> None:
        """Flush pending results when the stream ends. May be called twice."""
        return None

    def open_folders(self, before: int) -> list[Location]:
        """Return the logged batch directories still needed from the given batch onward."""
        return []

    def outputs(self) -> list[BatchLog | KeyedTable | VersionedTable]:
        """Return the branch's output tables, discovered from its instance attributes."""
        table_types = (BatchLog, KeyedTable, VersionedTable)
        return [
            value for value in vars(self).values() if isinstance(value, table_types)
        ]


def union_with_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union a batch with the state rows from earlier batches, flagged as ``is_remembered``."""
    flagged_state = state_df.withColumn("is_remembered", F.lit(True))
    return batch_df.unionByName(flagged_state, allowMissingColumns=True)


def build_incremental_tracks(state_df: DataFrame, fixes: DataFrame) -> Tracks:
    """Build tracks from each vehicle's last stored fix and a batch of new fixes."""
    return Tracks(union_with_state(state_df, fixes), order_by_vehicle_and_time(fixes))


def is_new() -> Column:
    """Return whether a row of :func:`union_with_state` comes from the current batch."""
    return F.isnull("is_remembered")


def max_timestamp_literal(df: DataFrame, time_col: str) -> Column:
    """Return the maximum of a timestamp column as a literal, so that scans can skip files."""
    micros = df.agg(F.max(F.unix_micros(time_col))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
