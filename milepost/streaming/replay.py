"""Replay recorded tables through streaming jobs for recovery, backtesting and failure testing."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import (
    MIN_DELIVERIES,
    get_total_cores,
    get_shuffle_partitions,
    get_tuning_value,
)
from milepost.storage.location import Location
from milepost.streaming.branch import Branch
from milepost.streaming.job import HDFS_STATE_STORE, StreamJob

DeliveryWriter = Callable[[DataFrame, str], None]

_ROWS_PER_TASK = 250_000
# All state for a delivery is held in executor heap memory at once, regardless of the task count.
_ROWS_PER_CORE = 500_000
_ROWS_PER_STATE_PARTITION = 30_000
_INJECTED_FAILURE_MESSAGE = "planned outage"


def land_parquet(rows: DataFrame, folder: str) -> None:
    """Append rows to a folder of Parquet files."""
    rows.write.parquet(folder, mode="append")


def max_delivery_rows(spark: SparkSession) -> int:
    """Return the target maximum number of rows per delivery for this cluster."""
    return min(
        _ROWS_PER_TASK * get_shuffle_partitions(spark),
        _ROWS_PER_CORE * get_total_cores(spark),
    )


class Replay:
    """Writes a table's rows unchanged to an inbox folder, one chunk (a delivery) at a time."""

    def __init__(
        self,
        rows: DataFrame,
        inbox: Location,
        delivery_filters: Sequence[Column],
        writer: DeliveryWriter = land_parquet,
    ):
        self.inbox = inbox.make_folder().path
        self._rows = rows
        self._waiting = list(delivery_filters)
        self._land = writer

    @classmethod
    def in_order_of(
        cls,
        column: str,
        rows: DataFrame,
        inbox: Location,
        writer: DeliveryWriter = land_parquet,
    ) -> "Replay":
        """Create a replay ordered by an integer or timestamp column, in cluster-sized deliveries.

        Rows with equal values are delivered together, and nulls come first.
        """
        spark = rows.sparkSession
        required_deliveries = math.ceil(rows.count() / max_delivery_rows(spark))
        num_deliveries = max(
            required_deliveries, get_tuning_value(spark, MIN_DELIVERIES)
        )
        is_timestamp = dict(rows.dtypes)[column] == "timestamp"
        sort_key = F.unix_micros(column) if is_timestamp else F.col(column)
        probabilities = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        quantiles = (
            rows.agg(
                F.percentile_approx(sort_key, probabilities, 100 * num_deliveries)
            ).first()[0]
            or []
        )
        split_points = sorted(set(quantiles[:-1]))
        if not split_points:
            return cls(rows, inbox, [F.lit(True)], writer)

        # Filter on the raw column so that predicate pushdown can skip other deliveries' files.
        value, bounds = F.col(column), [F.lit(point) for point in split_points]
        bounds = (
            [F.timestamp_micros(bound) for bound in bounds] if is_timestamp else bounds
        )
        middle_filters = [
            (value > low) & (value <= high) for low, high in pairwise(bounds)
        ]
        first_filter = value.isNull() | (value <= bounds[0])
        last_filter = value > bounds[-1]
        return cls(rows, inbox, [first_filter, *middle_filters, last_filter], writer)

    def state_partitions(self) -> int:
        """Return a state partition count sized for this table, capped at one per core.

        Each partition writes several files per batch, however little it holds. Every task also
        reports metrics for all partitions, so the metrics volume per batch grows quadratically.
        """
        spark = self._rows.sparkSession
        required_partitions = max(
            2, math.ceil(self._rows.count() / _ROWS_PER_STATE_PARTITION)
        )
        return min(
            required_partitions, get_shuffle_partitions(spark), get_total_cores(spark)
        )

    def is_finished(self) -> bool:
        """Return whether all deliveries have been written."""
        return not self._waiting

    def deliver_next(self) -> None:
        """Write the next delivery, if any, to the inbox."""
        if self._waiting:
            self._land(self._rows.filter(self._waiting.pop(0)), self.inbox)


def replay_next(job: StreamJob, *replays: Replay) -> None:
    """Write the next delivery of each replay, then run the job until it has caught up."""
    job.state_store = HDFS_STATE_STORE
    for replay in replays:
        replay.deliver_next()
    job.catch_up()


def replay_all(job: StreamJob, *replays: Replay) -> None:
    """Write all remaining deliveries, restarting the job for each, and close it after the last."""
    # Deliveries are sized for the cluster, so each one's state fits in executor heap memory.
    job.state_store = HDFS_STATE_STORE
    job.state_partitions = job.state_partitions or replays[0].state_partitions()
    while True:
        for replay in replays:
            replay.deliver_next()
        if all(replay.is_finished() for replay in replays):
            break
        job.catch_up()
    job.close()


class FailureInjector(Branch):
    """Fails its job after the given branch has written a batch, before the batch is committed."""

    def __init__(self, after: Branch):
        self.view = after.view

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        raise RuntimeError(f"{_INJECTED_FAILURE_MESSAGE} in batch {batch_id}")


@contextmanager
def planned_outage() -> Iterator[None]:
    """Suppress a query failure caused by :class:`FailureInjector`. Other exceptions propagate."""
    try:
        yield
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
