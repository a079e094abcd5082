"""Streaming job lifecycle: running, cancelling, resuming and closing."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost import rules
from milepost.session import SHUFFLE_PARTITIONS, briefly_set, run_concurrently
from milepost.sources.polling import BACKLOG
from milepost.storage.location import Location
from milepost.storage.scratch import scratch_folder, scratch_scope
from milepost.storage.tables import KeyedTable, VersionedTable
from milepost.streaming.branch import Branch
from milepost.streaming.clock import EventClock

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
HDFS_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_CHECKPOINT_PREFIX = "checkpoint-"
_CANCEL_CHECK_S = 0.5

_log = logging.getLogger(__name__)


class JobError(RuntimeError):
    """Raised when a job cannot run without losing data, or does not stop when cancelled."""


def job_folder(home: Location, name: str) -> Location:
    """Return the folder that holds a job's checkpoints and run metadata."""
    return home / "jobs" / name


class StreamJob(ABC):
    """A named streaming query that checkpoints under ``<home>/jobs/<name>``.

    A job recreated with the same home and name resumes from its checkpoint.
    ``state_partitions`` and ``state_store`` may be set before the first run. They default to the
    session's shuffle partitions and its state store provider, or RocksDB if none is configured.
    """

    def __init__(self, home: Location, name: str):
        self._home = home
        self._folder = job_folder(home, name)
        self._clock = EventClock(self._folder / "clock")
        self.state_partitions: int | None = None
        self.state_store = (
            home.spark.conf.get(_STATE_STORE_CONF_KEY, None) or ROCKSDB_STATE_STORE
        )

    def start(self, interval_s: float = rules.PROGRESS_INTERVAL_S) -> StreamingQuery:
        """Start in the background, processing and checkpointing a batch per trigger interval."""
        self._require_resumable()
        return self._launch(processingTime=f"{int(interval_s * 1000)} milliseconds")

    def run(self, interval_s: float = rules.PROGRESS_INTERVAL_S) -> None:
        """Run until this or any other process calls :meth:`cancel`."""
        run_folder = self._run_folder(ahead=1).make_folder()
        try:
            query = self.start(interval_s)
            while not query.awaitTermination(_CANCEL_CHECK_S):
                if (run_folder / "cancelled").exists():
                    query.stop()
        finally:
            (run_folder / "ended").make_folder()

    def cancel(self, timeout_s: float = 120) -> None:
        """Signal the active :meth:`run`, if any, to stop and wait for it to exit."""
        run_folder = self._run_folder()
        deadline = time.monotonic() + timeout_s
        while run_folder.exists() and not (run_folder / "ended").exists():
            if time.monotonic() > deadline:
                raise JobError(
                    f"the job does not stop; if it died, create {run_folder.path}/ended"
                )
            (run_folder / "cancelled").make_folder()
            time.sleep(_CANCEL_CHECK_S)

    def catch_up(self) -> None:
        """Process all available input and stop. Open windows stay open."""
        self._require_resumable()
        self._drain()

    def close(self) -> None:
        """Process all available input as the end of the stream, closing all windows."""
        if not self._clock.is_closed():
            self._require_resumable()
            self._clock.close()
        self._drain()

    def export_snapshot(self, target: Location) -> Location:
        """Copy the stopped job's checkpoint (source offsets and window state) to a new folder."""
        self._checkpoint().copy_to(target)
        return target

    def resume_from(self, snapshot: Location) -> None:
        """Restore a snapshot as the next run's checkpoint, leaving the snapshot unmodified."""
        snapshot.copy_to(self._checkpoint(ahead=1))

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    def _drain(self) -> None:
        """Relaunch until no backlog remains, as a polled source yields one batch per launch."""
        has_backlog = True
        while has_backlog:
            query = self._launch(availableNow=True)
            query.awaitTermination()
            sources = query.lastProgress.sources if query.lastProgress else []
            has_backlog = any(BACKLOG in str(source.endOffset) for source in sources)

    def _launch(self, **trigger_options) -> StreamingQuery:
        writer = self._writer().option("checkpointLocation", self._checkpoint().path)
        settings = {
            _STATE_STORE_CONF_KEY: self.state_store,
            SHUFFLE_PARTITIONS: self.state_partitions,
        }
        conf_overrides = {name: value for name, value in settings.items() if value}
        with briefly_set(self._folder.spark, conf_overrides):
            return writer.trigger(**trigger_options).start()

    def _run_folder(self, ahead: int = 0) -> Location:
        runs = self._folder / "runs"
        return runs / str(max(runs.numbered(), default=0) + ahead)

    def _checkpoint(self, ahead: int = 0) -> Location:
        current_version = max(self._folder.numbered(_CHECKPOINT_PREFIX), default=0)
        return self._folder / f"{_CHECKPOINT_PREFIX}{current_version + ahead}"

    def _require_resumable(self) -> None:
        if self._clock.is_closed():
            raise JobError(
                f"{self._folder.path} was closed; it would drop new input as late"
            )


class AppendJob(StreamJob):
    """Appends a stream to the Parquet table ``<home>/<name>`` with exactly-once semantics."""

    def __init__(
        self, home: Location, name: str, build_stream: Callable[[EventClock], DataFrame]
    ):
        super().__init__(home, name)
        self._stream = build_stream(self._clock)
        self._table = home / name

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return self._table.spark.read.schema(self._stream.schema.toDDL()).parquet(
            self._table.path
        )

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.format("parquet").option(
            "path", self._table.path
        )


class BranchingJob(StreamJob):
    """Fans out one stream to several branches under a single checkpoint.

    The views that the branches need are computed in one streaming plan. Each micro-batch is staged
    in the shared scratch folder, so the stateful operators run once however often branches read
    their rows, and branch queries use adaptive query execution and the session's current
    parallelism. Urgent branches process a batch first, then the others run concurrently.

    A later version of a job may add and remove branches, as long as its views stay the same.
    """

    def __init__(
        self, home: Location, name: str, stream: DataFrame, branches: Sequence[Branch]
    ):
        super().__init__(home, name)
        self._stream = stream
        self._branches = branches
        self._schemas: dict[str, str] = {}

    def export_snapshot(self, target: Location) -> Location:
        """Export the checkpoint and the branch state as of the last committed batch."""
        super().export_snapshot(target)
        for table in self._memories():
            state_df = table.read(before=self._next_batch())
            state_df.write.parquet(self._copy_in(target, table.folder).path)
        for folder in self._open_folders():
            folder.copy_to(self._copy_in(target, folder))
        return target

    def resume_from(self, snapshot: Location) -> None:
        """Restore the checkpoint and, in a new home folder, the branch state."""
        super().resume_from(snapshot)
        for table in self._memories():
            table_snapshot = self._copy_in(snapshot, table.folder)
            if table.last_batch() < 0 and table_snapshot.exists():
                table.start_from(table_snapshot.spark.read.parquet(table_snapshot.path))
        for folder in self._open_folders():
            if not folder.exists():
                self._copy_in(snapshot, folder).copy_to(folder)

    def close(self) -> None:
        super().close()
        for branch in self._branches:
            branch.finish()

    def _input(self) -> DataFrame:
        """Return this launch's input, pushing down the branch's filter if it is the only branch."""
        return (
            self._branches[0].wanted(self._stream)
            if len(self._branches) == 1
            else self._stream
        )

    def _memories(self) -> list[KeyedTable | VersionedTable]:
        tables = [table for branch in self._branches for table in branch.outputs()]
        return [
            table for table in tables if isinstance(table, (KeyedTable, VersionedTable))
        ]

    def _open_folders(self) -> list[Location]:
        batch_id = self._next_batch()
        return [
            folder
            for branch in self._branches
            for folder in branch.open_folders(batch_id)
        ]

    def _next_batch(self) -> int:
        return max((self._checkpoint() / "commits").numbered(), default=-1) + 1

    def _copy_in(self, snapshot: Location, folder: Location) -> Location:
        return (
            snapshot / "tables" / folder.path.removeprefix(self._home.path).lstrip("/")
        )

    def _writer(self) -> DataStreamWriter:
        stream = self._input()
        view_builders = {branch.view.__name__: branch.view for branch in self._branches}
        views = {
            name: build(stream, self._clock) for name, build in view_builders.items()
        }
        self._schemas = {name: df.schema.toDDL() for name, df in views.items()}
        tagged_views = [
            df.withColumn("view", F.lit(name)) for name, df in views.items()
        ]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_views
        )
        return union_df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self._folder.spark
        with scratch_scope(spark):
            staging = scratch_folder(spark)
            batch_df.write.parquet(staging.path, partitionBy="view")
            for is_urgent in (True, False):
                branches = [
                    branch for branch in self._branches if branch.is_urgent == is_urgent
                ]
                run_concurrently(
                    spark,
                    [partial(self._hand_over, staging, b, batch_id) for b in branches],
                )

    def _hand_over(self, staging: Location, branch: Branch, batch_id: int) -> None:
        name = branch.view.__name__
        partition = staging / f"view={name}"
        if not partition.exists():
            return
        start_time = time.monotonic()
        schema = self._schemas[name]
        branch.apply(
            partition.spark.read.schema(schema).parquet(partition.path), batch_id
        )
        elapsed_s = time.monotonic() - start_time
        _log.info(
            "%s applied batch %d in %.1f s", type(branch).__name__, batch_id, elapsed_s
        )

    def _require_resumable(self) -> None:
        super()._require_resumable()
        written_batch_ids = [
            table.last_batch()
            for branch in self._branches
            for table in branch.outputs()
        ]
        started_batch_ids = (self._checkpoint() / "offsets").numbered()
        if max(written_batch_ids, default=-1) > max(started_batch_ids, default=-1):
            raise JobError(
                f"the tables of {self._folder.path} hold batches that its checkpoint does not "
                "know; new batches with the same numbers would be skipped"
            )
