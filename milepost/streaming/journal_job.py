"""Jobs that stream the ping journal from its earliest or latest position."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.tracks import extract_fixes, is_on_time
from milepost.sources.journal import (
    INGESTED_PINGS_SCHEMA,
    PINGS_SCHEMA,
    read_journal,
    stream_journal,
)
from milepost.storage.location import Location
from milepost.streaming.branch import Branch
from milepost.streaming.job import BranchingJob

_STARTS_AFTER_PREFIX = "starts-after="
_MIN_TIMESTAMP_MICROS = -(2**55)


@dataclass(frozen=True)
class JournalSource:
    """The location and read options of a journal.

    With ``is_ingested``, each ping carries its feed and lateness is based on event time. In a
    recorded journal it is based on arrival time. ``from_end`` only applies to a job without a
    checkpoint.
    """

    folder: str
    is_ingested: bool = False
    from_end: bool = False
    batch_bytes: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all existing and future journal rows."""
        schema = INGESTED_PINGS_SCHEMA if self.is_ingested else PINGS_SCHEMA
        return stream_journal(spark, self.folder, schema, self.batch_bytes)


class JournalJob(BranchingJob):
    """Runs branches over the journal, storing the starting position in the checkpoint."""

    def __init__(
        self,
        home: Location,
        name: str,
        source: JournalSource,
        branches: Sequence[Branch],
    ):
        super().__init__(home, name, source.stream(home.spark), branches)
        self._source = source

    def _input(self) -> DataFrame:
        checkpoint = self._checkpoint()
        if not checkpoint.numbered(_STARTS_AFTER_PREFIX):
            should_skip_history = self._source.from_end and not checkpoint.exists()
            start_micros = (
                self._skip_history() if should_skip_history else _MIN_TIMESTAMP_MICROS
            )
            (checkpoint / f"{_STARTS_AFTER_PREFIX}{start_micros}").make_folder()
        (start_micros,) = checkpoint.numbered(_STARTS_AFTER_PREFIX)
        pings = super()._input()
        is_after_start = F.col("received_at") > F.timestamp_micros(F.lit(start_micros))
        return (
            pings
            if start_micros == _MIN_TIMESTAMP_MICROS
            else pings.filter(is_after_start)
        )

    def _skip_history(self) -> int:
        """Seed branch state from existing rows and return the last arrival time in epoch micros."""
        history = read_journal(self._home.spark, self._source.folder)
        fixes = extract_fixes(
            history if self._source.is_ingested else history.filter(is_on_time())
        )
        for branch in self._branches:
            branch.start_after(fixes)
        last_arrival_micros = history.agg(F.max(F.unix_micros("received_at"))).first()[
            0
        ]
        return (
            _MIN_TIMESTAMP_MICROS
            if last_arrival_micros is None
            else last_arrival_micros
        )
