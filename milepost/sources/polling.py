"""Replayable streaming data source for the sequenced feed.

The stream offset is the highest sequence number read, which Spark saves in the checkpoint.
Each micro-batch is partitioned into sequence ranges that executors paginate in parallel.

Spark does not pass the last offset to a restarted source, so the source reads it from the job's
checkpoint. Otherwise a temporarily empty feed would move the offset backwards.
"""

import json
import math
import re
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from milepost import rules
from milepost.sources.feeds import BETA_PAGES_SCHEMA, get_valid_pings, decode_beta
from milepost.sources.fetchers import BEFORE_FIRST, PageFetcher, sequence_of
from milepost.storage.location import Location

# Offset flag set when a batch hits its size limit before reaching the end of the feed.
BACKLOG = "backlog"


@dataclass(frozen=True)
class PolledFeed:
    """Polling configuration for the feed.

    ``poll_interval_s`` is the minimum interval between checks for new pings; a backlog is fetched
    without delay. ``from_beginning`` only applies to a stream without a checkpoint.
    ``ranges_per_batch`` limits the fetcher ranges in a batch; the rest go to later batches.
    """

    fetcher: PageFetcher
    page_limit: int = rules.POLL_LIMIT
    poll_interval_s: float = rules.POLL_INTERVAL_S
    from_beginning: bool = True
    ranges_per_batch: int = 256

    def __post_init__(self):
        if self.page_limit <= 0:
            raise ValueError(f"the page limit must be positive, not {self.page_limit}")

    def reader(self, job_uri: str | None = None) -> "PageReader":
        """Create a new stream reader with this configuration."""
        return PageReader(self, job_uri)

    def pages(self, job_dir: Location) -> DataFrame:
        """Return a job's stream of non-empty pages, where ``poll_id`` is ``since_seq`` + 1."""
        spark = job_dir.spark
        source_name = f"sequenced_feed_{uuid.uuid4().hex}"
        reader = self.reader(job_dir.uri())

        class SequencedFeedDataSource(DataSource):
            """Captures the fetcher in a closure, since data source options only hold strings."""

            @classmethod
            def name(cls) -> str:
                return source_name

            def streamReader(self, schema) -> DataSourceStreamReader:
                return reader

        spark.dataSource.register(SequencedFeedDataSource)
        return spark.readStream.format(source_name).schema(BETA_PAGES_SCHEMA).load()

    def pings(self, job_dir: Location) -> DataFrame:
        """Return the stream of timestamped pings, each with the ``since_seq`` of its request."""
        pings = get_valid_pings(decode_beta(self.pages(job_dir)))
        return pings.withColumn("since_seq", F.col("record_id") - 1)


@dataclass
class PageReader(DataSourceStreamReader):
    """Stream reader that fetches feed pages by sequence range."""

    feed: PolledFeed
    job_uri: str | None
    _planned: int | None = None
    _highest: int = BEFORE_FIRST
    _checked_at: float = -math.inf

    def initialOffset(self) -> dict:
        return {
            "sequence": BEFORE_FIRST if self.feed.from_beginning else self._position()
        }

    def latestOffset(self) -> dict:
        current_seq = self._position()
        latest_seq = self._end_of_feed(current_seq)
        splits = self.feed.fetcher.split_points(
            current_seq, latest_seq, self.feed.ranges_per_batch
        )
        if len(splits) >= self.feed.ranges_per_batch:
            return {"sequence": splits[self.feed.ranges_per_batch - 1], BACKLOG: True}
        return {"sequence": latest_seq}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        since, until = start["sequence"], end["sequence"]
        self._planned = max(self._position(), until)
        bounds = [since, *self.feed.fetcher.split_points(since, until), until]
        return [InputPartition(seq_range) for seq_range in pairwise(bounds)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        since, until = partition.value
        while since < until:
            response = self.feed.fetcher.fetch(since, self.feed.page_limit)
            if max(map(sequence_of, response), default=since) <= since:
                raise OSError(
                    f"the feed has nothing above {since}, though it had reached {until}"
                )
            # Pings beyond the range belong to another task or a later batch.
            page = [ping for ping in response if sequence_of(ping) <= until]
            max_seq = max(map(sequence_of, page), default=since)
            if max_seq <= since:
                # The feed only has newer pings, so the rest of this range has expired.
                return
            yield since + 1, datetime.now(UTC), since, json.dumps(page)
            since = max_seq

    def _position(self) -> int:
        """Return the end offset of the last planned batch, from this run or a previous one."""
        if self._planned is None:
            self._planned = (
                _read_checkpoint_sequence(self.job_uri) if self.job_uri else None
            )
        if self._planned is None:
            self._planned = (
                BEFORE_FIRST if self.feed.from_beginning else self._end_of_feed()
            )
        return self._planned

    def _end_of_feed(self, min_seq: int = BEFORE_FIRST) -> int:
        self._highest = max(self._highest, min_seq)
        if time.monotonic() - self._checked_at >= self.feed.poll_interval_s:
            self._highest = self.feed.fetcher.highest_sequence(self._highest)
            self._checked_at = time.monotonic()
        return self._highest


def _read_checkpoint_sequence(job_uri: str) -> int | None:
    """Read the sequence number from the last offset log entry of a job's latest checkpoint."""
    fs, job_dir = FileSystem.from_uri(job_uri)

    def find_latest_path(parent: str, pattern: str) -> str | None:
        entries = fs.get_file_info(FileSelector(parent, allow_not_found=True))
        matches = [
            (re.fullmatch(pattern, entry.base_name), entry.path) for entry in entries
        ]
        return max(
            ((int(match[1]), path) for match, path in matches if match),
            default=(0, None),
        )[1]

    checkpoint_dir = find_latest_path(job_dir, r"checkpoint-(\d+)")
    offset_file = checkpoint_dir and find_latest_path(
        f"{checkpoint_dir}/offsets", r"(\d+)"
    )
    if not offset_file:
        return None
    with fs.open_input_stream(offset_file) as stream:
        return int(re.search(rb'"sequence": ?(-?\d+)', stream.read())[1])
