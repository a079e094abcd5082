"""Ingest both feeds into the fleet state and the journal."""

from collections.abc import Sequence

from milepost.sources.feed_files import stream_feeds
from milepost.sources.polling import PolledFeed
from milepost.storage.location import Location
from milepost.streaming.branch import Branch
from milepost.streaming.ingest import CURRENT_VERSION, Journal, Positions, Quarantine
from milepost.streaming.job import BranchingJob, job_folder


def build_ingest_job(
    alpha_folder: str | None,
    beta_source: str | PolledFeed | None,
    home: Location,
    *,
    batch_bytes: int | None = None,
    publish_journal: bool = True,
    version: int = CURRENT_VERSION,
    also: Sequence[Branch] = (),
) -> BranchingJob:
    """Build the ingest job; fails if either source is missing.

    The job quarantines invalid records, upserts positions into the fleet state and publishes every
    accepted ping to ``<home>/journal`` for monitors to consume. ``also`` lists extra branches that read
    the same records. Each micro-batch is limited to about ``batch_bytes`` of each feed's files.
    """
    records = stream_feeds(
        alpha_folder, beta_source, job_folder(home, "ingest"), batch_bytes
    )
    branches = [Quarantine(home), Positions(home, version), *also]
    if publish_journal:
        branches.append(Journal(home))
    return BranchingJob(home, "ingest", records, branches)
