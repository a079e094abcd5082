"""Per-vehicle event-time watermarks, so that an outage or a slow feed never makes a ping late.

A ping is late only if its own feed has already delivered a much newer one from the same vehicle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import LATEST_EPOCH_SECONDS, add_seconds, seconds_between
from milepost.operators.joins import build_key_lookup, join_lookup
from milepost.operators.keyed import first_per_key
from milepost.operators.ordering import Ordering
from milepost.operators.speed import window_speeds
from milepost.operators.tracks import FIX_KEY, filter_valid_pings
from milepost.session import run_concurrently
from milepost.sources.feeds import FEED_ORDER
from milepost.sources.journal import INGESTED_PINGS_SCHEMA
from milepost.storage.location import Location
from milepost.storage.scratch import pin
from milepost.storage.tables import BATCH, BatchLog, KeyedTable
from milepost.streaming.branch import Branch, is_new, union_with_state

_PROGRESS_SCHEMA = (
    "vin string, until timestamp, is_overtaken boolean, open_batches array<bigint>"
)


class FeedHighWatermarks(KeyedTable):
    """State table holding the latest event time seen for each feed and vehicle."""

    def __init__(self, folder: Location):
        schema = "feed string, vin string, ping_time timestamp"
        super().__init__(folder, schema, ["feed", "vin"], ["ping_time"])

    def judge(self, pings: DataFrame, batch: int) -> DataFrame:
        """Return the batch's pings with an ``is_late`` flag."""
        ordering = Ordering.fit(pings, by=["feed", *FEED_ORDER], key="vin")
        history = union_with_state(self.read(batch, build_key_lookup(pings)), pings)
        with_max_time = ordering.with_running_max(
            history, "newest", F.col("ping_time"), within=["feed"]
        )
        is_late = seconds_between("ping_time", "newest") > rules.ALLOWED_LATENESS_S
        return with_max_time.filter(is_new()).select(
            *pings.columns, is_late.alias("is_late")
        )

    def advance(self, pings: DataFrame, batch: int) -> None:
        """Upsert the batch's latest event time for each feed and vehicle."""
        self.upsert(
            pings.groupBy("feed", "vin").agg(F.max("ping_time").alias("ping_time")),
            batch,
        )


def deduplicate_feed_pings(pings: DataFrame) -> DataFrame:
    """Keep one ping per vehicle and timestamp, preferring beta to alpha, then the first in feed order."""
    with_priority = pings.withColumn("is_alpha", F.col("feed") == "alpha")
    return first_per_key(with_priority, FIX_KEY, ["is_alpha", *FEED_ORDER]).drop(
        "is_alpha"
    )


def dispatch_to_branches(
    branches: Sequence[Branch], fixes: DataFrame, speeds: DataFrame, batch: int
) -> None:
    """Apply a batch of finalized fixes and speeds to the branches concurrently."""
    tasks = [partial(branch.apply_settled, fixes, speeds, batch) for branch in branches]
    run_concurrently(fixes.sparkSession, tasks)


class VehicleWatermarkDispatcher(Branch):
    """Dispatches fixes and speeds to other branches once their vehicle's watermark passes them.

    Replaces the watermark views for a journal written by ingest. Late pings go to the ``late``
    log. A vehicle's latest fix is buffered until the next one arrives or the stream ends. A batch
    reads only its own vehicles' rows, from the few earlier batches that hold their open windows.
    """

    def __init__(self, home: Location, name: str, branches: Sequence[Branch]):
        folder = home / "vehicle_clocks" / name
        self.late = BatchLog(home / "logs" / "late_pings" / name, INGESTED_PINGS_SCHEMA)
        self.kept = BatchLog(folder / "pings", INGESTED_PINGS_SCHEMA)
        self.clocks = FeedHighWatermarks(folder / "clocks")
        self.progress = KeyedTable(folder / "progress", _PROGRESS_SCHEMA, ["vin"])
        self._branches = branches

    def apply(self, df: DataFrame, batch: int) -> None:
        flagged_pings = pin(self.clocks.judge(filter_valid_pings(df), batch))
        self.late.append(flagged_pings.filter("is_late"), batch)
        on_time_pings = self.kept.append(
            flagged_pings.filter("NOT is_late").drop("obd_codes"), batch
        )
        self.clocks.advance(on_time_pings, batch)

        time_bounds = F.min("ping_time").alias("oldest"), F.max("ping_time").alias(
            "newest"
        )
        previous_progress = self.progress.read(batch, build_key_lookup(on_time_pings))
        is_out_of_order = (F.col("oldest") < F.col("until")) | F.col("is_overtaken")
        watermark_ranges = (
            on_time_pings.groupBy("vin")
            .agg(*time_bounds)
            .join(previous_progress, "vin", "left")
            .select(
                "vin",
                F.coalesce("until", "oldest").alias("since"),
                F.greatest(
                    "until", add_seconds("newest", -rules.ALLOWED_LATENESS_S)
                ).alias("until"),
                is_out_of_order.eqNullSafe(True).alias("is_overtaken"),
                "open_batches",
            )
        )
        self._settle(watermark_ranges, batch)

    def start_after(self, fixes: DataFrame) -> None:
        for branch in self._branches:
            branch.start_after(fixes)

    def finish(self) -> None:
        batch = self.kept.last_batch() + 1
        final_watermark = F.timestamp_seconds(F.lit(2 * LATEST_EPOCH_SECONDS))
        final_range = {"since": F.col("until"), "until": final_watermark}
        self._settle(self.progress.read(before=batch).withColumns(final_range), batch)
        for branch in self._branches:
            branch.finish()

    def open_folders(self, before: int) -> list[Location]:
        return list(
            map(self.kept.folder_of, _collect_open_batches(self.progress.read(before)))
        )

    def outputs(self) -> list:
        branch_outputs = [
            table for branch in self._branches for table in branch.outputs()
        ]
        return super().outputs() + branch_outputs

    def overtaken_fixes(self) -> DataFrame:
        """Return all fixes of vehicles for which a second feed sent a ping behind the watermark.

        The branches received these vehicles' fixes out of order, so their results need review.
        """
        out_of_order_vins = build_key_lookup(
            self.progress.read().filter("is_overtaken")
        )
        return deduplicate_feed_pings(
            out_of_order_vins.join_to(self.kept.read(), "left_semi")
        )

    def _settle(self, watermark_ranges: DataFrame, batch: int) -> None:
        """Dispatch each vehicle's fixes and speeds from ``since`` to ``until``, then save progress."""
        watermark_ranges = pin(watermark_ranges)
        batches_to_read = {
            *_collect_open_batches(watermark_ranges),
            batch,
        }.intersection(self.kept.batches())
        logged_pings = self.kept.read_batches(sorted(batches_to_read))
        ping_time, window_end, since, until = map(
            F.col, ("ping_time", "window_end", "since", "until")
        )
        vehicle_pings = join_lookup(
            logged_pings, watermark_ranges.drop("open_batches"), ["vin"]
        )
        recent_fixes = pin(
            deduplicate_feed_pings(
                vehicle_pings.filter(
                    ping_time >= add_seconds(since, -rules.SPEED_WINDOW_S)
                )
            )
        )

        fixes = recent_fixes.filter((ping_time >= since) & (ping_time < until))
        speeds = (
            window_speeds(recent_fixes)
            .join(watermark_ranges, "vin")
            .filter((window_end > since) & (window_end <= until))
        )
        dispatch_to_branches(
            self._branches,
            fixes.select("journal_no", *FIX_KEY, "latitude", "longitude"),
            pin(speeds.select("vin", "window_end", "speed_mps")),
            batch,
        )
        open_window_fixes = recent_fixes.filter(
            ping_time >= add_seconds(until, -rules.SPEED_WINDOW_S)
        )
        open_batches = F.collect_set(BATCH).alias("open_batches")
        progress = open_window_fixes.groupBy("vin", "until", "is_overtaken").agg(
            open_batches
        )
        self.progress.upsert(progress, batch)


def _collect_open_batches(progress: DataFrame) -> list[int]:
    return [
        batch
        for (batch,) in progress.select(F.explode("open_batches")).distinct().collect()
    ]
