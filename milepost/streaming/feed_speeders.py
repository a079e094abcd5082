"""Speeding, detected straight from the two feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import period_index, period_start
from milepost.operators.joins import build_key_lookup
from milepost.operators.keyed import last_per_key
from milepost.operators.speed import PANES_PER_WINDOW, flooding_vehicles, window_speeds
from milepost.session import estimate_num_tasks
from milepost.sources.feeds import FEED_PINGS_SCHEMA, get_valid_pings
from milepost.storage.location import Location
from milepost.storage.tables import RangeLog
from milepost.streaming.branch import Branch
from milepost.streaming.vehicle_clocks import FeedHighWatermarks, deduplicate_feed_pings

_WINDOW_KEY = ["vin", "window_end"]
_WINDOW_SCHEMA = (
    "vin string, window_end timestamp, fixes bigint, speed_mps double, is_speeding boolean, "
    "revision bigint"
)
_GAP_S = 3_600


class FeedSpeeders(Branch):
    """Keeps a table of the windows in which a vehicle was speeding.

    A watermark is one clock for all input, so a feed or a vehicle that runs ahead would make the
    others late. Here each feed and vehicle has a clock of its own. Since the other feed can add
    to any window at any time, windows are not closed but revised whenever a ping falls in them.
    """

    def __init__(self, home: Location):
        folder = home / "feed_speeders"
        self.clocks = FeedHighWatermarks(folder / "clocks")
        self.pings = RangeLog(
            folder / "pings", FEED_PINGS_SCHEMA, F.unix_seconds("ping_time"), _GAP_S
        )
        self.windows = RangeLog(
            folder / "windows", _WINDOW_SCHEMA, F.unix_seconds("window_end")
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        pings = get_valid_pings(rows).drop("obd_codes")
        seconds = self.pings.spans_of(pings)
        timely = self.clocks.judge(pings, batch).filter("NOT is_late")
        kept = self.pings.append(timely, batch, seconds)
        self.clocks.advance(kept, batch)

        reach = rules.SPEED_WINDOW_S
        affected = [range(span.start - reach, span.stop + reach) for span in seconds]
        speeds = _compute_affected_window_speeds(
            kept, self.pings.read_spans(affected, before=batch + 1)
        )
        listed = _get_latest_revisions(self.windows.read_spans(affected, before=batch))
        earlier = listed.select(
            *_WINDOW_KEY, F.col("is_speeding").alias("was_speeding")
        )
        revised = speeds.join(earlier, _WINDOW_KEY, "left").filter(
            "is_speeding OR was_speeding"
        )
        revision = F.lit(batch).cast("bigint")
        self.windows.append(revised.withColumn("revision", revision), batch, affected)

    def speeding_windows(self) -> DataFrame:
        """The windows whose speed, as now known, is above the limit."""
        windows = _get_latest_revisions(self.windows.read())
        return windows.filter("is_speeding").drop("is_speeding", "revision")


def _get_latest_revisions(windows: DataFrame) -> DataFrame:
    return last_per_key(windows, _WINDOW_KEY, ["revision"])


def _compute_affected_window_speeds(news: DataFrame, logged: DataFrame) -> DataFrame:
    """The speeds, by all logged pings, of the windows that hold a new ping."""
    panes = news.select(
        "vin", period_index("ping_time", rules.SPEED_SLIDE_S).alias("pane")
    ).distinct()
    ends = panes.withColumn(
        "later", F.explode(F.lit(list(range(1, PANES_PER_WINDOW + 1))))
    )
    end = period_start(F.col("pane") + F.col("later"), rules.SPEED_SLIDE_S).alias(
        "window_end"
    )
    nearby = build_key_lookup(news).join_to(logged, "left_semi")
    tasks = estimate_num_tasks(logged)
    flooding = flooding_vehicles(logged)
    speeds = window_speeds(
        deduplicate_feed_pings(nearby), "record_id", tasks=tasks, flooding=flooding
    )
    return speeds.join(ends.select("vin", end), _WINDOW_KEY, "left_semi")
