"""The current state of every vehicle, shared by ingest, the monitor and the console.

Each writer has its own table containing only the fields it owns, and :meth:`FleetState.read`
merges them on read. Writers never modify each other's data, so jobs can run concurrently without
locks or lost updates.
"""

from functools import reduce
from time import time_ns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY
from milepost.operators.joins import LookupTable
from milepost.sources.entries import ENTRY_SCHEMA
from milepost.storage.location import Location
from milepost.storage.tables import KeyedTable, VersionedTable

POSITION_FIELDS = ["latitude", "longitude", "ping_time", "seq", "obd_codes"]

# The latest ping determines the position. Ties prefer the beta feed, then the last record read.
POSITION_PRECEDENCE = ["ping_time", "feed", "job_version", "record_id", "element_no"]

_POSITION_SCHEMA = (
    "vin string, latitude double, longitude double, ping_time timestamp, seq bigint, "
    "obd_codes array<string>, feed string, job_version int, record_id bigint, element_no int"
)
_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


class HybridLogicalClock:
    """A hybrid logical clock that status writers share through a marker directory.

    Timestamps use the writer's wall clock unless a previous timestamp is ahead of it. A write is
    therefore ordered after all writes committed before it began, even with clock skew.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def stamp(self) -> Column:
        """Issue a timestamp greater than all previous ones."""
        latest_day_dir = self._folder / str(max(self._folder.numbered(), default=0))
        micros = max(time_ns() // 1000, max(latest_day_dir.numbered(), default=0) + 1)
        (self._folder / str(micros // _MICROS_PER_DAY) / str(micros)).make_folder()
        return F.timestamp_micros(F.lit(micros))


class StatusTable(KeyedTable):
    """Statuses set by one writer, timestamped so that updates can be ordered across writers."""

    def __init__(self, folder: Location, clock: HybridLogicalClock):
        schema = "vin string, status string, note string, written_at timestamp"
        super().__init__(folder, schema, ["vin"])
        self._clock = clock

    def upsert(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert statuses with ``written_at`` set from the shared clock."""
        return super().upsert(df.withColumn("written_at", self._clock.stamp()), batch)


class FleetState:
    """Stores the position fields, status and note of each vehicle."""

    def __init__(self, home: Location):
        self.folder = home / "state"
        self.saved = VersionedTable(self.folder / "saved", ENTRY_SCHEMA)
        self.seen = KeyedTable(self.folder / "seen", "vin string", ["vin"])
        self.positions = KeyedTable(
            self.folder / "positions", _POSITION_SCHEMA, ["vin"], POSITION_PRECEDENCE
        )
        clock = HybridLogicalClock(self.folder / "clock")
        self.crash_statuses = StatusTable(self.folder / "crash_statuses", clock)
        self.merged_crashes = StatusTable(self.folder / "merged_crashes", clock)
        self.speed_statuses = StatusTable(self.folder / "speed_statuses", clock)
        self.console_statuses = StatusTable(self.folder / "console_statuses", clock)

    def start_from(self, entries: DataFrame) -> "FleetState":
        """Seed the state with decoded entries, which apply until a writer updates them."""
        self.saved.replace(entries)
        return self

    def read(self) -> DataFrame:
        """Return the merged state, one row per vehicle.

        The position is the latest by device time. The status is last-write-wins, except that a
        speed status never overrides ``CRASHED``. Only a crash updates the note.
        """
        updates = [self.seen.read(), *self._position_updates(), *self._status_updates()]
        merged = _merge_latest_per_vin(updates, "position", "mark", "pace", "remark")
        position_cols = [
            F.col("position")[name].alias(name) for name in POSITION_FIELDS
        ]
        return merged.select("vin", *position_cols, _status_column(), "remark.note")

    def statuses(self, only: LookupTable | None = None) -> DataFrame:
        """Return ``vin`` and ``status`` as in :meth:`read`, optionally filtered by ``only``."""
        return _merge_latest_per_vin(self._status_updates(only), "mark", "pace").select(
            "vin", _status_column()
        )

    def status_tables(self) -> list[StatusTable]:
        """Return the status tables of all writers."""
        crash_tables = [self.crash_statuses, self.merged_crashes]
        return [*crash_tables, self.speed_statuses, self.console_statuses]

    def _position_updates(self) -> list[DataFrame]:
        def select_position(df: DataFrame, priority: int) -> DataFrame:
            sort_cols = [
                F.col("ping_time").alias("time"),
                F.lit(priority).alias("rank"),
            ]
            return df.select(
                "vin", F.struct(*sort_cols, *POSITION_FIELDS).alias("position")
            )

        return [
            select_position(self.saved.read(), 0),
            select_position(self.positions.read(), 1),
        ]

    def _status_updates(self, only: LookupTable | None = None) -> list[DataFrame]:
        saved = self.saved.read().withColumn("written_at", F.timestamp_micros(F.lit(0)))
        saved = only.narrow(saved) if only else saved
        live_crashes, merged_crashes, speeds, console = (
            table.read(only=only) for table in self.status_tables()
        )
        status = F.struct("written_at", "status")
        note = F.struct("written_at", "note").alias("remark")
        return [
            saved.select("vin", status.alias("mark"), note),
            live_crashes.unionByName(merged_crashes).select(
                "vin", status.alias("mark"), note
            ),
            console.select("vin", status.alias("mark")),
            speeds.select("vin", status.alias("pace")),
        ]


def _merge_latest_per_vin(updates: list[DataFrame], *struct_cols: str) -> DataFrame:
    all_updates = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), updates
    )
    return all_updates.groupBy("vin").agg(
        *[F.max(name).alias(name) for name in struct_cols]
    )


def _status_column() -> Column:
    is_crashed = F.col("mark.status").eqNullSafe(rules.CRASHED)
    latest_status = F.greatest("mark", "pace")["status"]
    return F.when(is_crashed, rules.CRASHED).otherwise(latest_status).alias("status")
