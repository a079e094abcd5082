"""Vehicle status history, built from the events of three writers: speed, crash and console."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import period_index, period_start
from milepost.functions.vehicles import map_marker_style
from milepost.operators.console import (
    STATUS_BY_VERB,
    Command,
    iter_command_batches,
    filter_status_commands,
)
from milepost.operators.crashes import get_first_crash_fixes
from milepost.operators.keyed import last_by_id
from milepost.operators.speed import speed_status, window_speeds, without_repeats
from milepost.operators.tracks import filter_valid_pings
from milepost.session import estimate_num_tasks

# Events with the same timestamp are applied in this writer order.
WRITERS = ["speed", "crash", "console"]

_MIN_TIME_MICROS = -(2**55)
_EVENT_ORDER = ["changed_at", "turn", "line_id"]
_POSITION_COLUMNS = ["latitude", "longitude"]


def status_timeline(
    pings: DataFrame, commands: DataFrame, entries: DataFrame | None = None
) -> DataFrame:
    """Return each vehicle's status transitions from the journal and parsed console commands.

    Commands are evaluated against a vehicle's position at the time, so only those whose predicates
    use no fields other than coordinates apply. Consecutive duplicate events are dropped per day, so
    only potential transitions are shuffled into each vehicle's window, however long its history.

    The initial status is normal. If ``entries`` is given, each stored status is applied as a first
    change at a sentinel timestamp that precedes all other events.
    """
    num_tasks = estimate_num_tasks(pings)
    speeds = window_speeds(filter_valid_pings(pings), tasks=num_tasks).filter(
        F.col("speed_mps").isNotNull()
    )
    events = [
        _to_status_events(speeds, "speed", F.col("window_end"), speed_status()),
        _to_status_events(
            get_first_crash_fixes(pings),
            "crash",
            F.col("crashed_at"),
            F.lit(rules.CRASHED),
        ),
    ]
    if entries is not None:
        min_time = F.timestamp_micros(F.lit(_MIN_TIME_MICROS))
        stored_status = F.col("status")
        events.append(
            _to_status_events(
                entries.filter(stored_status == rules.CRASHED),
                "crash",
                min_time,
                stored_status,
            )
        )
        events.append(
            _to_status_events(
                entries.filter(stored_status != rules.CRASHED),
                "console",
                min_time,
                stored_status,
            )
        )
    for batch in iter_command_batches(filter_status_commands(commands)):
        spatial_commands = [
            c for c in batch if c.predicate.fields <= {"latitude", "longitude"}
        ]
        if spatial_commands:
            events.append(
                _build_console_events(filter_valid_pings(pings), spatial_commands)
            )

    vehicle_window = Window.partitionBy("vin").orderBy(*_EVENT_ORDER)
    writer = F.col("writer")
    last_non_speed_writer = F.last(
        F.when(writer != "speed", writer), ignorenulls=True
    ).over(vehicle_window)
    new_status = F.when(last_non_speed_writer == "crash", rules.CRASHED).otherwise(
        F.col("sets")
    )
    all_events = reduce(DataFrame.unionByName, events)
    changes = (
        without_repeats(all_events, _EVENT_ORDER, ["writer", "sets"], num_tasks)
        .withColumn("new_status", new_status)
        .withColumn(
            "old_status", F.lag("new_status", default=rules.NORMAL).over(vehicle_window)
        )
        .filter(F.col("old_status") != F.col("new_status"))
    )
    change_no = F.row_number().over(vehicle_window).alias("change_no")
    return changes.select(
        "vin", change_no, "changed_at", "old_status", "new_status", "writer"
    )


def detect_colour_changes(
    pings: DataFrame, commands: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each stored vehicle's new map marker for every second with a net colour change."""
    changes = status_timeline(pings, commands, entries).join(
        entries, "vin", "left_semi"
    )
    tick = period_start(period_index("changed_at", 1), 1).alias("tick")
    changes_by_tick = changes.filter(
        F.unix_micros("changed_at") > _MIN_TIME_MICROS
    ).groupBy(tick, "vin")
    initial_colour, _ = map_marker_style(F.min_by("old_status", "change_no"))
    markers = changes_by_tick.agg(
        *map_marker_style(F.max_by("new_status", "change_no")),
        initial_colour.alias("began_as"),
    )
    return markers.filter(F.col("colour") != F.col("began_as")).drop("began_as")


def _to_status_events(
    df: DataFrame,
    writer: str,
    event_time: Column,
    status: Column,
    line_id: Column | int = 0,
) -> DataFrame:
    return df.select(
        "vin",
        event_time.alias("changed_at"),
        F.lit(WRITERS.index(writer)).alias("turn"),
        F.lit(line_id).cast("bigint").alias("line_id"),
        F.lit(writer).alias("writer"),
        status.alias("sets"),
    )


def _recency_key() -> Column:
    """Build a key that ranks later fixes higher, breaking ties in favour of the earlier arrival.

    Unlike a struct, a numeric key lets Spark find the maximum without sorting the pings.
    """
    scaled_micros = F.unix_micros("ping_time").cast("decimal(19,0)") * F.lit(
        Decimal(2**64)
    )
    return (scaled_micros - F.coalesce("journal_no", F.lit(2**63 - 1))).alias("recency")


def _build_console_events(pings: DataFrame, commands: list[Command]) -> DataFrame:
    """Build status events by evaluating each command against the latest fix as of its issue time.

    Only each vehicle's last fix in each interval between consecutive commands is needed.
    """
    commands = sorted(commands, key=lambda command: command.issued_micros)
    issue_times = F.lit([command.issued_micros for command in commands])
    commands_before = F.size(
        F.filter(issue_times, lambda issued: issued < F.unix_micros("ping_time"))
    )
    bucketed_pings = pings.select(
        "vin",
        commands_before.alias("commands_before"),
        *_POSITION_COLUMNS,
        _recency_key(),
    )
    latest_fixes = last_by_id(bucketed_pings, ["vin", "commands_before"], "recency")
    vehicle_window = Window.partitionBy("vin").orderBy("commands_before")
    positions = latest_fixes.select(
        "vin",
        "commands_before",
        F.lead("commands_before", default=len(commands))
        .over(vehicle_window)
        .alias("commands_until"),
        *_POSITION_COLUMNS,
    )
    command_results = [
        F.struct(
            F.lit(command.line_id).alias("line_id"),
            F.lit(command.issued_micros).alias("issued_micros"),
            F.lit(STATUS_BY_VERB[command.verb]).alias("sets"),
            command.predicate.holds().alias("hit"),
        )
        for command in commands
    ]
    start_index = F.col("commands_before")
    end_index = F.col("commands_until")
    applicable_results = F.slice(
        F.array(*command_results), start_index + 1, end_index - start_index
    )
    evaluated = positions.select("vin", F.inline(applicable_results))
    issued_at = F.timestamp_micros("issued_micros")
    return _to_status_events(
        evaluated.filter("hit"), "console", issued_at, F.col("sets"), F.col("line_id")
    )
