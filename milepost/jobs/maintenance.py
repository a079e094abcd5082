"""The maintenance notice job."""

from pyspark.sql import DataFrame

from milepost.jobs.loading import quarantine_malformed_lines
from milepost.operators.maintenance import issue_notices
from milepost.sources.lines import read_lines
from milepost.sources.notices import parse_notice_lines
from milepost.sources.registry import VehicleSource, read_registry
from milepost.storage.location import Location
from milepost.storage.scratch import pin
from milepost.storage.tables import MessageLog


def notice_log(home: Location) -> MessageLog:
    """Return the log of messages sent to vehicles, with one batch per run."""
    return MessageLog(home / "logs" / "notices")


def send_notices(
    notice_folder: str | None, vehicle_source: VehicleSource, home: Location
) -> DataFrame:
    """Log one message per affected vehicle for every notice under the folder."""
    vehicles = read_registry(home.spark, vehicle_source)
    parsed = parse_notice_lines(read_lines(home.spark, notice_folder, "notice folder"))
    issued = pin(
        issue_notices(quarantine_malformed_lines(parsed, home, "notices"), vehicles)
    )
    notice_log(home).append(issued)
    return issued
