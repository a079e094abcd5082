"""Default business rules for fleet jobs."""

from dataclasses import dataclass

# Vehicle statuses. A missing or null status also means "normal".
NORMAL = ""
SPEEDING = "SPEEDING"
SELECTED = "SELECTED"
CRASHED = "CRASHED"

# Message formats.
CRASH_NOTE = "help dispatched from %s"
CRASH_MESSAGE = "CRASH DETECTED: %s HELP DISPATCHED FROM: %s"
NOTICE_MESSAGE = "MAINTENANCE NOTICE: %03d FOR %s (%s) - %s"
CHANGE_MESSAGE = "PUT %s : %s"
ENTER_MESSAGE = "%s ENTERED %s"
LEAVE_MESSAGE = "%s LEFT %s"
MILEAGE_MESSAGE = "MILEAGE LIMIT REACHED: %s ON %s AFTER %.0f METRES"

# OBD code for airbag deployment.
CRASH_CODE = "B0001"

# Speed limit of 75 mph, evaluated over a four-minute window that slides every 15 seconds.
SPEED_LIMIT_MPS = 33.528
SPEED_WINDOW_S = 240
SPEED_SLIDE_S = 15

# Time zone that defines the fleet's day boundaries.
FLEET_TIME_ZONE = "America/New_York"

# Timing settings for GPS devices and streaming jobs.
PING_INTERVAL_S = 30
ALLOWED_LATENESS_S = 20
PROGRESS_INTERVAL_S = 10
TRIP_GAP_S = 300
SILENCE_THRESHOLD_S = 600

# Pagination settings for the sequenced feed.
POLL_LIMIT = 200
POLL_INTERVAL_S = 2.0
DEFAULT_PAGE_LIMIT = 100_000
LOG_RETENTION = 120_000


@dataclass(frozen=True)
class MileageRule:
    """Daily distance limit for vehicles of a given make, reset at local midnight."""

    make: str
    limit_m: float
    zone: str = FLEET_TIME_ZONE


PREMIUM_LIMIT = MileageRule("MERCEDES-BENZ", 20_000.0)
