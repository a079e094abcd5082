"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
LATEST_EPOCH_SECONDS = 4e9


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity; exact for all 64-bit integers."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, period_s: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_s * MICROS_PER_SECOND)


def period_start(period: Column, period_s: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_index`."""
    return F.timestamp_micros(period * (period_s * MICROS_PER_SECOND))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the timestamp's calendar date in a time zone, accounting for daylight saving."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the hour of the day, 0 to 23, in a time zone."""
    hours = period_index(F.from_utc_timestamp(timestamp, zone), SECONDS_PER_HOUR)
    return F.pmod(hours, F.lit(24)).cast("int")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to decimal epoch seconds, which keep microsecond precision when printed."""
    return F.unix_micros(timestamp).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.timestamp_micros((seconds * MICROS_PER_SECOND).cast("long"))


def parse_epoch_seconds(value: Column) -> Column:
    """Parse epoch seconds from a string or JSON number into a timestamp; null outside 0 to 4e9.

    The value is cast to decimal, because a double is too imprecise to round to the nearest microsecond.
    """
    seconds = value.try_cast("double")
    decimal_seconds = F.when(seconds < 1e-7, F.lit(0)).otherwise(
        value.try_cast("decimal(16,6)")
    )
    return F.when(
        (seconds >= 0) & (seconds <= LATEST_EPOCH_SECONDS),
        from_epoch_seconds(decimal_seconds),
    )
