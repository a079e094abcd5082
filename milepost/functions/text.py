"""Parsing helpers for the fleet's comma-separated text formats, which do not support quoting."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line endings."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase text, for comparing manually entered names."""
    return F.lower(trimmed(text))


def get_field(fields: Column | str, index: int) -> Column:
    """Return the trimmed field at a zero-based index; null if the line has too few fields."""
    return trimmed(F.get(fields, index))


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number; a cast would also accept ``NaN`` or ``39.``."""
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def parse_double(text: Column) -> Column:
    """Parse text as a double; null if it is not a number."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse text as an int; null unless it is one to nine digits."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def format_message(template: str, *values: Column | str) -> Column:
    """Format a printf-style message; if any value is null, return null instead of printing "null"."""
    all_non_null = reduce(and_, [F.isnotnull(value) for value in values])
    return F.when(all_non_null, F.format_string(template, *values))
