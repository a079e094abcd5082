"""Column expressions for vehicle identifiers, OBD codes and statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.text import normalise_text


def type_key(year: Column, make: Column, model: Column) -> Column:
    """Build the lowercase ``year|make|model`` join key for notices and vehicles; null if any part is null."""
    separator = F.lit("|")
    return F.concat(
        year.cast("string"),
        separator,
        normalise_text(make),
        separator,
        normalise_text(model),
    )


def get_feed_for_vin(vin: Column) -> Column:
    """Return a VIN's feed: alpha for an even last digit, beta for an odd one."""
    last_char = F.right(vin, F.lit(1))
    return F.when(last_char.isin(*"02468"), "alpha").when(
        last_char.isin(*"13579"), "beta"
    )


def has_crash_code(codes: Column | str = "obd_codes") -> Column:
    """Check whether the array contains the airbag code; null for a null array."""
    return F.array_contains(codes, rules.CRASH_CODE)


def active_codes(codes: Column | str = "obd_codes") -> Column:
    """Remove nulls, empty strings and duplicates from the codes; null for a null array."""
    return F.array_except(codes, F.array(F.lit(""), F.lit(None).cast("string")))


def map_marker_style(status: Column) -> list[Column]:
    """Return the map marker's ``colour`` and ``dot_size`` for a vehicle status."""
    effective_status = F.coalesce(status, F.lit(rules.NORMAL))
    colour = (
        F.when(effective_status == rules.NORMAL, "blue")
        .when(effective_status == rules.CRASHED, "red")
        .when(effective_status == rules.SELECTED, "green")
        .otherwise("yellow")
    )
    size = F.when(effective_status.isin(rules.NORMAL, rules.SELECTED), 6).otherwise(10)
    return [colour.alias("colour"), size.alias("dot_size")]
